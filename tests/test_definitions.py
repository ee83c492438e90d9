"""Test that every job with a reference SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_tables, with_extreme_values
from tests.building import write_tables
from tests.comparing import assert_matches_reference_sql
from tillscope.cli import get_builtin_jobs
from tillscope.queries.definitions import has_definition

JOBS = {name: job for name, job in get_builtin_jobs().items() if has_definition(name)}
FOLDERS = ["small", "awkward", "extreme"]


@pytest.fixture(scope="module")
def extreme(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), with_extreme_values(generate_tables(seed=2))
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently because query planning dominates runtime."""
    data_dirs = {name: request.getfixturevalue(name) for name in FOLDERS}
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(dataset, job_name):
        return assert_matches_reference_sql(
            JOBS[job_name](spark, data_dirs[dataset]), data_dirs[dataset], job_name
        )

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", FOLDERS)
def test_job_matches_reference_sql(comparisons, tables, name):
    assert comparisons[tables, name].result() > 0
