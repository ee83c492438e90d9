"""Tests for persistent views, registered function calls and stored offers."""

import pytest

from tests.building import write_tables
from tests.comparing import assert_same_rows, connect, run_reference_sql
from tests.stopping import run_with_restarts
from tests.test_updates import with_pending_sales
from tillscope import Analytics, Dataset
from tillscope.queries import loading
from tillscope.queries.definitions import get_sql_definition


@pytest.fixture(scope="module")
def afterwards(awkward, tmp_path_factory) -> str:
    tables = with_pending_sales(awkward) | {
        "date_of_analysis_formation": [("2023-01-01",)]
    }
    return write_tables(tmp_path_factory.mktemp("afterwards"), tables)


def test_calls_to_same_function_register_as_independent_views(spark, small):
    analytics = Analytics(Dataset.from_parquet(spark, small))
    analytics.register_call("last_year", "group_margin", count=365)
    analytics.register_call("newest", "group_margin", "quantity", 1000)
    assert_same_rows(
        spark.sql("SELECT * FROM last_year UNION ALL SELECT * FROM newest"),
        run_reference_sql(small, "group_margin_by_period")
        + run_reference_sql(small, "group_margin_by_quantity"),
    )
    with pytest.raises(ValueError, match="unknown function"):
        analytics.register_call("anything", "stored")


def test_refreshed_offers_are_new_kept_or_withdrawn(
    spark, awkward, afterwards, tmp_path
):
    initial, latest = (
        {
            (*key, depth): target
            for *key, target, depth in run_reference_sql(data_dir, "all_offers")
        }
        for data_dir in (awkward, afterwards)
    )
    statuses = dict.fromkeys(initial, "withdrawn") | {
        key: "kept" if key in initial else "new" for key in latest
    }
    assert len(set(statuses.values())) == 3
    assert_same_rows(
        run_with_restarts(
            lambda: loading.offers_refresh(spark, awkward, str(tmp_path))
        ),
        [
            (*key, initial.get(key), latest.get(key), status)
            for key, status in statuses.items()
        ],
    )
