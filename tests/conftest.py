import os

import pytest

from tests import awkward as awkward_tables
from tests.building import write_tables
from tillscope import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to expose arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test inputs are small, so favor small buffers and fast compilation over throughput.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return awkward_tables.generate_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    """Return a directory of small tables with ties, boundary values and orphaned foreign keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)
