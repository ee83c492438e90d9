"""Tests for StoredTable: named batches, upserts by key and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.stopping import Stopped, run_until_interrupted
from tillscope.sources import stored
from tillscope.sources.stored import StoredTable

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def rows(spark):
    def build_df(*pairs):
        values = ", ".join(f"({key}, {value})" for key, value in pairs)
        return spark.sql(f"VALUES {values}").toDF("key", "value")

    return build_df


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"])


def test_add_is_idempotent_per_batch_name(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_name in ("monday", "2022-10-04", "monday"):
        table.add(batch_name, rows((1, 1)))
    assert table.batch_names() == ["monday", "2022-10-04"]
    assert_same_rows(table.read(), [(1, 1), (1, 1)])


def test_uncommitted_batch_is_not_visible_and_can_be_retried(keyed, rows):
    with pytest.raises(Stopped):
        run_until_interrupted(lambda: keyed.add("monday", rows((1, 1))), writes=0)
    assert keyed.read().isEmpty()
    keyed.add("monday", rows((2, 2)))
    assert_same_rows(keyed.read(), [(2, 2)])


def test_batch_replaces_all_rows_with_matching_keys(keyed, rows):
    keyed.add("z", rows((1, 1), (1, 2), (2, 1), (3, 1)))
    keyed.add("y", rows((1, 3), (2, 2)))
    keyed.add("x", rows((2, 3), (2, 4)))
    assert_same_rows(keyed.read(), [(1, 3), (2, 3), (2, 4), (3, 1)])


def test_merge_writes_only_affected_keys(keyed, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    keyed.merge("first", rows((1, 1), (1, 2), (2, 5)), sum_by_key)
    for _ in range(2):
        keyed.merge("second", rows((1, 10), (3, 7)), sum_by_key)
    assert_same_rows(keyed.read(), [(1, 13), (2, 5), (3, 7)])
    assert_same_rows(keyed.read_batch("second"), [(1, 13), (3, 7)])


@pytest.mark.parametrize("live_batches", [1, 2, 200])
def test_outcomes_are_relative_to_first_batch(keyed, rows, monkeypatch, live_batches):
    monkeypatch.setattr(stored, "MAX_LIVE_BATCHES", live_batches)
    keyed.add("a", rows((1, 1), (2, 1), (3, 1), (5, "NULL")))
    keyed.add("b", rows((1, 2), (2, 2), (4, 1), (5, "NULL")))
    keyed.add("c", rows((1, 1), (4, 2)))
    assert dict(keyed.read_with_outcome().drop("value").collect()) == {
        1: "unchanged",
        2: "updated",
        3: "unchanged",
        4: "inserted",
        5: "unchanged",
    }


def test_compaction_preserves_rows_and_batch_history(keyed, rows):
    keyed.add("a", rows((1, 1), (2, 1)))
    keyed.add("b", rows((1, 2)))
    superseded_paths = keyed.compact()
    keyed.add("a", rows((9, 9)))
    assert [path.split("-")[-2] for path in superseded_paths] == ["b"]
    assert all("snapshot" in file for file in keyed.read().inputFiles())
    assert_same_rows(keyed.read(), [(1, 2), (2, 1)])


def test_exceeding_max_live_batches_triggers_compaction(keyed, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_BATCHES", 2)
    for value in range(3):
        keyed.add(f"update{value}", rows((1, value)))
    assert all("snapshot" in file for file in keyed.read().inputFiles())
    assert_same_rows(keyed.read(), [(1, 2)])


def test_rejects_path_traversal_in_batch_name(keyed, rows):
    with pytest.raises(ValueError):
        keyed.add("../elsewhere", rows((1, 1)))
