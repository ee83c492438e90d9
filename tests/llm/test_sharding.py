"""Tests for weighted rendezvous hashing: shard balance, stability and slot assignment."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import SCHEMA, with_conflicting_columns
from tillscope.llm import queries, sharding

COUNT = 40_000


@pytest.fixture
def keys(spark):
    return spark.range(COUNT).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    weights = {0: 1, 1: 2, 5: 5, 7: 0}
    sizes = dict(
        keys.groupBy(sharding.shard_for_key(F.col("doc_id"), weights)).count().collect()
    )
    assert sizes == pytest.approx(
        {0: COUNT / 8, 1: COUNT / 4, 5: COUNT * 5 / 8}, rel=0.05
    )


def test_adding_shard_moves_only_its_share_of_records(keys):
    moved = sharding.find_shard_moves(keys, 8, 9).collect()
    assert {row.new_shard for row in moved} == {8}
    assert len(moved) == pytest.approx(COUNT / 9, rel=0.05)


def test_reducing_weight_moves_records_only_from_that_shard(keys):
    moved = sharding.find_shard_moves(keys, 3, {0: 1, 1: 0.5, 2: 1}).collect()
    assert {row.old_shard for row in moved} == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(key, "text") for key in [*range(900), 5, 5, None, None]]
    records = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    first, second = (
        sharding.assign_shards(records.repartition(n), 3).collect() for n in (1, 7)
    )
    assert Counter(first) == Counter(second)
    slots_by_shard = defaultdict(list)
    for row in first:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(first) == len(rows) and first[0].record.shard == "shard"
    assert sharding.assign_shards(records.limit(0), 3).isEmpty()


def test_writes_records_to_assigned_shards(spark, keys, tmp_path):
    sharding.write_shards(keys, path := str(tmp_path / "shards"), 4)
    written = spark.read.parquet(path)
    assert (
        written.filter(
            F.col("shard") == sharding.shard_for_key(F.col("doc_id"), 4)
        ).count()
        == COUNT
    )


@pytest.mark.parametrize("shards", [0, {}, {0: -1, 1: 2}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key(F.lit(1), shards)


def test_manifest_includes_sizes_and_checksums(spark, tmp_path):
    docs = spark.createDataFrame([(1, "né"), (2, ""), (3, None)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.shard_manifest(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == [
        (1, 4, crc32("né".encode())),
        (2, 1, 0),
        (3, 1, 0),
    ]
    assert all(row.law == "key" and row.grown_shard in (row.shard, 8) for row in rows)
