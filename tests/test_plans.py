"""Tests that distributed primitives match brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillscope.plans import cooccurrence, lineage
from tillscope.plans.components import connected_components
from tillscope.plans.joins import join_best_within_budget
from tillscope.plans.ranking import with_row_number, with_positions
from tillscope.plans.running import running_totals


@pytest.fixture(autouse=True)
def many_partitions(settings):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_positions_are_exact_when_most_scores_tie(spark):
    rng = Random(0)
    rows = [
        (key, rng.choice([0, 0, 0, rng.randrange(99)]), rng.choice([None, key % 5]))
        for key in rng.sample(range(-900, 900), 500)
    ]
    ranked = with_positions(
        spark.createDataFrame(rows, "key long, a long, b long"),
        "key",
        a=F.col("a"),
        b=-F.col("b"),
    )
    by_a = sorted(rows, key=lambda row: (row[1], row[0]))
    by_b = sorted(
        (row for row in rows if row[2] is not None), key=lambda row: (-row[2], row[0])
    )
    b_ranks = {row: (rank, len(by_b)) for rank, row in enumerate(by_b, 1)}
    assert_same_rows(
        ranked,
        [
            (*row, rank, 500, *b_ranks.get(row, (None, None)))
            for rank, row in enumerate(by_a, 1)
        ],
    )


def test_positions_within_groups(spark):
    df = spark.range(100).withColumn("part", (F.col("id") >= 90).cast("int"))
    assert_same_rows(
        with_positions(df, "id", within=["part"], down=-F.col("id")),
        [(n, 0, 90 - n, 90) for n in range(90)]
        + [(n, 1, 100 - n, 10) for n in range(90, 100)],
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_totals_exclude_tied_timestamps(spark, newest_first):
    rng, start = Random(0), datetime(2022, 3, 10)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            start + timedelta(hours=6 * rng.randrange(30)),
            amount,
        )
        for amount in range(200)
    ]
    totals = running_totals(
        spark.createDataFrame(rows, "key long, time timestamp_ntz, amount long"),
        "key",
        "time",
        newest_first=newest_first,
        amount=F.col("amount"),
    )

    def sum_preceding(key, time):
        return sum(
            a
            for k, t, a in rows
            if k == key and (t > time if newest_first else t < time)
        )

    sums = Counter()
    for key, time, amount in rows:
        sums[key, time] += amount
    assert_same_rows(
        totals, [(*group, sums[group], sum_preceding(*group)) for group in sums]
    )


def test_join_selects_best_option_within_budget(spark):
    rng = Random(0)
    options = [
        (rng.randrange(4), rank, rng.choice([None, *range(12)])) for rank in range(40)
    ]
    rows = [(key, budget) for key in range(5) for budget in range(-1, 13)]
    joined = join_best_within_budget(
        spark.createDataFrame(rows, "key long, budget long"),
        spark.createDataFrame(options, "key long, rank long, price long"),
        ["key"],
        F.col("budget"),
        F.col("price"),
        [F.asc("rank")],
    )
    eligible = {
        (key, budget): [
            r for k, r, p in options if k == key and p is not None and p <= budget
        ]
        for key, budget in rows
    }
    assert_same_rows(
        joined.drop("price"), [(*row, min(r)) for row, r in eligible.items() if r]
    )


@pytest.mark.parametrize("tile_items", [3, 256])
def test_pair_counts(spark, tile_items, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CELLS_PER_STEP", 50)
    rng = Random(0)
    items = [-(2**63), 2**63 - 1, *range(30)]
    itemsets = [
        sorted(rng.sample(items, rng.choice([0, 1, 2, 3, 4, 9, 32]))) for _ in range(80)
    ]
    pair_counts = cooccurrence.count_pairs(
        spark.createDataFrame(
            [(itemset,) for itemset in itemsets], "items array<long>"
        ),
        tile_items,
    )
    expected = Counter(
        pair for itemset in itemsets for pair in combinations(itemset, 2)
    )
    assert_same_rows(pair_counts, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize("slice_edges", [200, 1_000_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, slice_edges):
    nodes = Random(0).sample(range(-(10**15), 10**15), 460)
    path = nodes[:400]
    star = nodes[400:450]
    cycle = nodes[450:]
    star_edges = [(star[0], node) for node in star]
    edges = [*zip(path, path[1:]), *star_edges, *zip(cycle, cycle[1:] + cycle)]
    edges_df = spark.createDataFrame(edges * 2, "source long, target long")
    labels = connected_components(edges_df, slice_edges)
    members = defaultdict(list)
    for node, component in labels.collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [path, star, cycle])
    )
    assert all(component == min(node_ids) for component, node_ids in members.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = lineage.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(lineage.CHECKPOINT_DIR_CONF) in file


def test_staged_files_are_deleted_on_exit(spark):
    with lineage.staged(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_replacing_scratch_table_deletes_previous_files(spark):
    with lineage.ScratchTables() as scratch:
        first = scratch.table(spark.range(3))
        file = Path(first.inputFiles()[0].removeprefix("file://"))
        second = scratch.replace(first, first.filter("id > 0"))
        assert not file.exists() and second.count() == 2


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    session = Mock()
    session.conf = {lineage.WAREHOUSE_DIR_CONF: "hdfs://cluster/warehouse"}
    session.sparkContext.getCheckpointDir.return_value = None
    assert lineage.get_shared_folder(session) == "hdfs://cluster/warehouse"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    rows = [
        (group, key)
        for group, size in enumerate([1, 3, 700, 2, 90, 1])
        for key in range(size)
    ]
    df = spark.createDataFrame(
        Random(0).sample(rows, len(rows)), "group long, key long"
    )
    numbered_rows = with_row_number(df, "group", ["key"], "place").collect()
    assert sorted(map(tuple, numbered_rows)) == [
        (group, key, key) for group, key in rows
    ]
