"""Item co-occurrence counts, computed as a tiled sparse matrix product.

Given the set-by-item matrix ``X``, the counts are the upper triangle of ``X'X``. Each task
pre-aggregates its own sets and emits only non-zero counts rather than a row per pair and set.
Large sets are split into fixed-size tiles and distributed across all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.arrays import flatten

TILE_ITEMS = 256

# Approximate number of matrix cells that a task aggregates at a time.
CELLS_PER_STEP = 4_000_000


def _sum_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
    left, tile_indices = flatten(tiles["left"])
    right, _ = flatten(tiles["right"])
    items, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    widths = tiles["right"].value_lengths().to_numpy().astype(np.int64)
    starts = len(left) + np.cumsum(widths) - widths

    repeats = widths[tile_indices]
    offsets = starts[tile_indices] - (np.cumsum(repeats) - repeats)
    rows = np.repeat(codes[: len(left)], repeats)
    columns = codes[np.arange(repeats.sum()) + np.repeat(offsets, repeats)]
    cells, counts = np.unique(
        (rows * len(items) + columns)[rows < columns], return_counts=True
    )
    return pa.record_batch(
        {
            "item_a": items[cells // len(items)],
            "item_b": items[cells % len(items)],
            "sets": counts,
        }
    )


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = (
            batch["left"].value_lengths().to_numpy()
            * batch["right"].value_lengths().to_numpy()
        )
        chunk_ids = np.cumsum(cells, dtype=np.int64) // CELLS_PER_STEP
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield _sum_tiles(batch.slice(start, length))


def count_pairs(sets: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Count the ``sets`` that contain each item pair, with ``item_a < item_b``.

    The input must have a sorted ``items`` array of distinct IDs per set, and is scanned twice.
    """
    size = F.size("items")
    small_set_tiles = sets.filter(size.between(2, tile_items)).select(
        F.col("items").alias("left"), F.col("items").alias("right")
    )
    starts = F.sequence(F.lit(1), size, F.lit(tile_items))
    slices = F.transform(starts, lambda start: F.slice("items", start, tile_items))
    large_set_tiles = (
        sets.filter(size > tile_items)
        .select(slices.alias("slices"))
        .select("slices", F.posexplode("slices").alias("index", "left"))
        .select(
            "left",
            F.slice("slices", F.col("index") + 1, F.size("slices")).alias("slices"),
        )
        .repartition(sets.sparkSession.sparkContext.defaultParallelism)
        .select("left", F.explode("slices").alias("right"))
    )
    return (
        small_set_tiles.unionByName(large_set_tiles)
        .mapInArrow(_partial_counts, "item_a bigint, item_b bigint, sets bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("sets").alias("sets"))
    )
