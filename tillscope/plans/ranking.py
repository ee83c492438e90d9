"""Exact global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import materialize


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number per non-null ``key``, sorted by ``order_by``.

    This is a ``row_number`` that scales to any number and size of groups. A range-partitioned sort
    spreads large groups across tasks. Only a partition's first group can continue from earlier
    partitions, where it must be the last group, so one summary row per partition is enough to
    compute the offsets.
    """
    sort_cols = [key, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    group_stats = sorted_df.groupBy("_part", key).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_size")
    )
    window = Window.partitionBy(key).orderBy("_part")
    offsets = (
        group_stats.groupBy("_part")
        .agg(
            F.min(F.struct(key, "_size")).alias("a"),
            F.max(F.struct(key, "_size")).alias("z"),
        )
        .select("_part", F.inline(F.array_distinct(F.array("a", "z"))))
        .select(
            "_part",
            key,
            (F.sum("_size").over(window) - F.col("_size")).alias("_before"),
        )
    )
    return (
        sorted_df.join(prepare_skew_join(group_stats), ["_part", key])
        .join(F.broadcast(offsets), ["_part", key], "left")
        .select(
            *df.columns,
            (F.col("_slot") - F.col("_first") + F.zeroifnull("_before")).alias(
                output_col
            ),
        )
    )


def with_positions(
    df: DataFrame, key: str, within: Sequence[str] = (), **scores: Column
) -> DataFrame:
    """Rank rows from 1 by each score in ascending order, breaking ties by the lowest ``key``.

    For each score, adds ``<name>_position`` and ``<name>_population``, the number of ranked rows.
    Rows with a null score are excluded from that ranking and get nulls. ``within`` lists columns
    that define a few large groups, each ranked separately.

    All rankings share one range-partitioned sort. The unique key is one of the partitioning
    columns, so even a heavily skewed score is spread across partitions. A position is the row
    number within its partition plus the row counts of the preceding partitions.
    """
    ranking = F.col("_ranking")
    sort_keys = {
        f"_by_{name}": F.when(ranking == name, score) for name, score in scores.items()
    }
    group_cols = ["_ranking", *within]
    sort_cols = [*group_cols, *sort_keys, key]
    valid_ranking = F.coalesce(
        *[F.when(F.col(name).isNotNull(), ranking) for name in sort_keys]
    )
    sorted_df = materialize(
        df.withColumn("_ranking", F.explode(F.lit(list(scores))))
        .withColumns(sort_keys)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *df.columns,
            valid_ranking.alias("_ranking"),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_slot"),
        )
    )

    # With one row per ranking and partition, the window and broadcast do not grow with the data.
    window = Window.partitionBy(group_cols)
    preceding_count = F.sum("size").over(window.orderBy("_part")) - F.col("size")
    offsets = (
        sorted_df.groupBy(*group_cols, "_part")
        .agg(F.count("*").alias("size"), F.min("_slot").alias("first_slot"))
        .select(
            *group_cols,
            "_part",
            (preceding_count + 1 - F.col("first_slot")).alias("_shift"),
            F.sum("size").over(window).alias("_population"),
        )
    )
    results = {
        "position": F.col("_slot") + F.col("_shift"),
        "population": F.col("_population"),
    }
    return (
        sorted_df.join(F.broadcast(offsets), [*group_cols, "_part"], "left")
        .groupBy(*df.columns)
        .agg(
            *[
                F.max(F.when(ranking == name, value)).alias(f"{name}_{suffix}")
                for name in scores
                for suffix, value in results.items()
            ]
        )
    )
