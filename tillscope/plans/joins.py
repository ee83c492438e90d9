"""Join strategies for skewed keys and for best-match lookups under a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_VALUES = 1_000_000


def broadcast_if_small(
    lookup: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Broadcast a materialized numeric table if it has at most ``BROADCAST_VALUES`` values.

    This avoids shuffling wide rows, such as full texts, on the other side of the join.
    ``values_per_row`` defaults to one value per column.
    """
    row_size = F.lit(len(lookup.columns)) if values_per_row is None else values_per_row
    total_values = lookup.agg(F.sum(row_size)).head()[0] or 0
    return F.broadcast(lookup) if total_values <= BROADCAST_VALUES else lookup


def prepare_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a skewed DataFrame.

    Adaptive query execution splits a skewed partition only if both join inputs come directly
    from a shuffle. An aggregate is already partitioned by its key, so it needs an explicit one.
    """
    return lookup.hint("rebalance")


def split_by_key_bitmap(
    df: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``other_df`` and the rest.

    The keys of ``other_df`` are hashed into a bounded-size bitmap, which is broadcast. The false
    positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BROADCAST_VALUES))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    candidates, unmatched = (
        joined.filter(cond).select(df.columns) for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def join_best_within_budget(
    df: DataFrame,
    options: DataFrame,
    keys: Sequence[str],
    budget: Column,
    price: Column,
    preference: Sequence[Column],
) -> DataFrame:
    """Join each row to its most preferred option with the same keys and ``price <= budget``.

    Unmatched rows are dropped. To limit join fan-out, options are pruned to the Pareto frontier:
    those cheaper than every higher-ranked option. Each covers budgets from its own price up to,
    but excluding, the lowest higher-ranked price. A key retains at most one option per price,
    and each matched row joins to exactly one of them.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*preference)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lower_bound = F.col("_lowest")
    upper_bound = F.col("_beaten_at")
    frontier = (
        options.withColumn("_lowest", price)
        .withColumn("_beaten_at", F.min(lower_bound).over(preceding_window))
        .filter(
            lower_bound.isNotNull()
            & (upper_bound.isNull() | (lower_bound < upper_bound))
        )
    )
    return (
        df.join(prepare_skew_join(frontier), list(keys))
        .filter(
            (budget >= lower_bound) & (upper_bound.isNull() | (budget < upper_bound))
        )
        .drop("_lowest", "_beaten_at")
    )
