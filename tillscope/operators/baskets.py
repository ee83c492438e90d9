"""Market basket analysis: product pairs and frequent itemsets of product groups.

A basket is the set of products, or groups, bought on one receipt. Items are deduplicated before
any shuffle, so basket size is bounded by the catalogue regardless of the receipt's line count.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.exact import Number, to_fraction
from tillscope.plans.cooccurrence import TILE_ITEMS, count_pairs
from tillscope.plans.lineage import materialize


def build_baskets(checks: DataFrame, item_col: str = "sku_id") -> DataFrame:
    """Collect each receipt's distinct purchases into a sorted ``items`` array, ignoring returns."""
    return (
        checks.filter(F.col("sku_amount") > 0)
        .groupBy("transaction_id")
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
    )


def sku_pair_lift(
    checks: DataFrame, min_baskets: int = 5, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Compute confidence and lift for product pairs that occur in at least ``min_baskets`` baskets.

    Products below that support are pruned before pair generation. Up to ``min_baskets - 1`` of the
    largest baskets also skip pair generation: they cannot make a pair frequent on their own, so
    they only add to the counts of pairs found in other baskets.
    """
    baskets = materialize(build_baskets(checks))
    size = F.size("items")
    largest = (
        baskets.filter(size > tile_items)
        .orderBy(size.desc())
        .limit(max(min_baskets - 1, 0))
    )
    deferred_ids = [
        row.transaction_id for row in largest.select("transaction_id").collect()
    ]
    is_deferred = F.col("transaction_id").isin(deferred_ids)
    item_support = materialize(
        baskets.select("transaction_id", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.collect_list(F.when(is_deferred, F.col("transaction_id"))).alias("aside"),
        )
    )
    support_a, support_b = (
        item_support.toDF(f"item_{s}", f"support_{s}", f"aside_{s}") for s in "ab"
    )
    pair_count = F.col("baskets")
    pruned_baskets = (
        baskets.filter(~is_deferred)
        .select("transaction_id", F.explode("items").alias("item"))
        .join(item_support.filter(F.col("support") >= min_baskets), "item", "left_semi")
        .groupBy("transaction_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return (
        count_pairs(pruned_baskets, tile_items)
        .filter(F.col("sets") >= min_baskets - len(deferred_ids))
        .join(support_a, "item_a")
        .join(support_b, "item_b")
        .withColumn(
            "baskets", F.col("sets") + F.size(F.array_intersect("aside_a", "aside_b"))
        )
        .filter(pair_count >= min_baskets)
        .select(
            F.col("item_a").alias("sku_a"),
            F.col("item_b").alias("sku_b"),
            pair_count,
            (pair_count / F.col("support_a")).alias("confidence_ab"),
            (pair_count / F.col("support_b")).alias("confidence_ba"),
            (
                pair_count / F.col("support_a") * baskets.count() / F.col("support_b")
            ).alias("lift"),
        )
    )


def frequent_group_sets(
    checks: DataFrame,
    sku: DataFrame,
    min_baskets: int = 20,
    min_support: Number = "0.002",
) -> DataFrame:
    """Mine sets of two or more product groups that meet both thresholds with parallel FP-growth."""
    lines_with_group = checks.join(sku.filter(F.col("group_id").isNotNull()), "sku_id")
    baskets = materialize(build_baskets(lines_with_group, "group_id").select("items"))
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(to_fraction(min_support) * basket_count), 1)

    # FPGrowth rounds minSupport * row count up, so subtracting 0.5 gives exactly ``min_count``.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(basket_count, min_count),
        numPartitions=checks.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        fp_growth.fit(baskets.filter(F.lit(basket_count >= min_count)))
        .freqItemsets.filter(F.size("items") > 1)
        .select(
            F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
                "group_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / max(basket_count, 1)).alias("support"),
        )
    )
