"""Cross-sell offers: recommend a product from a group that the customer buys regularly."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import (
    Number,
    ceil_steps,
    decimal_lit,
    floor_steps,
    to_fraction,
    safe_divide,
)
from tillscope.model import AMOUNT_SUM
from tillscope.operators import facts, groups
from tillscope.operators.facts import PAIR_KEY
from tillscope.operators.rewards import DEPTH_STEP
from tillscope.plans.joins import join_best_within_budget

STEPS_IN_FULL_PRICE = 100 // DEPTH_STEP


@dataclass(frozen=True)
class GroupLimits:
    """Inclusive limits on which of a customer's groups are eligible for a cross-sell offer."""

    group_count: int
    max_churn: Number
    max_stability: Number


def _unit_margin() -> Column:
    return (F.col("sku_retail_price") - F.col("sku_purchase_price")).cast(AMOUNT_SUM)


def _listed_products(sku: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate store listings into one row per listed product."""
    return (
        stores.groupBy("sku_id")
        .agg(
            F.max(_unit_margin()).alias("sku_max_margin"),
            F.min(facts.margin_rate()).alias("least_margin_rate"),
            F.count("transaction_store_id").alias("listings"),
        )
        .join(sku, "sku_id")
        .withColumn(
            "group_listings", F.sum("listings").over(Window.partitionBy("group_id"))
        )
    )


def sku_max_margin(sku: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each product's maximum unit margin across all stores."""
    return _listed_products(sku, stores).select("sku_id", "sku_max_margin")


def sku_group_share(sku: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each product's share of its group, measured by store listings rather than sales."""
    share = safe_divide(F.col("listings"), F.col("group_listings"))
    return (
        _listed_products(sku, stores)
        .filter(F.col("group_id").isNotNull())
        .select("sku_id", "group_id", "listings", share.alias("sku_share_group"))
    )


def cross_sell_groups(
    pairs: DataFrame, as_of: datetime | None, limits: GroupLimits
) -> DataFrame:
    """Filter each customer's first ``group_count`` groups by id on the churn and stability limits.

    Groups are ranked before filtering, so a rejected group is not replaced. The discount depth is
    the pair's minimum discount rounded up to a multiple of ``DEPTH_STEP``, without the initial
    rounding that rewards apply. It is null if the discount is so large relative to its line that
    the depth overflows an integer.
    """
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("group_id")
    )
    depth = ceil_steps(facts.minimum_discount(), STEPS_IN_FULL_PRICE) * DEPTH_STEP
    return (
        groups.scored_pairs(pairs, as_of)
        .withColumn("group_position", position)
        .filter(
            (F.col("group_position") <= limits.group_count)
            & groups.churn_rate(as_of).at_most(limits.max_churn)
            & groups.stability().at_most(limits.max_stability)
        )
        .select(
            *PAIR_KEY,
            "group_position",
            depth.try_cast("int").alias("offer_discount_depth")
        )
    )


def cross_sell_offers(
    eligible_groups: DataFrame,
    sku: DataFrame,
    stores: DataFrame,
    max_sku_share: Number,
    margin_share: Number,
) -> DataFrame:
    """Select the highest-margin qualifying product from each customer's first group that has one.

    A product qualifies if its share of the group's listings is at most ``max_sku_share`` percent
    and some listing has ``margin rate * margin_share / 100 <= depth``. This compares a fraction
    with a percentage, so it does not protect the margin; ``offers_in_primary_store`` does.
    """
    within_share_limit = (F.col("group_listings") > 0) & (
        100 * F.col("listings") <= decimal_lit(max_sku_share) * F.col("group_listings")
    )
    min_steps = ceil_steps(
        F.col("least_margin_rate"), to_fraction(margin_share) / 100 / DEPTH_STEP
    )
    offers = join_best_within_budget(
        eligible_groups,
        _listed_products(sku, stores).filter(within_share_limit),
        ["group_id"],
        budget=F.col("offer_discount_depth"),
        price=min_steps * DEPTH_STEP,
        preference=[F.desc("sku_max_margin"), F.asc("sku_id")],
    )
    position_window = Window.partitionBy("customer_id").orderBy("group_position")
    return (
        offers.withColumn("choice", F.row_number().over(position_window))
        .filter(F.col("choice") == 1)
        .select("customer_id", "sku_name", "offer_discount_depth")
    )


def offers_in_primary_store(
    eligible_groups: DataFrame,
    primary_stores: DataFrame,
    sku: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Select the highest-margin listing in the customer's primary store for each eligible group.

    Only listings whose margin covers the discount qualify. ``primary_stores`` must have
    ``customer_id`` and ``transaction_store_id`` columns.
    """
    depth = F.col("offer_discount_depth")
    listings = (
        stores.filter(F.col("sku_retail_price") > 0)
        .join(sku.select("sku_id", "group_id"), "sku_id")
        .select(
            "transaction_store_id",
            "group_id",
            "sku_id",
            _unit_margin().alias("unit_margin"),
            (floor_steps(facts.margin_rate(), STEPS_IN_FULL_PRICE) * DEPTH_STEP).alias(
                "deepest"
            ),
        )
        .distinct()
    )
    return join_best_within_budget(
        eligible_groups.filter(depth > 0).join(primary_stores, "customer_id"),
        listings,
        ["transaction_store_id", "group_id"],
        budget=-depth,
        price=-F.col("deepest"),
        preference=[F.desc("unit_margin"), F.asc("sku_id")],
    ).select(*PAIR_KEY, "transaction_store_id", "sku_id", "unit_margin", depth)
