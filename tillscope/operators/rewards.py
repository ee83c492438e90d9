"""Reward selection: a discount on a product group for which the customer has high affinity."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import (
    Number,
    ceil_steps,
    floor_steps,
    to_fraction,
    sortable_ratio,
)
from tillscope.operators import facts, groups

# Discounts are offered in multiples of this percentage.
DEPTH_STEP = 5


@dataclass(frozen=True)
class RewardLimits:
    """Eligibility thresholds for product groups. All are exclusive, and shares are percentages.

    ``margin_share`` caps the discount as a share of the product's margin.
    """

    max_churn: Number = 1
    max_discount_share: Number = 100
    margin_share: Number = 100


def reward_depth() -> Column:
    """Round the pair's minimum discount to a whole percent, then up to a ``DEPTH_STEP`` multiple."""
    half_percents = floor_steps(facts.minimum_discount(), 200)
    percent = F.floor((half_percents + 1) / 2)
    return F.ceil(percent / DEPTH_STEP) * float(DEPTH_STEP)


def _is_eligible(as_of: datetime | None, limits: RewardLimits) -> Column:
    """Check a pair against the limits. At least one product's margin must cover the discount."""
    depth = F.col("depth")
    return (
        groups.churn_rate(as_of).below(limits.max_churn)
        & groups.discount_share().percent.below(limits.max_discount_share)
        & (
            depth
            < ceil_steps(F.col("best_margin_rate"), to_fraction(limits.margin_share))
        )
    )


def _discounted_pairs(pairs: DataFrame, as_of: datetime | None) -> DataFrame:
    scored = groups.scored_pairs(pairs, as_of)
    return scored.withColumn("depth", reward_depth()).filter(F.col("depth") > 0)


def _offer_depth() -> Column:
    return F.col("depth").cast("int").alias("offer_discount_depth")


def _top_by_affinity(
    candidates: DataFrame,
    group_names: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Select the highest-affinity candidates. A customer has at most one candidate per group."""
    affinity = groups.affinity()
    affinity_window = Window.partitionBy(*keys).orderBy(
        sortable_ratio(affinity.numerator, affinity.denominator).desc()
    )
    return (
        candidates.withColumn("preference", F.rank().over(affinity_window))
        .filter(F.col("preference") == 1)
        .join(group_names, "group_id")
        .select(*keys, "group_name", _offer_depth(), *keep)
        .distinct()
    )


def reward_candidates(
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    limits: RewardLimits,
) -> DataFrame:
    """Return each customer's eligible groups, with their affinity and discount depth."""
    affinity = groups.affinity().value.alias("group_affinity_index")
    return (
        _discounted_pairs(pairs, as_of)
        .filter(_is_eligible(as_of, limits))
        .join(group_names, "group_id")
        .select("customer_id", "group_name", affinity, _offer_depth())
        .distinct()
    )


def select_rewards(
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    limits: RewardLimits,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select each customer's highest-affinity eligible groups. Ties produce multiple rows.

    ``keep`` names per-customer columns of ``pairs`` to pass through.
    """
    candidates = _discounted_pairs(pairs, as_of).filter(_is_eligible(as_of, limits))
    return _top_by_affinity(candidates, group_names, ["customer_id"], keep)


def select_rewards_by_setting(
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    settings: Sequence[RewardLimits],
) -> DataFrame:
    """Select rewards for several sets of limits in one pass; ``setting`` indexes ``settings``."""
    eligible = [
        F.when(_is_eligible(as_of, limits), index)
        for index, limits in enumerate(settings)
    ]
    candidates = _discounted_pairs(pairs, as_of).withColumn(
        "setting", F.explode(F.array_compact(F.array(*eligible)))
    )
    return _top_by_affinity(candidates, group_names, ["customer_id", "setting"], ())
