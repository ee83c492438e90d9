"""Personalized offers: a purchase target for each customer and the reward for meeting it."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.exact import Number
from tillscope.functions.times import TimeLike, timestamp_lit
from tillscope.operators import rewards, targets
from tillscope.operators.cross_sell import GroupLimits
from tillscope.operators.rewards import RewardLimits
from tillscope.plans.split import Split
from tillscope.plans.together import union_all

BY_PERIOD = 1
BY_QUANTITY = 2

CHECK_OFFER_COLUMNS = [
    "customer_id",
    "group_name",
    "required_check_measure",
    "offer_discount_depth",
]


@dataclass(frozen=True)
class CheckCampaign:
    """A campaign that targets ``coefficient`` times each customer's average check.

    Method 1 averages from ``start`` to ``end``. Method 2 averages the latest ``count - 1``
    lines; a missing or negative count defaults to the maximum line count of any customer.
    """

    method: int = BY_PERIOD
    start: TimeLike = None
    end: TimeLike = None
    count: int | None = None
    coefficient: Number = 1
    max_churn: Number = 1
    max_discount_share: Number = 100
    margin_share: Number = 100

    @property
    def limits(self) -> RewardLimits:
        return RewardLimits(self.max_churn, self.max_discount_share, self.margin_share)


@dataclass(frozen=True)
class VisitCampaign:
    """A campaign that targets ``added_visits`` extra purchases from ``start`` to ``end``."""

    start: TimeLike
    end: TimeLike
    added_visits: int
    max_churn: Number
    max_discount_share: Number
    margin_share: Number

    @property
    def limits(self) -> RewardLimits:
        return RewardLimits(self.max_churn, self.max_discount_share, self.margin_share)


@dataclass(frozen=True)
class CrossSellCampaign:
    """A campaign that offers each customer one product from their top ``group_count`` groups."""

    group_count: int
    max_churn: Number
    max_stability: Number
    max_sku_share: Number
    margin_share: Number

    @property
    def limits(self) -> GroupLimits:
        return GroupLimits(self.group_count, self.max_churn, self.max_stability)


@dataclass(frozen=True)
class Campaigns:
    """Campaign parameters for the three offer types."""

    check: CheckCampaign
    visit: VisitCampaign
    cross_sell: CrossSellCampaign


def check_totals(
    sales: DataFrame | Split, as_of: datetime | None, campaign: CheckCampaign
) -> DataFrame:
    """Compute the check totals for a campaign's targets. An unknown method returns no rows."""
    sales_df = sales.union() if isinstance(sales, Split) else sales
    if campaign.method == BY_PERIOD:
        period = targets.normalize_period(sales_df, as_of, campaign.start, campaign.end)
        return targets.check_totals_by_period(sales_df, *period)
    if campaign.method == BY_QUANTITY:
        count = campaign.count
        if count is None or count < 0:
            count = targets.max_lines_per_customer(sales_df)
        return targets.check_totals_by_quantity(sales, count)
    return targets.check_totals_by_period(sales_df.limit(0), None, None)


def check_offers(
    sales: DataFrame | Split,
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    campaign: CheckCampaign,
) -> DataFrame:
    """Build average-check offers, including the totals needed to derive the exact target."""
    return (
        rewards.select_rewards(pairs, group_names, as_of, campaign.limits)
        .join(check_totals(sales, as_of, campaign), "customer_id")
        .select("*", targets.required_check(campaign.coefficient))
    )


def check_offers_for_campaigns(
    sales: DataFrame | Split,
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    campaigns: Mapping[str, CheckCampaign],
) -> DataFrame:
    """Build average-check offers for several named campaigns, scoring the pairs only once."""
    all_targets = union_all(
        check_totals(sales, as_of, campaign).select(
            F.lit(index).alias("setting"),
            F.lit(name).alias("call_name"),
            "customer_id",
            targets.required_check(campaign.coefficient),
        )
        for index, (name, campaign) in enumerate(campaigns.items())
    )
    settings = [campaign.limits for campaign in campaigns.values()]
    return (
        rewards.select_rewards_by_setting(pairs, group_names, as_of, settings)
        .join(all_targets, ["customer_id", "setting"])
        .select("call_name", *CHECK_OFFER_COLUMNS)
    )


def visit_offers(
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    campaign: VisitCampaign,
) -> DataFrame:
    """Build visit-frequency offers. The campaign dates are passed through unchanged."""
    customer_rewards = rewards.select_rewards(
        targets.with_customer_pace(pairs),
        group_names,
        as_of,
        campaign.limits,
        keep=["customer_lines", "customer_seconds"],
    )
    return customer_rewards.select(
        "customer_id",
        timestamp_lit(campaign.start).alias("start_date"),
        timestamp_lit(campaign.end).alias("end_date"),
        targets.required_visits(campaign.start, campaign.end, campaign.added_visits),
        "group_name",
        "offer_discount_depth",
    )


def all_offers(check: DataFrame, visit: DataFrame, cross_sell: DataFrame) -> DataFrame:
    """Union the three offer types into a common schema of subject, target and discount depth."""
    offers_by_type = {
        "check": (check, "group_name", F.col("required_check_measure")),
        "visit": (visit, "group_name", F.col("required_transactions_count")),
        "cross_sell": (cross_sell, "sku_name", F.lit(None)),
    }
    return union_all(
        offers.select(
            F.lit(offer_type).alias("offer_type"),
            "customer_id",
            F.col(subject_col).alias("subject"),
            target.cast("double").alias("target"),
            "offer_discount_depth",
        )
        for offer_type, (offers, subject_col, target) in offers_by_type.items()
    )
