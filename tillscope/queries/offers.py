"""Personalized average-check, visit and cross-sell offers, and their intermediate results."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cross_sell
from tillscope.operators.offers import BY_QUANTITY, CheckCampaign
from tillscope.queries import standard
from tillscope.queries.standard import analytics
from tillscope.sources.dataset import Dataset

# Campaigns that use default parameters or have date ranges that need correcting.
CHECK_CALLS = {
    "defaults": CheckCampaign(),
    "reversed": CheckCampaign(start="2022-03-01", end="2021-03-01"),
    "early": CheckCampaign(start="1990-01-01", end="1991-01-01"),
    "future": CheckCampaign(start="2022-10-02", end="2023-03-13"),
    "no_count": CheckCampaign(BY_QUANTITY),
    "latest": CheckCampaign(BY_QUANTITY, count=2, coefficient="1.30", max_churn=4),
    "unknown": CheckCampaign(method=3),
}


def reward_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's reward-eligible product groups with their discount depths."""
    return analytics(spark, folder).reward_candidates(**asdict(standard.REWARD_LIMITS))


def offer_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's highest-affinity product group whose margin covers the discount."""
    return analytics(spark, folder).reward(**asdict(standard.REWARD_LIMITS))


def check_target_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return check targets 30% above each customer's average for January to August 2022."""
    return analytics(spark, folder).check_target_by_period(
        "01.01.2022", "01.09.2022", "1.30"
    )


def check_target_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return check targets 30% above the average over each customer's latest 79 lines."""
    return analytics(spark, folder).check_target_by_quantity(80, "1.30")


def check_offers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Build offers to increase the average check, with targets based on a date range."""
    return analytics(spark, folder).check_offers(**asdict(standard.CHECK_BY_PERIOD))


def check_offers_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Build offers to increase the average check, with targets based on the latest purchases."""
    return analytics(spark, folder).check_offers(**asdict(standard.CHECK_BY_QUANTITY))


def check_offers_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Build offers for seven average-check campaigns in one run."""
    return analytics(spark, folder).check_offers_for(CHECK_CALLS)


def visit_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Build offers to increase visit frequency, with the required purchase count and reward."""
    return analytics(spark, folder).visit_offers(**asdict(standard.VISITS))


def sku_max_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's maximum unit margin across stores."""
    data = Dataset.from_parquet(spark, folder)
    return cross_sell.sku_max_margin(data["sku"], data["stores"])


def sku_group_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's share of the store listings in its group."""
    data = Dataset.from_parquet(spark, folder)
    return cross_sell.sku_group_share(data["sku"], data["stores"])


def cross_sell_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each customer's first three product groups by stability and churn."""
    return analytics(spark, folder).cross_sell_groups(
        **asdict(standard.CROSS_SELL_GROUPS)
    )


def cross_sell_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cross-sell product and discount for each eligible customer."""
    return analytics(spark, folder).cross_sell_offers(**asdict(standard.CROSS_SELL))
