"""Default parameters for the built-in jobs."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tillscope.analytics import Analytics
from tillscope.operators.cross_sell import GroupLimits
from tillscope.operators.offers import (
    BY_PERIOD,
    BY_QUANTITY,
    Campaigns,
    CheckCampaign,
    CrossSellCampaign,
    VisitCampaign,
)
from tillscope.plans.lineage import create_scratch_folder
from tillscope.sources.dataset import Dataset

CHECK_BY_QUANTITY = CheckCampaign(
    BY_QUANTITY,
    count=80,
    coefficient="1.30",
    max_churn=4,
    max_discount_share=80,
    margin_share=50,
)
CHECK_BY_PERIOD = replace(
    CHECK_BY_QUANTITY,
    method=BY_PERIOD,
    start="01.01.2021",
    end="13.03.2023",
    count=None,
)
VISITS = VisitCampaign(
    "16.08.2022",
    "18.08.2022",
    added_visits=6,
    max_churn=4,
    max_discount_share=50,
    margin_share=25,
)
CROSS_SELL = CrossSellCampaign(
    group_count=1, max_churn=2, max_stability="0.7", max_sku_share=80, margin_share=100
)
CAMPAIGNS = Campaigns(CHECK_BY_QUANTITY, VISITS, CROSS_SELL)

# The analysis time to use after the pending sales have been loaded.
REFRESH_TIME = "01.01.2023 0:00:00"

REWARD_LIMITS = CHECK_BY_QUANTITY.limits
CROSS_SELL_GROUPS = GroupLimits(group_count=3, max_churn=2, max_stability="0.7")


def analytics(spark: SparkSession, folder: str) -> Analytics:
    """Create an ``Analytics`` instance over the Parquet tables in ``folder``."""
    return Analytics(Dataset.from_parquet(spark, folder))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark)
