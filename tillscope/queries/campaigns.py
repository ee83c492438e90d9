"""Planning, contact list and evaluation jobs for the standard campaigns."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.ingest.export import write_exports
from tillscope.model import OFFER_SALES, PAST_OFFERS
from tillscope.operators import campaigns, cross_sell, trials
from tillscope.operators.facts import RecentMoney, customer_receipts
from tillscope.plans.lineage import materialize
from tillscope.queries import standard
from tillscope.queries.standard import analytics, resolve_output_folder
from tillscope.sources.dataset import read_parquet

VISIT_WEEK = replace(standard.VISITS, end="23.08.2022", added_visits=1)


def campaign_contact_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export and return the mailing list with each customer's contact details and offers."""
    pipeline = analytics(spark, folder).stored(money=False).with_stored_scores()
    contacts = materialize(
        campaigns.contact_list(
            pipeline.data["personal_data"],
            pipeline.check_offers(**asdict(standard.CHECK_BY_QUANTITY)),
            pipeline.visit_offers(**asdict(standard.VISITS)),
            pipeline.cross_sell_offers(**asdict(standard.CROSS_SELL)),
        )
    )
    output = resolve_output_folder(spark, output)
    write_exports(spark, output, {f"{output}/contact_list.tsv": contacts})
    return contacts


def reward_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reward reach and discount depth across 27 combinations of limits."""
    pipeline = analytics(spark, folder)
    return campaigns.reward_limit_sweep(
        pipeline.pairs,
        pipeline.data["groups_sku"],
        pipeline.as_of,
        churn_limits=(1, 2, 4),
        discount_share_limits=(50, 80, 100),
        margin_shares=(25, 50, 100),
    )


def reward_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate reward costs from the rewarded customers' purchases over the past year."""
    past_year = RecentMoney(("group_cost", "group_summ"), days=365)
    pipeline = analytics(spark, folder).stored(past_year)
    rewards = pipeline.reward(**asdict(standard.REWARD_LIMITS))
    purchases = pipeline.recent_purchases(past_year).union()
    return campaigns.reward_cost_estimate(
        rewards, purchases, pipeline.data["groups_sku"], pipeline.as_of, past_year.days
    )


def visit_offer_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report which customers met a one-week visit campaign's purchase target, and when."""
    pipeline = analytics(spark, folder)
    return campaigns.visit_offer_progress(
        pipeline.visit_offers(**asdict(VISIT_WEEK)),
        customer_receipts(pipeline.data),
        VISIT_WEEK.start,
        VISIT_WEEK.end,
    )


def cross_sell_in_primary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-sell offers stocked in the primary store whose margin covers the discount."""
    pipeline = analytics(spark, folder).stored(money=False)
    primary_stores = pipeline.customer_totals.select(
        "customer_id", F.col("latest_store").alias("transaction_store_id")
    )
    return cross_sell.offers_in_primary_store(
        pipeline.cross_sell_groups(**asdict(standard.CROSS_SELL_GROUPS)),
        primary_stores,
        pipeline.data["sku"],
        pipeline.data["stores"],
    )


def campaign_control_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return rewarded customers, with a random 10% of each segment held out as a control group."""
    pipeline = analytics(spark, folder).stored(money=False)
    rewards = pipeline.reward(**asdict(standard.REWARD_LIMITS))
    return campaigns.assign_control_group(rewards, pipeline.customers_view())


def campaign_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the incremental response and margin of past campaigns by discount depth."""
    offers, sales = (
        read_parquet(spark, folder, table) for table in (PAST_OFFERS, OFFER_SALES)
    )
    return trials.campaign_effect(offers, sales)
