"""Entry points that run each streaming job until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.model import CHECKS, INBOX, RECEIPTS
from tillscope.queries import standard
from tillscope.queries.standard import analytics, resolve_output_folder
from tillscope.sources.dataset import Dataset
from tillscope.streaming.customers import (
    CheckOfferHitsJob,
    CustomerActivityJob,
    ShoppingVisitsJob,
)
from tillscope.streaming.history import (
    PurchaseHistoryJob,
    PeriodsJob,
    union_receipts_and_lines,
)
from tillscope.streaming.job import read_stream
from tillscope.streaming.receipts import DailyRevenueJob, ReceiptImportJob


def stream_import_receipts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest receipts from raw text exactly once, tolerating duplicates and invalid lines."""
    existing_receipts = Dataset.from_parquet(spark, folder)[RECEIPTS.name]
    job = ReceiptImportJob(
        spark, resolve_output_folder(spark, output), existing_receipts
    )
    return job.catch_up(read_stream(spark, folder, INBOX))


def stream_store_daily_takings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily revenue per store, including a count of late-arriving receipts."""
    existing_receipts = Dataset.from_parquet(spark, folder)[RECEIPTS.name]
    job = DailyRevenueJob(
        spark, resolve_output_folder(spark, output), existing_receipts
    )
    return job.catch_up(read_stream(spark, folder, INBOX))


def stream_purchase_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the purchase history from separate streams of receipts and receipt lines."""
    job = PurchaseHistoryJob(
        spark, resolve_output_folder(spark, output), Dataset.from_parquet(spark, folder)
    )
    receipts = read_stream(spark, folder, RECEIPTS)
    lines = read_stream(spark, folder, CHECKS)
    return job.catch_up(union_receipts_and_lines(receipts, lines))


def stream_periods(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the periods view from a stream of receipt lines."""
    job = PeriodsJob(
        spark, resolve_output_folder(spark, output), Dataset.from_parquet(spark, folder)
    )
    return job.catch_up(read_stream(spark, folder, CHECKS))


def stream_customer_activity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a profile of each customer's receipt count, spend and latest store."""
    cards = Dataset.from_parquet(spark, folder)["cards"]
    job = CustomerActivityJob(spark, resolve_output_folder(spark, output), cards)
    return job.catch_up(read_stream(spark, folder, RECEIPTS))


def stream_shopping_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize receipts into visits by customer and store."""
    cards = Dataset.from_parquet(spark, folder)["cards"]
    job = ShoppingVisitsJob(spark, resolve_output_folder(spark, output), cards)
    return job.catch_up(read_stream(spark, folder, RECEIPTS))


def stream_check_offer_hits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find the customers who have reached the target of their average-check offer."""
    retail_analytics = analytics(spark, folder)
    campaign = standard.CHECK_BY_PERIOD
    job = CheckOfferHitsJob(
        spark,
        resolve_output_folder(spark, output),
        retail_analytics.data["cards"],
        retail_analytics.check_offer_details(campaign),
        campaign.coefficient,
        retail_analytics.as_of,
    )
    return job.catch_up(read_stream(spark, folder, RECEIPTS))
