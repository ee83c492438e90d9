"""Exact and approximate reports on customers, segments and products."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import lifecycle, reports, sketches
from tillscope.operators.facts import customer_receipts
from tillscope.queries.standard import analytics
from tillscope.sources.dataset import Dataset


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM) from receipt-level data."""
    data = Dataset.from_parquet(spark, folder)
    return lifecycle.customer_rfm_scores(customer_receipts(data), data.analysis_time)


def customer_monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's churn rate as of the start of each month."""
    pipeline = analytics(spark, folder)
    return lifecycle.customer_monthly_churn(pipeline.sales, pipeline.as_of)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer transitions between the 27 segments over one year."""
    pipeline = analytics(spark, folder)
    return lifecycle.segment_migration(pipeline.sales, pipeline.as_of)


def repurchase_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Return product groups due for repurchase, based on each customer's purchase intervals."""
    pipeline = analytics(spark, folder)
    return lifecycle.repurchase_reminders(pipeline.lines, pipeline.as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly customer retention for cohorts defined by first purchase month."""
    data = Dataset.from_parquet(spark, folder)
    return lifecycle.cohort_retention(customer_receipts(data), data.analysis_time)


def trailing_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each receipt with the customer's average over the preceding 90 days."""
    return lifecycle.trailing_customer_spend(
        customer_receipts(Dataset.from_parquet(spark, folder))
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer count, revenue and margin by segment and primary store."""
    pipeline = analytics(spark, folder)
    return reports.segment_summary(pipeline.lines, pipeline.as_of)


def segment_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's ten most widely bought products, compared with all customers."""
    pipeline = analytics(spark, folder)
    return reports.segment_top_skus(
        pipeline.lines, pipeline.customers_view(), pipeline.as_of
    )


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue, discounts, margin and reach by month, store and group, with subtotals."""
    return reports.margin_rollup(analytics(spark, folder).customer_lines)


def sku_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each store's products as A, B or C by margin contribution."""
    pipeline = analytics(spark, folder)
    return reports.sku_abc_classes(pipeline.lines, pipeline.as_of)


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how purchase quantity increases with the discount for each product group."""
    data = Dataset.from_parquet(spark, folder)
    return reports.discount_response(data["checks"], data["sku"])


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer counts per store and month, with subtotals."""
    return sketches.active_customers(
        customer_receipts(Dataset.from_parquet(spark, folder))
    )


def approx_check_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of receipt totals per store and year."""
    return sketches.check_quantiles(
        Dataset.from_parquet(spark, folder)["card_transactions"]
    )


def approx_customer_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Assign average check and frequency bands using approximate thresholds."""
    return sketches.customer_bands(analytics(spark, folder).sales)


def approx_group_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of shared customers for each pair of product groups."""
    return sketches.group_overlap(analytics(spark, folder).lines)
