"""Jobs that compute each customer score independently."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import customers
from tillscope.queries.standard import analytics


def _select_measure(
    spark: SparkSession, folder: str, name: str, seen_only: bool = False
) -> DataFrame:
    pipeline = analytics(spark, folder)
    scores = customers.with_measures(pipeline.customer_totals, pipeline.as_of)
    return (
        customers.filter_existing_customers(scores) if seen_only else scores
    ).select("customer_id", name)


def customer_average_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's mean receipt total, weighted by line count."""
    return _select_measure(spark, folder, "customer_average_check")


def customer_average_check_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by average check: High (top 10%), Medium (up to 35%) or Low."""
    segments = customers.with_bands(analytics(spark, folder).customer_totals)
    return segments.select("customer_id", "customer_average_check_segment")


def customer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from each customer's first to last purchase, divided by sales line count."""
    return _select_measure(spark, folder, "customer_frequency")


def customer_frequency_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by frequency: Often (top 10%), Occasionally (up to 35%) or Rarely."""
    segments = customers.with_bands(analytics(spark, folder).customer_totals)
    return segments.select("customer_id", "customer_frequency_segment")


def customer_inactive_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days since each customer's latest purchase as of the analysis time."""
    return _select_measure(spark, folder, "customer_inactive_period", seen_only=True)


def customer_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's inactive period divided by their frequency."""
    return _select_measure(spark, folder, "customer_churn_rate", seen_only=True)


def customer_churn_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by churn rate: Low (up to 2), Medium (up to 5) or High."""
    return _select_measure(spark, folder, "customer_churn_segment", seen_only=True)


def customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's segment number, from 1 to 27."""
    return (
        analytics(spark, folder)
        .customers_view()
        .select("customer_id", "customer_segment")
    )


def recent_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's latest sales lines by store."""
    return customers.recent_stores(analytics(spark, folder).sales)


def single_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose latest sales lines all come from one store, along with that store."""
    return customers.single_store_customers(analytics(spark, folder).sales)


def latest_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest purchase store and time, breaking ties by lowest store id."""
    totals = analytics(spark, folder).customer_totals
    return totals.select("customer_id", "latest_store", "last_purchase")


def customer_primary_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's primary store: their only recent store, or else their latest one.

    A customer's only recent store is also their latest, so one aggregation covers both cases.
    """
    return _select_measure(spark, folder, "customer_primary_store")
