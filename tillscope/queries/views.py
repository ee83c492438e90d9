"""Entry points for the five views. Each also registers a SQL view of the same name."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.queries.standard import analytics


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipt lines enriched with customer, product group, prices and analysis time."""
    return analytics(spark, folder).register("sales_lines")


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend and cost of goods per customer, receipt and product group."""
    return analytics(spark, folder).register("purchase_history")


def periods_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase period, frequency and minimum discount per customer and group."""
    return analytics(spark, folder).register("periods_view")


def customers_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's primary store and check/frequency/churn segment (one of 27)."""
    return analytics(spark, folder).register("customers_view")


def groups_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return affinity, churn, stability, margin and discount metrics per customer and group."""
    return analytics(spark, folder).register("groups_view")
