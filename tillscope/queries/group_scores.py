"""Jobs that each compute one score for all applicable (customer, product group) pairs."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import facts, groups
from tillscope.queries.standard import analytics


def purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last purchase times, purchase count and days per purchase."""
    return facts.purchase_span(analytics(spark, folder).pair_totals)


def min_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum positive discount, or 0, using the periods view's column name."""
    return facts.min_discount(analytics(spark, folder).lines)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days between a customer's consecutive purchases in a product group."""
    return groups.purchase_intervals(analytics(spark, folder).lines)


def group_margin_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin over the 365 days before the analysis time."""
    return analytics(spark, folder).group_margin("period", 365)


def group_margin_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin over the latest 1,000 purchases across the retail chain."""
    return analytics(spark, folder).group_margin("quantity", 1000)


def group_affinity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the group's share of the customer's purchases during the period they bought it."""
    return groups.group_affinity_index(analytics(spark, folder).pairs)


def group_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days since the last purchase divided by the average days per purchase."""
    pipeline = analytics(spark, folder)
    return groups.group_churn_rate(pipeline.pair_totals, pipeline.as_of)


def group_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much purchase intervals deviate from the typical interval."""
    return groups.group_stability_index(analytics(spark, folder).pairs)


def group_discount_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of discounted lines to purchases."""
    return groups.group_discount_share(analytics(spark, folder).pair_totals)


def group_minimum_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum positive discount, or 0, using the groups view's column name."""
    return groups.group_minimum_discount(analytics(spark, folder).lines)


def group_average_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of the amount paid to the total at list price."""
    return groups.group_average_discount(analytics(spark, folder).lines)
