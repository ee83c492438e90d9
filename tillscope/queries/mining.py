"""Data mining and ML jobs: basket analysis, graph analysis, similarity search and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.learning import (
    clusters,
    demand,
    lookalikes,
    outlook,
    recommendations,
    uplift,
)
from tillscope.operators import baskets, customers, households, network
from tillscope.operators.facts import customer_receipts
from tillscope.queries.standard import analytics
from tillscope.sources.dataset import Dataset


def sku_pair_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for product pairs that occur in at least five baskets."""
    return baskets.sku_pair_lift(Dataset.from_parquet(spark, folder)["checks"])


def frequent_group_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets of product groups bought on the same receipt."""
    data = Dataset.from_parquet(spark, folder)
    return baskets.frequent_group_sets(data["checks"], data["sku"])


def sku_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return network.copurchase_rank(Dataset.from_parquet(spark, folder)["checks"])


def sku_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect product communities (shopping missions) in the co-purchase graph."""
    return network.sku_communities(Dataset.from_parquet(spark, folder)["checks"])


def customer_households(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into households by shared phone numbers and email addresses."""
    data = Dataset.from_parquet(spark, folder)
    return households.customer_households(
        data["personal_data"], customer_receipts(data)
    )


def lookalike_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each customer's five nearest neighbours by product group mix."""
    return lookalikes.lookalike_customers(analytics(spark, folder).periods_view())


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into eight segments by average check, frequency and inactivity."""
    pipeline = analytics(spark, folder)
    scores = customers.with_measures(
        customers.filter_existing_customers(pipeline.customer_totals), pipeline.as_of
    )
    return clusters.customer_clusters(scores)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict customer churn, backtested on the last 90 days."""
    data = Dataset.from_parquet(spark, folder)
    return outlook.churn_prediction(customer_receipts(data), data.analysis_time)


def customer_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each customer's 90-day spend, backtested on the last 90 days."""
    data = Dataset.from_parquet(spark, folder)
    return outlook.spend_forecast(customer_receipts(data), data.analysis_time)


def sku_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products for each customer, backtested on the last 90 days."""
    data = Dataset.from_parquet(spark, folder)
    return recommendations.sku_recommendations(
        customer_receipts(data), data["checks"], data.analysis_time
    )


def group_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weekly demand per product group, backtested on the last eight complete weeks."""
    data = Dataset.from_parquet(spark, folder)
    return demand.group_demand_forecast(
        data["card_transactions"], data["checks"], data["sku"], data.analysis_time
    )


def offer_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's margin uplift from a discount and the most profitable depth."""
    pipeline = analytics(spark, folder)
    return uplift.offer_uplift(pipeline.lines, pipeline.as_of)
