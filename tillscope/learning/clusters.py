"""K-means customer segmentation, as an alternative to the 27 fixed segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillscope.plans.lineage import materialize

FEATURES = ["customer_average_check", "customer_frequency", "customer_inactive_period"]

CUSTOMERS_PER_PARTITION = 200_000
MIN_PARTITIONS = 8


def _standardise(name: str, stats: Row) -> Column:
    if stats.low == stats.high:
        return F.lit(0.0)
    # Round to 12 significant digits to remove floating-point noise from the summation order.
    mean, stddev = (float(f"{value:.12g}") for value in (stats.mean, stats.deviation))
    return (F.col(name) - mean) / stddev


def customer_clusters(
    scores: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each customer to a cluster and compute the distance to its centroid.

    The features are average check, frequency and inactivity, log-transformed and standardised.
    """
    log_features = materialize(
        scores.select(
            "customer_id",
            *[F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in FEATURES],
        )
    )
    aggregates = {"low": F.min, "high": F.max, "mean": F.avg, "deviation": F.stddev_pop}
    summary = log_features.agg(
        F.count("*").alias("customers"),
        *[
            F.struct(
                *[agg_fn(name).alias(stat) for stat, agg_fn in aggregates.items()]
            ).alias(name)
            for name in FEATURES
        ],
    ).head()
    if all(summary[name].low == summary[name].high for name in FEATURES):
        single_cluster_columns = {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        return log_features.select("customer_id").withColumns(single_cluster_columns)

    points = log_features.withColumns(
        {name: _standardise(name, summary[name]) for name in FEATURES}
    ).withColumn("features", array_to_vector(F.array(*FEATURES)))

    # K-means initialisation samples by position, so partitioning and order must be deterministic.
    num_partitions = summary.customers // CUSTOMERS_PER_PARTITION + MIN_PARTITIONS
    ordered = points.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    assigned = kmeans.fit(ordered).transform(points)

    centroids = assigned.groupBy("cluster_id").agg(
        *[F.avg(n).alias(f"mean_{n}") for n in FEATURES]
    )
    squared_diffs = [(F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES]
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        "customer_id", "cluster_id", F.sqrt(sum(squared_diffs)).alias("distance")
    )
