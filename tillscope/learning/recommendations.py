"""Collaborative filtering recommendations for products a customer has not yet purchased.

The model uses correspondence analysis. It takes the residuals of each customer's purchases against
the overall distribution and keeps the top latent factors of that matrix, found by subspace
iteration (Halko, Martinsson and Tropp, 2011). A score is the product's expected share of the
customer's purchases.

The same model is used at any scale. Product loadings and customer factors are DataFrames, and each
iteration joins the purchases with both. Only factor-level aggregates are collected to the driver.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.arrays import top_k_indices, flatten, search_sorted
from tillscope.functions.times import timestamp_lit, days
from tillscope.plans.lineage import ScratchTables, materialize
from tillscope.sources.dataset import create_empty_df

NUM_FACTORS = 32
ITERATIONS = 3

# Pseudo-count added to a customer's purchases so that a short history affects the scores less.
PRIOR_PURCHASES = 10

# Approximate number of products, and of customers, per task, and of scores computed per batch.
BLOCK_ROWS = 50_000
SCORES_PER_STEP = 2_000_000

SCORE_SCALE = 1e9

SCORE_SCHEMA = "customer_id bigint, sku_id bigint, score double"


def _weighted_sum(weight: Column, vector_col: str, size: int) -> Column:
    """Return an aggregate expression for the element-wise weighted sum of a vector column."""
    return F.array(*[F.sum(weight * F.col(vector_col)[index]) for index in range(size)])


def _centre_vector(vector: Column, scale: Column, centre: list[float]) -> Column:
    return F.zip_with(vector, F.lit(centre), lambda value, mean: value - scale * mean)


def _compute_customer_factors(
    purchases: DataFrame, products: DataFrame, rank: int
) -> DataFrame:
    """Compute each customer's ``total`` weight and latent factor vector (``taste``)."""
    sqrt_mass, total = F.col("root"), F.col("total")
    expected = products.agg(_weighted_sum(sqrt_mass, "loading", rank)).head()[0]
    factors = F.transform(
        _centre_vector(F.col("observed"), total, expected),
        lambda residual: residual / (total + PRIOR_PURCHASES),
    )
    return (
        purchases.join(products, "sku_id")
        .groupBy("customer_id")
        .agg(
            F.sum("weight").alias("total"),
            _weighted_sum(F.col("weight") / sqrt_mass, "loading", rank).alias(
                "observed"
            ),
        )
        .select("customer_id", total, factors.alias("taste"))
    )


def _update_loadings(
    purchases: DataFrame, products: DataFrame, customer_factors: DataFrame, rank: int
) -> DataFrame:
    """Compute the unnormalised product loadings for the next iteration."""
    sqrt_mass = F.col("root")
    expected = customer_factors.agg(
        _weighted_sum(F.col("total"), "taste", rank)
    ).head()[0]
    observed = F.transform("observed", lambda value: value / sqrt_mass)
    return (
        purchases.join(customer_factors, "customer_id")
        .groupBy("sku_id")
        .agg(_weighted_sum(F.col("weight"), "taste", rank).alias("observed"))
        .join(products, "sku_id")
        .select(
            "sku_id",
            sqrt_mass,
            _centre_vector(observed, sqrt_mass, expected).alias("loading"),
        )
    )


def _orthonormalise(products: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise loadings, preserving the span. Factors with near-zero eigenvalues become 0."""
    gram = dict(
        products.select("loading", F.posexplode("loading"))
        .groupBy("pos")
        .agg(_weighted_sum(F.col("col"), "loading", rank))
        .collect()
    )
    eigenvalues, eigenvectors = np.linalg.eigh([gram[index] for index in range(rank)])
    nonzero = eigenvalues > max(eigenvalues[-1], 1) * 1e-12
    whitening = (
        eigenvectors * nonzero / np.sqrt(np.where(nonzero, eigenvalues, 1))
    ).T.tolist()

    def dot_with_loading(weights: Column) -> Column:
        terms = F.zip_with(weights, "loading", lambda weight, value: weight * value)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    matrix = F.from_json(F.lit(str(whitening)), "array<array<double>>")
    return products.withColumn("loading", F.transform(matrix, dot_with_loading))


def _top_unpurchased_products(
    customers: pa.Table, products: pa.Table, count: int
) -> pa.Table:
    """Return each customer's top ``count`` products, excluding those already purchased."""
    empty_columns = {
        "customer_id": np.zeros(0, int),
        "sku_id": np.zeros(0, int),
        "score": np.zeros(0),
    }
    results = [pa.record_batch(empty_columns)]
    if not len(products):
        return pa.Table.from_batches(results)
    products = products.sort_by("sku_id")
    sku_ids = products["sku_id"].to_numpy()
    sqrt_masses = products["root"].to_numpy()
    loadings = np.stack(products["loading"].to_numpy()).T * sqrt_masses
    for batch in customers.to_batches(SCORES_PER_STEP // len(sku_ids) + 1):
        scores = (
            sqrt_masses**2
            + flatten(batch["taste"])[0].reshape(-1, len(loadings)) @ loadings
        )
        purchased_skus, customer_idx = flatten(batch["owned"])
        sku_idx, in_block = search_sorted(sku_ids, purchased_skus)
        scores[customer_idx[in_block], sku_idx[in_block]] = -np.inf

        # Round away floating-point noise from summation order; break ties by lowest product id.
        quantised = np.rint(scores * SCORE_SCALE)
        row_idx, col_idx = top_k_indices(
            quantised - np.linspace(0, 0.5, len(sku_ids)), count
        )
        ids = batch["customer_id"].to_numpy()[row_idx]
        top_scores = quantised[row_idx, col_idx] / SCORE_SCALE
        results.append(
            pa.record_batch([ids, sku_ids[col_idx], top_scores], list(empty_columns))
        )
    return pa.Table.from_batches(results)


def _score_blocks(
    customers: DataFrame, products: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Return each customer's top products per catalogue block, by block matrix multiplication."""
    parallelism = customers.sparkSession.sparkContext.defaultParallelism
    num_blocks = {
        "customer": customers.count() // block_rows + parallelism,
        "sku": products.count() // block_rows + 1,
    }

    def group_by_block_pair(df: DataFrame, side: str, other_side: str):
        return (
            df.withColumn(
                f"{side}_block", F.pmod(F.hash(f"{side}_id"), num_blocks[side])
            )
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_side] - 1))),
            )
            .groupBy("customer_block", "sku_block")
        )

    cogrouped = group_by_block_pair(customers, "customer", "sku").cogroup(
        group_by_block_pair(products, "sku", "customer")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _top_unpurchased_products(left, right, count), SCORE_SCHEMA
    )


def _fit_and_score(
    purchase_counts: DataFrame, count: int, block_rows: int, scratch: ScratchTables
) -> DataFrame:
    # Dampen repeat purchases, which are a weaker preference signal than the first purchase.
    purchases = purchase_counts.select(
        "customer_id", "sku_id", F.sqrt("times").alias("weight")
    )
    catalogue = scratch.table(
        purchases.groupBy("sku_id").agg(F.sum("weight").alias("weight"))
    )
    num_products, total_weight = catalogue.agg(F.count("*"), F.sum("weight")).head()
    if not num_products:
        return create_empty_df(purchase_counts.sparkSession, SCORE_SCHEMA)

    # With nearly as many factors as products, the model would overfit to past purchases.
    rank = min(NUM_FACTORS, num_products // 8 + 1)
    sqrt_mass = F.sqrt(F.col("weight") / total_weight)
    random_loading = F.transform(
        F.lit(list(range(rank))),
        lambda n: sqrt_mass * F.xxhash64("sku_id", n) / 2.0**63,
    )
    products = catalogue.select(
        "sku_id", sqrt_mass.alias("root"), random_loading.alias("loading")
    )
    customer_factors = scratch.table(
        _compute_customer_factors(purchases, products, rank)
    )
    for _ in range(ITERATIONS):
        unnormalised = scratch.replace(
            products, _update_loadings(purchases, products, customer_factors, rank)
        )
        products = scratch.replace(unnormalised, _orthonormalise(unnormalised, rank))
        customer_factors = scratch.replace(
            customer_factors, _compute_customer_factors(purchases, products, rank)
        )
    purchased_skus = purchases.groupBy("customer_id").agg(
        F.collect_list("sku_id").alias("owned")
    )
    return _score_blocks(
        customer_factors.join(purchased_skus, "customer_id", "left"),
        products,
        count,
        block_rows,
    )


def recommend(
    purchase_counts: DataFrame, count: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products.

    ``purchase_counts`` holds materialised ``customer_id, sku_id, times`` rows. ``block_rows`` limits
    memory use per task and does not affect the result.
    """
    window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku_id")
    with ScratchTables() as scratch:
        return materialize(
            _fit_and_score(purchase_counts, count, block_rows, scratch)
            .select(
                "customer_id",
                F.row_number().over(window).alias("sku_rank"),
                "sku_id",
                "score",
            )
            .filter(F.col("sku_rank") <= count)
        )


def sku_recommendations(
    receipts: DataFrame,
    checks: DataFrame,
    as_of: datetime | None,
    horizon_days: int = 90,
    count: int = 10,
) -> DataFrame:
    """Return recommendations as of ``horizon_days`` ago, flagging the products purchased since."""
    transaction_time = F.col("transaction_datetime")
    flagged_receipts = receipts.filter(transaction_time <= timestamp_lit(as_of)).select(
        "transaction_id",
        "customer_id",
        (transaction_time > timestamp_lit(as_of) - days(horizon_days)).alias("later"),
    )
    purchase_counts = materialize(
        checks.filter(F.col("sku_amount") > 0)
        .join(flagged_receipts, "transaction_id")
        .groupBy("customer_id", "sku_id")
        .agg(F.count_if(~F.col("later")).alias("times"))
    )
    new_in_holdout = purchase_counts.filter(F.col("times") == 0)
    return (
        recommend(purchase_counts.filter(F.col("times") > 0), count)
        .join(new_in_holdout, ["customer_id", "sku_id"], "left")
        .withColumn("bought_later", F.col("times").isNotNull())
        .select("customer_id", "sku_rank", "sku_id", "score", "bought_later")
    )
