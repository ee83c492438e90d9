"""Tests that models outperform their baselines on held-out data without data leakage."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import DatasetBuilder, write_tables
from tests.comparing import assert_same_rows, connect
from tillscope import Analytics, Dataset
from tillscope.functions.times import timestamp_lit
from tillscope.learning import (
    clusters,
    demand,
    lookalikes,
    outlook,
    recommendations,
    uplift,
)
from tillscope.operators.facts import customer_receipts
from tillscope.queries import mining
from tillscope.queries.definitions import get_sql_definition

AGED_RECEIPTS_SQL = """
    (SELECT *, (SELECT max(analysis_formation) FROM date_of_analysis_formation)
               - transaction_datetime AS age
     FROM card_transactions JOIN cards USING (customer_card_id))
"""


def query(data_dir: str, statement: str) -> pd.DataFrame:
    return connect(data_dir).execute(statement).df()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def receipts_until(data: Dataset, days_ago: int):
    cutoff = data.analysis_time - timedelta(days=days_ago)
    return customer_receipts(data).where(
        F.col("transaction_datetime") <= timestamp_lit(cutoff)
    )


def test_churn_model_beats_recency_and_constant_baselines(spark, medium):
    recency = query(
        medium,
        f"SELECT customer_id, epoch(min(age)) AS idle FROM {AGED_RECEIPTS_SQL} "
        "WHERE age >= INTERVAL 90 DAY GROUP BY ALL",
    )
    pdf = (
        mining.churn_prediction(spark, medium).toPandas().merge(recency, validate="1:1")
    )
    assert len(pdf) == len(recency) and pdf.churn_probability.between(0, 1).all()
    baseline_auc = roc_auc(pdf.churned, pdf.idle)
    assert roc_auc(pdf.churned, pdf.churn_probability) > baseline_auc
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < 0.6 * pdf.churned.var()


def test_spend_forecast_beats_previous_period_baseline(spark, medium):
    pdf = mining.customer_spend_forecast(spark, medium).toPandas().astype(float)
    mae = pdf.sub(pdf.actual_spend, axis=0).abs().mean()
    assert (pdf.predicted_spend >= 0).all()
    assert mae.predicted_spend < 0.9 * mae.previous_spend


def test_spend_forecast_is_robust_to_historical_outlier(spark, medium):
    data = Dataset.from_parquet(spark, medium)
    top_customer = customer_receipts(data).agg(F.mode("customer_id")).head()[0]
    outlier_id = (
        receipts_until(data, 600)
        .where(F.col("customer_id") == top_customer)
        .head()
        .transaction_id
    )
    total = F.when(F.col("transaction_id") == outlier_id, 10**9).otherwise(
        F.col("transaction_summ")
    )
    receipts = customer_receipts(data).withColumn("transaction_summ", total)
    pdf = outlook.spend_forecast(receipts, data.analysis_time).toPandas().astype(float)
    mae = pdf.sub(pdf.actual_spend, axis=0).abs().mean()
    assert mae.predicted_spend < mae.previous_spend


def test_held_out_period_boundaries_match_reference(spark, awkward):
    expected = connect(awkward).execute(f"""
        SELECT customer_id,
               sum(if(age >= INTERVAL 90 DAY AND age < INTERVAL 180 DAY, transaction_summ, 0)),
               sum(if(age < INTERVAL 90 DAY, transaction_summ, 0)),
               min(age) >= INTERVAL 90 DAY
        FROM {AGED_RECEIPTS_SQL} WHERE age >= INTERVAL 0 DAY
        GROUP BY ALL HAVING max(age) >= INTERVAL 90 DAY
    """)
    data = Dataset.from_parquet(spark, awkward)
    snapshots = outlook.customer_snapshots(
        customer_receipts(data), data.analysis_time, 90
    )
    columns = ["customer_id", "previous_spend", "actual_spend", "churned"]
    assert_same_rows(
        snapshots.where("snapshot = 1").select(columns), expected.fetchall()
    )


@pytest.mark.parametrize("model", [outlook.churn_prediction, outlook.spend_forecast])
def test_held_out_receipts_do_not_leak_into_predictions(spark, medium, model):
    data = Dataset.from_parquet(spark, medium)
    full = model(customer_receipts(data), data.analysis_time)
    train_only = model(receipts_until(data, 90).repartition(3), data.analysis_time)
    columns = ["customer_id", full.columns[-1]]
    assert_same_rows(train_only.select(columns), full.select(columns))


def test_recommendations_beat_popularity_baseline(spark, large):
    purchases = query(
        large,
        f"SELECT customer_id, sku_id, max(age) >= INTERVAL 90 DAY AS known FROM {AGED_RECEIPTS_SQL} "
        "JOIN checks USING (transaction_id) WHERE sku_amount > 0 AND age >= INTERVAL 0 DAY "
        "GROUP BY ALL",
    )
    train_skus = (
        purchases[purchases.known].groupby("customer_id").sku_id.agg(set).to_dict()
    )
    test_pairs = set(
        zip(purchases[~purchases.known].customer_id, purchases[~purchases.known].sku_id)
    )
    popular = purchases[purchases.known].sku_id.value_counts().index.tolist()
    baseline_hits = sum(
        (customer, sku) in test_pairs
        for customer, purchased in train_skus.items()
        for sku in [
            sku for sku in popular[: len(purchased) + 10] if sku not in purchased
        ][:10]
    )

    pdf = mining.sku_recommendations(spark, large).toPandas()
    pdf = pdf.sort_values(
        ["customer_id", "score", "sku_id"], ascending=[True, False, True]
    )
    assert pdf.sku_rank.tolist() == list(range(1, 11)) * len(train_skus)
    pairs = list(zip(pdf.customer_id, pdf.sku_id))
    assert not any(sku in train_skus[customer] for customer, sku in pairs)
    assert pdf.bought_later.tolist() == [pair in test_pairs for pair in pairs]
    assert pdf.bought_later.sum() > 1.25 * baseline_hits


def test_held_out_purchases_do_not_leak_into_recommendations(spark, awkward):
    data = Dataset.from_parquet(spark, awkward)
    full, train_only = (
        recommendations.sku_recommendations(
            receipts, data["checks"], data.analysis_time
        )
        for receipts in (customer_receipts(data), receipts_until(data, 90))
    )
    assert_same_rows(train_only.drop("bought_later"), full.drop("bought_later"))


def test_recommendations_are_independent_of_block_size(spark):
    rng = Random(0)
    rows = [
        (n, n % 4 * 10 + sku, 1 + sku % 3)
        for n in range(80)
        for sku in rng.sample(range(14), 5)
    ]
    purchases = spark.createDataFrame(
        pd.DataFrame(rows, columns=["customer_id", "sku_id", "times"])
    )
    assert_same_rows(
        *(recommendations.recommend(purchases, block_rows=size) for size in (9, 1000))
    )


def test_small_catalog_recommends_all_unpurchased_products(spark):
    skus_by_customer = {1: [1, 2, 3, 4], 2: [1], 3: [2, 3]}
    rows = [
        (customer, sku, 2)
        for customer, skus in skus_by_customer.items()
        for sku in skus
    ]
    purchases = spark.createDataFrame(rows, "customer_id long, sku_id long, times long")
    recommended = recommendations.recommend(purchases, block_rows=3)
    expected = [(2, 2), (2, 3), (2, 4), (3, 1), (3, 4)]
    assert_same_rows(recommended.select("customer_id", "sku_id"), expected)


def test_demand_forecast_beats_last_week_baseline(spark, large):
    weekly = query(
        large,
        "SELECT group_id, date_trunc('week', transaction_datetime) AS week, "
        "sum(sku_amount) AS amount "
        "FROM checks JOIN card_transactions USING (transaction_id) JOIN sku USING (sku_id) "
        "WHERE sku_amount > 0 AND group_id IS NOT NULL GROUP BY ALL",
    ).pivot_table("amount", "group_id", "week", fill_value=0)
    history, actual = (
        weekly.loc[:, :"2022-06-13"],
        weekly.loc[:, "2022-06-20":"2022-08-08"],
    )
    history, actual = history[history.any(axis=1)], actual[history.any(axis=1)]

    pdf = mining.group_demand_forecast(spark, large).toPandas()
    pivoted = pdf.pivot(index="group_id", columns="week_start").astype(float)
    assert list(pivoted.actual_amount.columns) == [
        week.date() for week in actual.columns
    ]
    np.testing.assert_allclose(pivoted.actual_amount, actual)
    error = np.abs(pivoted.forecast_amount.values - actual.values).sum()
    assert error < 0.9 * np.abs(history.values[:, -1:] - actual.values).sum()


@pytest.mark.parametrize("week", [0, 100, 139])
def test_demand_forecast_is_robust_to_single_bulk_order(week):
    seasonal_mean = 100 + 30 * np.sin(
        2 * np.pi * np.arange(148) / demand.WEEKS_PER_YEAR
    )
    history = np.random.default_rng(0).poisson(seasonal_mean[:140]).astype(float)
    history[week] += history.sum() / 2
    np.testing.assert_allclose(
        demand.forecast_series(history, 8), seasonal_mean[140:], rtol=0.1
    )


@pytest.mark.parametrize("level", [20, 400])
def test_demand_forecast_adapts_to_level_shift(level):
    history = np.random.default_rng(0).poisson([100] * 132 + [level] * 8).astype(float)
    assert np.abs(demand.forecast_series(history, 8) - level).max() < 0.25 * abs(
        level - 100
    )


def test_held_out_lines_do_not_leak_into_demand_forecast(spark, awkward):
    data = Dataset.from_parquet(spark, awkward)
    train_df = data["card_transactions"].where(
        F.col("transaction_datetime") < timestamp_lit("2022-06-20")
    )
    full, train_only = (
        demand.group_demand_forecast(
            receipts, data["checks"], data["sku"], data.analysis_time
        )
        for receipts in (data["card_transactions"], train_df)
    )
    assert_same_rows(train_only.drop("actual_amount"), full.drop("actual_amount"))


def test_clusters_are_compact_and_deterministic(spark, medium):
    features = query(medium, get_sql_definition("customers_view")).set_index(
        "customer_id"
    )[clusters.FEATURES]
    pdf = mining.customer_clusters(spark, medium).toPandas().set_index("customer_id")
    pdf = pdf.loc[features.index]
    log_features = np.log1p(features.clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(pdf.cluster_id).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.cluster_id]
    )
    assert (distances.argmin(1) == pdf.cluster_id).mean() >= 0.98
    assert (pdf.distance**2).sum() <= 0.35 * (points.values**2).sum()

    reordered = spark.createDataFrame(features.reset_index().iloc[::-1])
    assert_same_rows(clusters.customer_clusters(reordered), pdf.itertuples())


def assert_good_matches(periods: pd.DataFrame, matches: pd.DataFrame) -> None:
    profiles = periods.pivot_table(
        "group_purchase", "customer_id", "group_id", fill_value=0
    )
    unit_vectors = profiles.values / np.linalg.norm(
        profiles.values, axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    matches = matches.sort_values(["customer_id", "match_rank"])
    rows, columns = map(
        profiles.index.get_indexer, (matches.customer_id, matches.similar_customer_id)
    )
    assert matches.match_rank.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert not matches.duplicated(["customer_id", "similar_customer_id"]).any()
    assert (np.diff(matches.similarity.values.reshape(-1, 5)) <= 0).all()
    np.testing.assert_allclose(
        matches.similarity, similarities[rows, columns], atol=1e-9
    )
    assert (matches.similarity >= np.sort(similarities)[rows, -5] - 0.01).mean() >= 0.85


@pytest.mark.parametrize("block", [48, 1024])
def test_lookalikes(spark, medium, block):
    periods = query(medium, get_sql_definition("periods_view"))
    periods = periods[["customer_id", "group_id", "group_purchase"]]
    # Add identical profiles, making up a third of all customers.
    identical = pd.DataFrame(
        {"customer_id": range(-280, 0), "group_id": 1, "group_purchase": 2}
    )
    periods = pd.concat([periods, identical])
    matches = lookalikes.lookalike_customers(
        spark.createDataFrame(periods), block=block
    )
    assert_good_matches(periods, matches.toPandas())


def test_lookalikes_when_cells_are_far_larger_than_a_block(spark, medium, monkeypatch):
    monkeypatch.setattr(lookalikes, "MAX_LANDMARKS", 2)
    periods = query(medium, get_sql_definition("periods_view"))[
        ["customer_id", "group_id", "group_purchase"]
    ]
    matches = lookalikes.lookalike_customers(spark.createDataFrame(periods), block=48)
    assert_good_matches(periods, matches.toPandas())


def test_lookalikes_raise_when_quality_target_is_not_met(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "PATIENCE", 0)
    periods = spark.range(9).selectExpr(
        "id customer_id", "id % 3 group_id", "1L group_purchase"
    )
    with pytest.raises(RuntimeError, match="audited"):
        lookalikes.lookalike_customers(periods, quality=1.1)


def test_lookalikes_return_all_pairs_for_few_customers(spark, tmp_path):
    builder = (
        DatasetBuilder()
        .sell(1, "2022-01-01", 1)
        .sell(2, "2022-01-01", 1)
        .sell(3, "2022-01-01", 2)
    )
    matches = mining.lookalike_customers(
        spark, write_tables(tmp_path, builder.tables())
    )
    assert_same_rows(
        matches.drop("match_rank"),
        [(1, 2, 1.0), (1, 3, 0.0), (2, 1, 1.0), (2, 3, 0.0), (3, 1, 0.0), (3, 2, 0.0)],
    )


def test_uplift_identifies_responsive_customers_despite_product_confounding(spark):
    rng, rows = Random(0), []
    for customer in range(60):
        for _ in range(150):
            sku = rng.randrange(4)
            rate = rng.choice([0, 0, 0.1, 0.2] + [0.3] * sku)
            response = 5 if customer % 2 else 0
            quantity = (1 + 3 * sku) * (1 + response * rate) * rng.uniform(0.8, 1.2)
            value = 100 * quantity
            rows.append(
                (customer, sku, quantity, value, value * rate, 40 * quantity, 1)
            )
    columns = "customer_id sku_id sku_amount sku_summ sku_discount line_cost line_count".split()
    lines = spark.createDataFrame(rows, columns)
    lines = lines.withColumn("transaction_datetime", timestamp_lit("2022-01-01"))

    pdf = uplift.offer_uplift(lines, datetime(2022, 6, 1)).toPandas()
    responsive = pdf[pdf.customer_id % 2 == 1]
    unresponsive = pdf[pdf.customer_id % 2 == 0]
    assert responsive.discount_response.mean() == pytest.approx(5, abs=0.5)
    assert unresponsive.discount_response.mean() == pytest.approx(0, abs=0.2)
    # With a margin of 60% and a response of 5, the margin peaks at a discount of 20%.
    assert (
        set(responsive.offer_discount_depth) == {20}
        and (responsive.extra_margin > 0).all()
    )
    assert (
        set(unresponsive.offer_discount_depth) == {0}
        and (unresponsive.extra_margin == 0).all()
    )


def test_discount_response_predicts_held_out_quantities(spark, large):
    analytics = Analytics(Dataset.from_parquet(spark, large))
    is_held_out = F.col("transaction_id") % 4 == 0
    rate = F.col("sku_discount") / F.col("sku_summ")
    estimates = uplift.offer_uplift(
        analytics.lines.where(~is_held_out), analytics.as_of
    )
    valid_lines = analytics.lines.where(
        "sku_amount > 0 AND sku_discount >= 0 AND sku_discount < sku_summ"
    )
    pdf = (
        valid_lines.join(estimates, "customer_id")
        .select(
            "sku_id",
            is_held_out,
            F.col("sku_amount").cast("double"),
            1 + F.col("discount_response") * rate,
        )
        .toDF("sku", "unseen", "quantity", "lift")
        .toPandas()
    )

    def compute_mse(lift: pd.Series) -> float:
        train_means = (
            pdf.assign(lift=lift)[~pdf.unseen]
            .groupby("sku")[["quantity", "lift"]]
            .mean()
        )
        residuals = pdf.quantity / pdf.sku.map(
            train_means.quantity
        ) - lift / pdf.sku.map(train_means.lift)
        return (residuals[pdf.unseen] ** 2).mean()

    assert compute_mse(pdf.lift) < compute_mse(pdf.lift * 0 + 1)


@pytest.mark.parametrize(
    "job, expected",
    [
        (mining.customer_clusters, 1),
        (mining.churn_prediction, 1),
        (mining.customer_spend_forecast, 1),
        (mining.offer_uplift, 1),
        (mining.group_demand_forecast, 8),
        (mining.lookalike_customers, 0),
        (mining.sku_recommendations, 0),
    ],
)
def test_models_handle_empty_and_single_receipt_inputs(spark, tmp_path, job, expected):
    assert job(spark, write_tables(tmp_path / "none", {})).isEmpty()
    single_receipt_dir = write_tables(
        tmp_path / "one", DatasetBuilder().sell(1, "2022-01-01").tables()
    )
    pdf = job(spark, single_receipt_dir).toPandas()
    assert len(pdf) == expected
    assert np.isfinite(pdf.iloc[:, -1].astype(float)).all()
