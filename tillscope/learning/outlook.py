"""Customer churn prediction and spend forecasting.

Both models are backtested on the ``horizon_days`` before the analysis time. They predict as of the
*cut-off*, the start of that holdout period, and are trained on earlier *snapshots*: each customer's
point-in-time features one or more horizons before the cut-off, and the outcomes that followed.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.times import timestamp_lit, days_between, whole_days_between
from tillscope.model import AMOUNT_SUM
from tillscope.plans.lineage import materialize

# Default number of most recent snapshots used to train the churn classifier.
TRAINING_SNAPSHOTS = 4

# Added to a customer's tenure so that a single early receipt does not inflate the purchase rate.
SMOOTHING_DAYS = 30

RISK_BANDS = 10


def customer_snapshots(
    receipts: DataFrame,
    as_of: datetime | None,
    horizon_days: int,
    max_snapshots: int | None = None,
) -> DataFrame:
    """Compute historical features and next-horizon outcomes for each customer and snapshot.

    Snapshot 1 is the cut-off, and each subsequent one is a horizon earlier, up to ``max_snapshots``
    (unlimited if None). Receipts are pre-aggregated by period, so only a few rows per customer are
    replicated across snapshots.
    """
    transaction_time = F.col("transaction_datetime")
    periods_ago = F.floor(
        whole_days_between(transaction_time, timestamp_lit(as_of)) / horizon_days
    )
    period_totals = (
        receipts.filter(transaction_time <= timestamp_lit(as_of))
        .groupBy("customer_id", periods_ago.alias("period"))
        .agg(
            F.count("*").alias("receipts"),
            F.sum("transaction_summ").alias("spend"),
            days_between(F.min(transaction_time), timestamp_lit(as_of)).alias("oldest"),
            days_between(F.max(transaction_time), timestamp_lit(as_of)).alias("newest"),
        )
    )
    lag = F.col("period") - F.col("snapshot")
    offset_days = F.col("snapshot") * horizon_days
    avg_check = F.col("spend").cast("double") / F.col("receipts")

    def sum_if(name: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(name))))

    return (
        period_totals.repartition("customer_id")
        .withColumn("earliest", F.max("period").over(Window.partitionBy("customer_id")))
        .filter(F.col("earliest") >= 1)
        .withColumn(
            "snapshot",
            F.explode(F.sequence(F.lit(1), F.least("earliest", F.lit(max_snapshots)))),
        )
        .groupBy("customer_id", "snapshot")
        .agg(
            (F.min(F.when(lag >= 0, F.col("newest"))) - offset_days).alias("idle_days"),
            (F.max("oldest") - offset_days).alias("known_days"),
            sum_if("receipts", lag >= 0).alias("all_receipts"),
            sum_if("receipts", lag == 0).alias("previous_receipts"),
            sum_if("receipts", lag.between(0, 3)).alias("recent_receipts"),
            F.percentile(F.when(lag >= 0, avg_check), 0.5, F.col("receipts")).alias(
                "usual_check"
            ),
            sum_if("spend", lag == 0).cast(AMOUNT_SUM).alias("previous_spend"),
            sum_if("spend", lag == -1).cast(AMOUNT_SUM).alias("actual_spend"),
            (sum_if("receipts", lag == -1) == 0).alias("churned"),
        )
        .filter(F.col("all_receipts") > 0)
    )


def _features() -> list[Column]:
    recency = F.col("idle_days")
    tenure = F.col("known_days")
    frequency = F.col("all_receipts") / (tenure - recency + SMOOTHING_DAYS)
    count_cols = ["all_receipts", "previous_receipts", "recent_receipts"]
    return [
        F.log(frequency),
        *map(F.log1p, [recency, tenure, frequency * recency, *count_cols]),
    ]


def fit_churn_risk(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return churn risk as an expression over snapshot columns.

    Falls back to a risk that grows with the time since the last receipt if the training data does
    not contain both classes.
    """
    if training_df.select("churned").distinct().count() < 2:
        return F.col("idle_days") / (F.col("idle_days") + 2 * SMOOTHING_DAYS)
    examples = training_df.select(
        array_to_vector(F.array(*_features())).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)

    # Round away floating-point noise, which depends on the order in which tasks finish.
    terms = [
        round(float(weight), 5) * x
        for weight, x in zip(model.coefficients, _features())
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 5)))))


def churn_prediction(
    receipts: DataFrame,
    as_of: datetime | None,
    horizon_days: int = 90,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Return each customer's churn probability (no receipt in the horizon) and the actual outcome.

    The classifier is trained on all customers in the latest ``training_snapshots`` snapshots before
    the cut-off.
    """
    snapshots = customer_snapshots(
        receipts, as_of, horizon_days, 1 + training_snapshots
    )
    snapshots = materialize(snapshots.drop("usual_check"))
    risk = fit_churn_risk(snapshots.filter(F.col("snapshot") > 1))
    return snapshots.filter(F.col("snapshot") == 1).select(
        "customer_id", "churned", risk.alias("churn_probability")
    )


def _daily_receipts() -> Column:
    return F.col("all_receipts") / (F.col("known_days") + SMOOTHING_DAYS)


def _baseline_daily_spend() -> Column:
    """Return daily receipts times the median check across periods, which is robust to outliers."""
    return _daily_receipts() * F.greatest("usual_check", F.lit(0))


def _median_multipliers(training_df: DataFrame) -> DataFrame:
    """Compute the weighted median ratio of actual to baseline spend for each risk band.

    Customers are weighted by purchase frequency, so large amounts cannot inflate their weight. The
    median comes from a histogram with 1% bins, so the window only sees a few hundred rows per band.
    """
    spend_ratio = F.col("actual_spend").cast("double") / F.col("usual_spend")
    ratio_bin = F.expm1(F.round(F.log1p(F.greatest(spend_ratio, F.lit(0))), 2))
    window = Window.partitionBy("band")
    reaches_median = 2 * F.sum("weight").over(window.orderBy("multiplier")) >= F.sum(
        "weight"
    ).over(window)
    return (
        training_df.filter(F.col("usual_spend") > 0)
        .groupBy("band", ratio_bin.alias("multiplier"))
        .agg(F.sum(F.ceil(1000 * _daily_receipts())).alias("weight"))
        .withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy("band")
        .agg(F.min("multiplier").alias("multiplier"))
    )


def spend_forecast(
    receipts: DataFrame,
    as_of: datetime | None,
    horizon_days: int = 90,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Return each customer's median spend forecast as of the cut-off, and their actual spend.

    The forecast is the customer's baseline spend per horizon times the median actual-to-baseline
    ratio of their churn risk band, computed over all earlier snapshots. Only the churn classifier
    is limited to ``training_snapshots``.
    """
    snapshots = materialize(customer_snapshots(receipts, as_of, horizon_days))
    is_training = F.col("snapshot") > 1
    risk = fit_churn_risk(
        snapshots.filter(F.col("snapshot").between(2, 1 + training_snapshots))
    )
    banded = snapshots.withColumns(
        {
            "band": F.floor(risk * RISK_BANDS),
            "usual_spend": _baseline_daily_spend() * horizon_days,
        }
    )
    multiplier = F.coalesce("multiplier", 1 - risk)
    return (
        banded.filter(~is_training)
        .join(
            F.broadcast(_median_multipliers(banded.filter(is_training))), "band", "left"
        )
        .select(
            "customer_id",
            "previous_spend",
            "actual_spend",
            (F.col("usual_spend") * multiplier).alias("predicted_spend"),
        )
    )
