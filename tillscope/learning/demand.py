"""Weekly demand forecasts per product group, from trend, yearly seasonality and recent level."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.times import timestamp_lit, week_start
from tillscope.model import AMOUNT_SUM, TIME
from tillscope.plans.lineage import materialize

WEEKS_PER_YEAR = 365.25 / 7
HARMONICS = 2
RIDGE = 5.0
LEVEL_HALF_LIFE_WEEKS = 6

# Each week is compared with a centred rolling median over NEIGHBOURHOOD_WEEKS. At OUTLIER_SCALE
# times the typical deviation from that median, its weight in the fit drops to a quarter.
NEIGHBOURHOOD_WEEKS = 5
OUTLIER_SCALE = 6

# Level shifts starting SHIFT_WEEKS ago are fitted so that they are not mistaken for seasonality.
# A shift is used only if it cuts the squared error below SHIFT_ERROR_SHARE of the no-shift error.
SHIFT_WEEKS = range(3, 27)
SHIFT_ERROR_SHARE = 0.8


def weekly_demand(
    receipts: DataFrame, checks: DataFrame, sku: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Sum quantities per group and complete week before ``as_of``; the latest ``week`` is -1."""
    time = F.col("transaction_datetime")
    this_week = week_start(timestamp_lit(as_of))
    receipt_weeks = receipts.filter(time < this_week.cast(TIME)).select(
        "transaction_id",
        (F.datediff(week_start(time), this_week) / 7).cast("int").alias("week"),
    )
    return (
        checks.filter(F.col("sku_amount") > 0)
        .join(sku.filter(F.col("group_id").isNotNull()), "sku_id")
        .join(receipt_weeks, "transaction_id")
        .groupBy("group_id", "week")
        .agg(F.sum("sku_amount").alias("amount"))
    )


def _robust_weights(values: np.ndarray) -> np.ndarray:
    """Return weights near 1 for weeks close to the rolling median and near 0 for outliers."""
    padded = np.pad(values, NEIGHBOURHOOD_WEEKS // 2, mode="reflect")
    deviation = np.abs(
        values - np.median(sliding_window_view(padded, NEIGHBOURHOOD_WEEKS), axis=1)
    )
    typical_deviation = np.quantile(deviation, 0.75) + 0.01 * np.median(values) + 1e-9
    return (1 + (deviation / (OUTLIER_SCALE * typical_deviation)) ** 2) ** -2


def forecast_series(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` weeks of a series.

    Fits a weighted ridge regression on square roots, which stabilise the variance of counts.
    Outlier weeks, such as one with a bulk order, are downweighted. The level is adjusted by the
    recency-weighted median residual, so it tracks sustained changes but not one-week spikes.
    """
    weeks = np.arange(-len(history), horizon)
    years = weeks / WEEKS_PER_YEAR
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * years)
        for harmonic in range(1, HARMONICS + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    weights, observed = _robust_weights(sqrt_y := np.sqrt(history)), weeks < 0

    def fit_curve(shift_weeks: int) -> tuple[float, np.ndarray]:
        design = np.column_stack(
            [np.ones(len(weeks)), weeks >= -shift_weeks, years, *fourier_terms]
        )
        penalty = np.diag([0, 0.1, *[RIDGE] * (design.shape[1] - 2)])
        xt_w = design[observed].T * weights
        curve = design @ np.linalg.solve(
            xt_w @ design[observed] + penalty, xt_w @ sqrt_y
        )
        error = weights @ (sqrt_y - curve[observed]) ** 2
        return error / (SHIFT_ERROR_SHARE if shift_weeks else 1), curve

    _, curve = min(map(fit_curve, [0, *SHIFT_WEEKS]), key=lambda fit: fit[0])
    recency = 0.5 ** (-weeks[observed] / LEVEL_HALF_LIFE_WEEKS)
    level = np.quantile(
        sqrt_y - curve[observed], 0.5, weights=recency, method="inverted_cdf"
    )
    return np.maximum(curve[~observed] + level, 0) ** 2


def group_demand_forecast(
    receipts: DataFrame,
    checks: DataFrame,
    sku: DataFrame,
    as_of: datetime | None,
    horizon: int = 8,
) -> DataFrame:
    """Backtest each group on the last ``horizon`` complete weeks, returning forecasts and actuals.

    One small model is fitted per group on the preceding weeks, with one row per calendar week.
    """

    def forecast_group(series: pa.Table) -> pa.Table:
        observed_weeks = series["week"].to_numpy()
        history = np.zeros(-horizon - observed_weeks.min())
        history[observed_weeks - observed_weeks.min()] = series["amount"].to_numpy()
        return pa.table(
            {
                "group_id": pa.repeat(series["group_id"][0], horizon),
                "week": np.arange(-horizon, 0, dtype=np.int32),
                "forecast_amount": forecast_series(history, horizon),
            }
        )

    demand = materialize(weekly_demand(receipts, checks, sku, as_of))
    return (
        demand.filter(F.col("week") < -horizon)
        .withColumn("amount", F.col("amount").cast("double"))
        .groupBy("group_id")
        .applyInArrow(
            forecast_group, "group_id bigint, week int, forecast_amount double"
        )
        .join(demand, ["group_id", "week"], "left")
        .select(
            "group_id",
            F.date_add(week_start(timestamp_lit(as_of)), 7 * F.col("week")).alias(
                "week_start"
            ),
            F.zeroifnull("amount").cast(AMOUNT_SUM).alias("actual_amount"),
            "forecast_amount",
        )
    )
