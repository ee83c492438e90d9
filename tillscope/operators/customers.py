"""Customer scores: average check, frequency, churn, the 27 segments and the primary store.

The ``sales`` input is any DataFrame with the receipt columns and a ``line_count``: merged lines or
purchases. Receipts are weighted by line count, so a three-line receipt counts three times.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import safe_divide, sortable_ratio
from tillscope.functions.times import (
    timestamp_lit,
    days_between,
    seconds_between,
    whole_days_between,
)
from tillscope.plans.ranking import with_positions

# Bands from best to worst, mapped to their offset in the segment number (1 to 27).
CHECK_BANDS = {"High": 18, "Medium": 9, "Low": 0}
FREQUENCY_BANDS = {"Often": 6, "Occasionally": 3, "Rarely": 0}
CHURN_BANDS = {"Low": 1, "Medium": 2, "High": 3}

# Upper bounds of the first two bands, as percentages of all customers and as churn rates.
BAND_PERCENTS = (10, 35)
CHURN_LIMITS = (2, 5)

RECENT_LINES = 3

VIEW_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def weighted_check() -> Column:
    """Return the receipt total weighted by the row's line count."""
    return F.col("transaction_summ") * F.col("line_count")


def partial_totals(sales: DataFrame, as_of: datetime | None) -> DataFrame:
    """Convert each row of ``sales`` into a partial aggregate for ``merge_totals``."""
    time = F.col("transaction_datetime")
    return sales.withColumns(
        {
            "check_total": weighted_check(),
            "first_purchase": time,
            "last_purchase": time,
            "last_seen": F.when(time <= timestamp_lit(as_of), time),
            "latest_store": F.col("transaction_store_id"),
        }
    )


def merge_totals(parts: DataFrame, *sums: str) -> DataFrame:
    """Merge partial aggregates into one row per customer, also summing the columns in ``sums``.

    Totals are pre-aggregated per store. That step has only fixed-width measures and runs as a
    hash aggregate, which leaves few rows for the sort needed to select the latest store.
    """
    measures = [
        *[F.sum(name).alias(name) for name in ("line_count", "check_total", *sums)],
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.max("last_seen").alias("last_seen"),
    ]
    store_sort_key = F.struct("last_purchase", F.bitwise_not("latest_store"))
    return (
        parts.groupBy("customer_id", "latest_store")
        .agg(*measures)
        .groupBy("customer_id")
        .agg(*measures, F.max_by("latest_store", store_sort_key).alias("latest_store"))
    )


def customer_totals(
    sales: DataFrame, as_of: datetime | None, **sums: Column
) -> DataFrame:
    """Aggregate sales into one row per customer with the totals needed for scoring.

    ``last_seen`` is the latest purchase up to ``as_of``; the other totals include later purchases.
    """
    return merge_totals(partial_totals(sales, as_of).withColumns(sums), *sums)


def check_score(check_total: Column, line_count: Column) -> Column:
    """Return a sort key that ranks the highest average check first."""
    return -sortable_ratio(check_total, line_count)


def frequency_score(
    first_purchase: Column, last_purchase: Column, line_count: Column
) -> Column:
    """Return a sort key that ranks the most frequent buyer first.

    Unlike the reported frequency, it uses whole days.
    """
    return sortable_ratio(whole_days_between(first_purchase, last_purchase), line_count)


def assign_band(bands: dict[str, int], in_first: Column, in_second: Column) -> Column:
    """Return the name of the first matching band, defaulting to the third."""
    first, second, third = bands
    return F.when(in_first, first).when(in_second, second).otherwise(third)


def ranked_band(bands: dict[str, int], ranking: str) -> Column:
    """Assign a band from the rank columns added by ``with_positions``."""
    position = F.col(f"{ranking}_position")
    population = F.col(f"{ranking}_population")
    return assign_band(
        bands, *[100 * position <= percent * population for percent in BAND_PERCENTS]
    )


def churn(
    inactive_seconds: Column, span_seconds: Column, line_count: Column
) -> tuple[Column, Column]:
    """Return the churn rate (inactive time divided by the average time per line) and its band.

    If all of a customer's purchases share one timestamp, the rate is null and the band is High.
    """
    numerator = inactive_seconds * line_count.cast("decimal(19,0)")
    within_limits = [
        (span_seconds > 0) & (numerator <= limit * span_seconds)
        for limit in CHURN_LIMITS
    ]
    return safe_divide(numerator, span_seconds), assign_band(
        CHURN_BANDS, *within_limits
    )


def segment_number(
    check_band: Column, frequency_band: Column, churn_band: Column
) -> Column:
    """Map the three bands to a segment number from 1 to 27."""

    def get_offset(bands: dict[str, int], band: Column) -> Column:
        return F.map_from_arrays(F.lit(list(bands)), F.lit(list(bands.values())))[band]

    return (
        get_offset(CHECK_BANDS, check_band)
        + get_offset(FREQUENCY_BANDS, frequency_band)
        + get_offset(CHURN_BANDS, churn_band)
    )


def with_measures(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add the scores that are computed independently for each customer."""
    first = F.col("first_purchase")
    last = F.col("last_purchase")
    line_count = F.col("line_count")
    inactive_seconds = seconds_between(F.col("last_seen"), timestamp_lit(as_of))
    churn_rate, churn_band = churn(
        inactive_seconds, seconds_between(first, last), line_count
    )
    return totals.withColumns(
        {
            "customer_average_check": safe_divide(F.col("check_total"), line_count),
            "customer_frequency": days_between(first, last) / line_count,
            "customer_inactive_period": days_between(
                F.col("last_seen"), timestamp_lit(as_of)
            ),
            "customer_churn_rate": churn_rate,
            "customer_churn_segment": churn_band,
            "customer_primary_store": F.col("latest_store"),
        }
    )


def with_bands(totals: DataFrame) -> DataFrame:
    """Add the check and frequency bands based on each customer's exact global rank."""
    line_count = F.col("line_count")
    ranked = with_positions(
        totals,
        "customer_id",
        check=check_score(F.col("check_total"), line_count),
        frequency=frequency_score(
            F.col("first_purchase"), F.col("last_purchase"), line_count
        ),
    )
    return ranked.select(
        *totals.columns,
        ranked_band(CHECK_BANDS, "check").alias("customer_average_check_segment"),
        ranked_band(FREQUENCY_BANDS, "frequency").alias("customer_frequency_segment"),
    )


def filter_existing_customers(totals: DataFrame) -> DataFrame:
    """Keep customers with a purchase at or before the analysis time."""
    return totals.filter(F.col("last_seen").isNotNull())


def with_segments(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add every column of the customers view.

    Customers who bought only after ``as_of`` are ranked but excluded from the output.
    """
    segment = segment_number(
        F.col("customer_average_check_segment"),
        F.col("customer_frequency_segment"),
        F.col("customer_churn_segment"),
    )
    scored = with_measures(filter_existing_customers(with_bands(totals)), as_of)
    return scored.withColumn("customer_segment", segment)


def customers_view(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return each customer's scores, bands, segment and primary store."""
    return with_segments(totals, as_of).select(VIEW_COLUMNS)


def recent_stores(sales: DataFrame) -> DataFrame:
    """Count each customer's three most recent lines by store, including timestamp ties."""
    return (
        _recent_timestamps(sales)
        .groupBy("customer_id", "transaction_store_id")
        .agg(F.sum("line_count").alias("count_of_stores"))
    )


def single_store_customers(sales: DataFrame) -> DataFrame:
    """Return customers whose most recent lines all come from one store, along with that store."""
    return (
        recent_stores(sales)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("stores"),
            F.min("transaction_store_id").alias("customer_primary_store"),
        )
        .filter(F.col("stores") == 1)
        .drop("stores")
    )


def _recent_timestamps(sales: DataFrame) -> DataFrame:
    # Spark also applies the rank filter before the shuffle, so each task shuffles only a few
    # timestamps per customer, even for skewed keys.
    recency_window = Window.partitionBy("customer_id").orderBy(
        F.desc("transaction_datetime")
    )
    ties_window = recency_window.rangeBetween(Window.currentRow, Window.currentRow)
    newer_lines = F.sum("line_count").over(recency_window) - F.sum("line_count").over(
        ties_window
    )
    return (
        sales.groupBy("customer_id", "transaction_datetime", "transaction_store_id")
        .agg(F.sum("line_count").alias("line_count"))
        .withColumn("instant_rank", F.rank().over(recency_window))
        .filter(F.col("instant_rank") <= RECENT_LINES)
        .withColumn("newer_lines", newer_lines)
        .filter(F.col("newer_lines") < RECENT_LINES)
    )
