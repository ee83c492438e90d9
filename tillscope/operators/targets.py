"""Offer targets: the check amount or visit count a customer must reach to earn a reward."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillscope.functions.exact import Number, divide_half_even, safe_divide
from tillscope.functions.times import (
    TimeLike,
    timestamp_lit,
    seconds_between,
    to_datetime,
)
from tillscope.operators.customers import weighted_check
from tillscope.plans.lineage import materialize
from tillscope.plans.running import running_totals
from tillscope.plans.split import Split
from tillscope.plans.together import union_all

# Config key for the largest rank limit that Spark pushes down before the shuffle.
RANK_PUSHDOWN_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

RECEIPT_ORDER = ["transaction_datetime", "transaction_id"]
BUCKETS_PER_TIMESTAMP = 1024


def _check_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.sum(weighted_check()).alias("check_total"),
        F.sum("line_count").alias("line_count"),
    )


def required_check(coefficient: Number) -> Column:
    """Compute the target check as ``coefficient`` times the customer's mean check."""
    mean = safe_divide(F.col("check_total"), F.col("line_count"))
    return (mean * float(coefficient)).alias("required_check_measure")


def normalize_period(
    sales: DataFrame, as_of: datetime | None, start: TimeLike, end: TimeLike
) -> tuple[datetime, datetime | None]:
    """Adjust a requested period to the available data.

    A start that is missing or after the end means "from the first sale". An end that is
    missing, after ``as_of`` or before the first sale falls back to ``as_of``.
    """
    start, end = to_datetime(start), to_datetime(end)
    if start is None or (end is not None and start > end):
        start = datetime.min
    if end is None or as_of is None or end > as_of:
        return start, as_of
    ends_too_early = sales.filter(
        F.col("transaction_datetime") <= timestamp_lit(end)
    ).isEmpty()
    return start, as_of if ends_too_early else end


def check_totals_by_period(
    sales: DataFrame, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Compute each customer's line-weighted check total from ``start`` to ``end`` inclusive."""
    return _check_totals(
        sales.filter(
            F.col("transaction_datetime").between(
                timestamp_lit(start), timestamp_lit(end)
            )
        )
    )


def max_lines_per_customer(sales: DataFrame) -> int:
    """Return the maximum number of sales lines for any customer."""
    line_counts = sales.groupBy("customer_id").agg(F.sum("line_count").alias("lines"))
    return line_counts.agg(F.max("lines")).head()[0] or 0


def _aggregate_receipts(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id", *RECEIPT_ORDER, "transaction_summ").agg(
        F.sum("line_count").alias("line_count")
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(*map(F.desc, RECEIPT_ORDER))


def _latest_totals_small(receipts: DataFrame, limit: Column) -> DataFrame:
    """Sum checks over each customer's latest ``limit`` lines, given few receipts per customer."""
    line_count = F.col("line_count")
    newer_lines = F.sum(line_count).over(_latest_first_window()) - line_count
    capped_receipts = receipts.withColumn(
        "line_count", F.least(line_count, limit - newer_lines)
    )
    return _check_totals(capped_receipts.filter(line_count > 0))


def _latest_totals_large(receipts: DataFrame, limit: int) -> DataFrame:
    """Sum checks over each customer's latest ``limit`` lines, for a limit of any size.

    Customers and timestamps that fall entirely within the limit use pre-aggregated totals.
    """
    line_count = F.col("line_count")
    timestamp_keys = ["customer_id", "transaction_datetime"]
    totals = materialize(_check_totals(receipts))
    over_limit = receipts.join(
        totals.filter(line_count > limit), "customer_id", "left_semi"
    )
    remaining_lines = limit - F.col("line_count_before")
    timestamp_totals = materialize(
        running_totals(
            over_limit,
            *timestamp_keys,
            newest_first=True,
            check_total=weighted_check(),
            line_count=line_count
        ).filter(remaining_lines > 0)
    )
    cutoffs = timestamp_totals.filter(line_count > remaining_lines).select(
        *timestamp_keys, "line_count_before"
    )
    # One timestamp can have any number of receipts, so salt the window and prune each bucket.
    salted_window = Window.partitionBy(
        "customer_id", F.pmod(F.hash("transaction_id"), BUCKETS_PER_TIMESTAMP)
    )
    cutoff_receipts = (
        receipts.join(cutoffs, timestamp_keys)
        .withColumn(
            "number",
            F.row_number().over(salted_window.orderBy(*map(F.desc, RECEIPT_ORDER))),
        )
        .filter(F.col("number") <= remaining_lines)
    )
    partial_totals = [
        totals.filter(line_count <= limit),
        timestamp_totals.filter(line_count <= remaining_lines).select(totals.columns),
        _latest_totals_small(cutoff_receipts, remaining_lines),
    ]
    sums = [F.sum(name).alias(name) for name in ("check_total", "line_count")]
    return union_all(partial_totals).groupBy("customer_id").agg(*sums)


def check_totals_by_quantity(sales: DataFrame | Split, count: int) -> DataFrame:
    """Compute each customer's check total over their latest ``count - 1`` lines.

    The cutoff may fall within a receipt. Timestamp ties are broken by descending transaction ID.
    """
    limit = count - 1
    if isinstance(sales, Split):
        return sales.each(
            lambda df: _latest_totals_small(_aggregate_receipts(df), F.lit(limit)),
            lambda df: check_totals_by_quantity(df, count),
        ).union()
    if limit > int(sales.sparkSession.conf.get(RANK_PUSHDOWN_CONF)):
        return _latest_totals_large(materialize(_aggregate_receipts(sales)), limit)

    # With rank pushdown, each task shuffles at most ``limit`` receipts per customer.
    ranked = _aggregate_receipts(sales).withColumn(
        "number", F.row_number().over(_latest_first_window())
    )
    return _latest_totals_small(ranked.filter(F.col("number") <= limit), F.lit(limit))


def with_customer_pace(pairs: DataFrame) -> DataFrame:
    """Add each customer's line count and active seconds to ``pairs``, if not already present."""
    if "customer_seconds" in pairs.columns:
        return pairs
    window = Window.partitionBy("customer_id")
    first_ts = F.min("first_purchase").over(window)
    last_ts = F.max("last_purchase").over(window)
    return pairs.withColumns(
        {
            "customer_lines": F.sum("line_count").over(window),
            "customer_seconds": seconds_between(first_ts, last_ts),
        }
    )


def required_visits(start: TimeLike, end: TimeLike, added_visits: int) -> Column:
    """Compute the visit target: the customer's expected visits in a period plus ``added_visits``.

    Expected visits are extrapolated from purchase frequency and rounded half to even. Returns
    null if the count overflows an integer.
    """
    line_count = F.col("customer_lines").cast("decimal(14,0)")
    expected_visits = divide_half_even(
        seconds_between(timestamp_lit(start), timestamp_lit(end)) * line_count,
        F.col("customer_seconds"),
    )
    return (
        (expected_visits + added_visits)
        .try_cast("int")
        .alias("required_transactions_count")
    )
