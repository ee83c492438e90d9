"""Customer lifecycle metrics: RFM scores, monthly churn, cohorts and repurchase reminders.

A parameter named ``receipts`` takes the result of ``facts.customer_receipts``. Windows here run
over a customer's days or months, so their partition sizes are bounded by the date range.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import safe_divide
from tillscope.functions.times import (
    timestamp_lit,
    epoch_day,
    days,
    days_between,
    month_start,
    seconds_between,
    whole_days_between,
)
from tillscope.model import AMOUNT_SUM, TIME
from tillscope.operators import customers
from tillscope.operators.facts import PAIR_KEY
from tillscope.plans.ranking import with_positions
from tillscope.plans.running import running_totals

RFM_LEVELS = 5


def customer_rfm_scores(receipts: DataFrame, as_of: datetime | None) -> DataFrame:
    """Score recency, frequency and spend by quintile from receipt-level data; 5 is best."""
    txn_time = F.col("transaction_datetime")
    totals = (
        receipts.filter(txn_time <= timestamp_lit(as_of))
        .groupBy("customer_id")
        .agg(
            whole_days_between(F.max(txn_time), timestamp_lit(as_of)).alias(
                "recency_days"
            ),
            F.count("*").alias("receipts"),
            F.sum("transaction_summ").alias("spend"),
        )
    )
    sort_keys = {
        "recency": F.col("recency_days"),
        "frequency": -F.col("receipts"),
        "spend": -F.col("spend"),
    }

    def score_quintile(name: str) -> Column:
        scaled_rank = RFM_LEVELS * (F.col(f"{name}_position") - 1)
        quintile = F.call_function("div", scaled_rank, F.col(f"{name}_population"))
        return (RFM_LEVELS - quintile).cast("int").alias(f"{name}_score")

    ranked = with_positions(totals, "customer_id", **sort_keys)
    return ranked.select(*totals.columns, *map(score_quintile, sort_keys))


def customer_monthly_churn(sales: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return each customer's churn rate as of the start of every month up to ``as_of``."""
    txn_time = F.col("transaction_datetime")
    last_snapshot = month_start(timestamp_lit(as_of))
    month_window = Window.partitionBy("customer_id").orderBy("month")
    # Forward-fill the state after each active month through the start of the next active month.
    states = (
        sales.filter(txn_time < last_snapshot.cast(TIME))
        .groupBy("customer_id", month_start(txn_time).alias("month"))
        .agg(
            F.sum("line_count").alias("lines"),
            F.min(txn_time).alias("first"),
            F.max(txn_time).alias("last"),
        )
        .select(
            "customer_id",
            "last",
            F.sum("lines").over(month_window).alias("line_count"),
            F.min("first").over(month_window).alias("first"),
            F.add_months("month", 1).alias("valid_from"),
            F.coalesce(F.lead("month").over(month_window), last_snapshot).alias(
                "valid_to"
            ),
        )
    )
    snapshots = F.sequence(
        "valid_from", "valid_to", F.make_ym_interval(months=F.lit(1))
    )
    first = F.col("first")
    last = F.col("last")
    snapshot_time = F.col("snapshot_date").cast(TIME)
    churn_rate, churn_segment = customers.churn(
        seconds_between(last, snapshot_time),
        seconds_between(first, last),
        F.col("line_count"),
    )
    return states.withColumn("snapshot_date", F.explode(snapshots)).select(
        "customer_id",
        "snapshot_date",
        "line_count",
        days_between(last, snapshot_time).alias("inactive_days"),
        churn_rate.alias("churn_rate"),
        churn_segment.alias("churn_segment"),
    )


def segment_migration(
    sales: DataFrame, as_of: datetime | None, span_days: int = 365
) -> DataFrame:
    """Count customer transitions between segments over ``span_days``.

    Each snapshot uses only the sales up to its cutoff. New customers start in segment 0.
    """
    cutoffs = {
        "from": timestamp_lit(as_of) - days(span_days),
        "to": timestamp_lit(as_of),
    }
    txn_time = F.col("transaction_datetime")
    measures, scores, segments = [], {}, []
    for name, cutoff in cutoffs.items():
        in_snapshot = txn_time <= cutoff
        line_count = F.col(f"{name}_lines")
        total = F.col(f"{name}_total")
        first = F.col(f"{name}_first")
        last = F.col(f"{name}_last")
        measures += [
            F.sum(F.when(in_snapshot, F.col("line_count"))).alias(f"{name}_lines"),
            F.sum(F.when(in_snapshot, customers.weighted_check())).alias(
                f"{name}_total"
            ),
            F.min(F.when(in_snapshot, txn_time)).alias(f"{name}_first"),
            F.max(F.when(in_snapshot, txn_time)).alias(f"{name}_last"),
        ]
        scores[f"{name}_check"] = customers.check_score(total, line_count)
        scores[f"{name}_frequency"] = customers.frequency_score(first, last, line_count)
        inactive_secs = seconds_between(last, cutoff)
        active_secs = seconds_between(first, last)
        _, churn_segment = customers.churn(inactive_secs, active_secs, line_count)
        segment = customers.segment_number(
            customers.ranked_band(customers.CHECK_BANDS, f"{name}_check"),
            customers.ranked_band(customers.FREQUENCY_BANDS, f"{name}_frequency"),
            churn_segment,
        )
        segments.append(
            F.when(line_count.isNull(), 0).otherwise(segment).alias(f"{name}_segment")
        )

    totals = (
        sales.filter(txn_time <= timestamp_lit(as_of))
        .groupBy("customer_id")
        .agg(*measures)
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        with_positions(totals, "customer_id", **scores)
        .groupBy(*segments)
        .agg(F.count("*").alias("customers"))
        .withColumn("from_share", F.col("customers") / from_segment_size)
    )


def repurchase_reminders(
    lines: DataFrame, as_of: datetime | None, min_dates: int = 4, within_days: int = 7
) -> DataFrame:
    """Return the pairs whose next purchase is due within ``within_days`` of ``as_of``.

    The due date is the last purchase date plus the median gap between purchase dates.
    """
    txn_time = F.col("transaction_datetime")
    gap_count = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, gap_count),
        F.slice("days", 1, gap_count),
        lambda end, start: end - start,
    )
    lower_median = F.get(F.sort_array(gaps), F.floor((gap_count - 1) / 2).cast("int"))
    return (
        lines.filter((F.col("sku_amount") > 0) & (txn_time <= timestamp_lit(as_of)))
        .groupBy(PAIR_KEY)
        .agg(F.sort_array(F.collect_set(epoch_day(txn_time))).alias("days"))
        .filter(F.size("days") >= min_dates)
        .select(
            *PAIR_KEY,
            F.date_from_unix_date(F.array_max("days")).alias("last_purchase_date"),
            lower_median.alias("median_gap_days"),
        )
        .withColumn("due_date", F.date_add("last_purchase_date", "median_gap_days"))
        .filter(
            F.abs(F.datediff("due_date", timestamp_lit(as_of).cast("date")))
            <= within_days
        )
    )


def cohort_retention(receipts: DataFrame, as_of: datetime | None) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    txn_time = F.col("transaction_datetime")
    amount = F.col("transaction_summ")

    def months_since_cohort(month: Column) -> Column:
        cohort = F.col("cohort_month")
        return 12 * (F.year(month) - F.year(cohort)) + F.month(month) - F.month(cohort)

    activity = (
        receipts.filter((amount > 0) & (txn_time <= timestamp_lit(as_of)))
        .groupBy("customer_id", month_start(txn_time).alias("month"))
        .agg(F.sum(amount).alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since_cohort(F.col("month")).alias("age"))
        .agg(F.count("*").alias("buyers"), F.sum("spend").alias("spend"))
    )

    # Fill gaps: each active month also generates rows for the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    end_age = F.coalesce(
        F.lead("age").over(cohort_window) - 1, months_since_cohort(timestamp_lit(as_of))
    )
    is_active_month = F.col("months_since") == F.col("age")
    return (
        activity.withColumns(
            {"cohort_size": F.first("buyers").over(cohort_window), "until": end_age}
        )
        .withColumn("months_since", F.explode(F.sequence("age", "until")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            F.when(is_active_month, F.col("buyers"))
            .otherwise(0)
            .alias("active_customers"),
            F.when(is_active_month, F.col("spend"))
            .otherwise(0)
            .cast(AMOUNT_SUM)
            .alias("spend"),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def trailing_customer_spend(receipts: DataFrame, window_days: int = 90) -> DataFrame:
    """Compare each receipt with the customer's receipts in the preceding ``window_days``.

    A receipt is added to a running total at its timestamp and subtracted ``window_days`` later, so
    the work is linear even for a card with millions of receipts in one window.
    """
    txn_time = F.col("transaction_datetime")
    amount = F.col("transaction_summ")
    sign = F.col("sign")
    events = receipts.withColumn("sign", F.explode(F.lit([1, -1]))).withColumn(
        "transaction_datetime",
        F.when(sign > 0, txn_time).otherwise(txn_time + days(window_days)),
    )
    join_keys = ["customer_id", "transaction_datetime"]
    rolling_totals = running_totals(
        events,
        *join_keys,
        entries=(sign > 0).cast("int"),
        receipts=sign,
        spend=F.when(sign > 0, amount).otherwise(-amount),
    ).filter(F.col("entries") > 0)
    prior_count = F.col("receipts_before")
    prior_spend = F.col("spend_before")
    return receipts.join(rolling_totals, join_keys).select(
        "transaction_id",
        "customer_id",
        prior_count.alias("prior_receipts"),
        prior_spend.cast(AMOUNT_SUM).alias("prior_spend"),
        F.when(prior_spend > 0, safe_divide(amount * prior_count, prior_spend)).alias(
            "check_ratio"
        ),
    )
