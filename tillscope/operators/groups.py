"""Scores for each customer and product group: affinity, churn, stability, margin, discounts.

Affinity and stability depend on the order of a customer's purchases. A typical customer's are
sorted in one task, but that does not scale to a hot key such as a card with a third of all sales.
A skewed customer's purchases are therefore pre-aggregated per timestamp, which collapses duplicate
receipts, and then ordered in nested *time buckets*: timestamps within a quarter hour, quarter hours
within a day, and finally one summary row per day and group. The size of each level is bounded by
the number of time units and product groups, regardless of sales volume.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import Number, decimal_lit, safe_divide
from tillscope.functions.times import (
    timestamp_lit,
    epoch_day,
    epoch_quarter_hour,
    whole_days_between,
)
from tillscope.operators import facts, targets
from tillscope.operators.facts import PAIR_KEY
from tillscope.plans.ranking import with_positions
from tillscope.plans.split import Split

# Top-N queries up to this size are merged in one task; larger ones use distributed ranking.
TOP_ROWS_LIMIT = 10_000


def _single_purchase_cells(purchases: DataFrame) -> DataFrame:
    """Return one cell (partial aggregate) per purchase, with the columns of ``_daily_cells``."""
    txn_time = F.col("transaction_datetime")
    time_window = Window.partitionBy("customer_id").orderBy(txn_time)
    return facts.partial_pair_totals(purchases).withColumns(
        {
            "instants": F.lit(1),
            "opens_at": F.rank().over(time_window),
            "closes_at": F.count("*").over(time_window),
        }
    )


def _add_slice_offsets(cells: DataFrame, unit: str, *within: str) -> DataFrame:
    """Offset each cell's positions by the customer's purchase count in earlier ``unit`` buckets."""
    bucket_window = Window.partitionBy("customer_id", *within).orderBy(unit)
    prior_count = F.sum("purchases").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return cells.withColumn("offset", F.zeroifnull(prior_count)).withColumns(
        {name: F.col(name) + F.col("offset") for name in ("opens_at", "closes_at")}
    )


def _daily_cells(purchases: DataFrame, measures: list[Column]) -> DataFrame:
    """Return one cell (partial aggregate) per customer, day and group, with purchase positions.

    ``opens_at`` and ``closes_at`` are positions among the customer's purchases across all groups:
    the first purchase at the cell's earliest timestamp, and the last one at its latest.
    """
    txn_time = F.col("transaction_datetime")
    count = F.col("purchases")
    time_window = Window.partitionBy("customer_id", "quarter").orderBy(txn_time)
    running_count = F.sum(count).over(time_window)
    tied_count = F.sum(count).over(
        time_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in ("purchases", "instants")],
        *[F.min(name).alias(name) for name in ("first_purchase", "opens_at")],
        *[F.max(name).alias(name) for name in ("last_purchase", "closes_at")],
        *measures,
    ]
    quarter_hours = (
        purchases.groupBy(*PAIR_KEY, txn_time)
        .agg(F.count("*").alias("purchases"), *measures)
        .withColumn("quarter", epoch_quarter_hour(txn_time))
        .withColumns(
            {"opens_at": running_count - tied_count + 1, "closes_at": running_count}
        )
        .withColumns(
            {
                "first_purchase": txn_time,
                "last_purchase": txn_time,
                "instants": F.lit(1),
            }
        )
        .groupBy(*PAIR_KEY, "quarter")
        .agg(*agg_exprs)
        .withColumn("day", epoch_day(F.col("first_purchase")))
    )
    days = (
        _add_slice_offsets(quarter_hours, "quarter", "day")
        .groupBy(*PAIR_KEY, "day")
        .agg(*agg_exprs)
    )
    return _add_slice_offsets(days, "day")


def _aggregate_pairs(cells: DataFrame, measures: list[Column]) -> DataFrame:
    pair_window = Window.partitionBy(PAIR_KEY).orderBy("first_purchase")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cells = cells.withColumns(
        {
            "pair_purchases": F.sum("purchases").over(unbounded_window),
            "pair_first": F.min("first_purchase").over(unbounded_window),
            "pair_last": F.max("last_purchase").over(unbounded_window),
            "next_purchase": F.lead("first_purchase").over(pair_window),
        }
    )

    # Every gap within a cell is shorter than 24 hours and so counts as zero days. A timestamp
    # shared with the next cell is counted only in that cell.
    active_days = whole_days_between(F.col("pair_first"), F.col("pair_last")) + 1
    overlaps_next = F.col("last_purchase") == F.col("next_purchase")
    timestamp_count = F.col("instants") - F.when(overlaps_next, 1).otherwise(0)
    next_gap = whole_days_between(F.col("last_purchase"), F.col("next_purchase"))
    next_deviation = F.abs(next_gap * F.col("pair_purchases") - active_days)
    return cells.groupBy(PAIR_KEY).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("purchases"),
        (F.max("closes_at") - F.min("opens_at") + 1).alias("window_rows"),
        (F.sum(timestamp_count) - 1).alias("gaps"),
        F.sum((timestamp_count - 1) * active_days + F.zeroifnull(next_deviation)).alias(
            "deviation"
        ),
        *measures,
    )


def pair_statistics(purchases: DataFrame | Split, **sum_exprs: Column) -> DataFrame:
    """Compute the integer statistics that all scores are derived from, one row per pair.

    The purchases are partitioned by customer unless they are already a ``Split``. Besides the
    columns of ``facts.pair_totals`` and a total for each of ``sum_exprs``, the result has:

    - ``window_rows``: the customer's purchase count across all groups during the pair's span.
    - ``gaps``: the number of intervals between the pair's distinct purchase times.
    - ``deviation``: the sum of ``|gap days * purchases - active days|`` over those intervals.
    - The columns of ``targets.with_customer_pace``, which need no extra shuffle here.
    """
    measures = [
        F.min("least_discount").alias("least_discount"),
        F.max("best_margin_rate").alias("best_margin_rate"),
        *[
            F.sum(name).alias(name)
            for name in ("line_count", "discounted_lines", "regular_lines", *sum_exprs)
        ],
    ]
    split = (
        purchases
        if isinstance(purchases, Split)
        else facts.partition_by_customer(purchases)
    )
    with_sum_cols = split.each(lambda df: df.withColumns(sum_exprs))
    cells = with_sum_cols.each(
        _single_purchase_cells, lambda df: _daily_cells(df, measures)
    )
    return (
        cells.each(lambda df: _aggregate_pairs(df, measures))
        .each(targets.with_customer_pace)
        .union()
    )


def money_sums(as_of: datetime | None) -> dict[str, Column]:
    """Return the expressions that ``pair_statistics`` must sum for ``groups_view``."""
    return {
        "group_margin": F.when(
            F.col("transaction_datetime") <= timestamp_lit(as_of),
            facts.purchase_margin(),
        ),
        "paid": F.col("group_summ_paid"),
        "list_value": F.col("group_summ"),
    }


def scored_pairs(pairs: DataFrame, as_of: datetime | None) -> DataFrame:
    """Filter to the pairs for which every score is defined.

    A pair needs two distinct purchase times, a discounted line and a purchase at or before
    ``as_of``.
    """
    return pairs.filter(
        (F.col("first_purchase") < F.col("last_purchase"))
        & (F.col("discounted_lines") > 0)
        & (F.col("first_purchase") <= timestamp_lit(as_of))
    )


@dataclass(frozen=True, eq=False)
class Score:
    """A score stored as a fraction of integers, so that threshold comparisons are exact."""

    numerator: Column
    denominator: Column

    @property
    def value(self) -> Column:
        return safe_divide(self.numerator, self.denominator)

    @property
    def percent(self) -> "Score":
        return Score(100 * self.numerator, self.denominator)

    def below(self, threshold: Number) -> Column:
        return self.numerator < decimal_lit(threshold) * self.denominator

    def at_most(self, threshold: Number) -> Column:
        return self.numerator <= decimal_lit(threshold) * self.denominator


def affinity() -> Score:
    """Return the pair's share of the customer's purchases between its first and last purchase."""
    return Score(F.col("purchases"), F.col("window_rows"))


def churn_rate(as_of: datetime | None) -> Score:
    """Return whole days since the last purchase divided by days per purchase. May be negative."""
    inactive_days = whole_days_between(F.col("last_purchase"), timestamp_lit(as_of))
    return Score(inactive_days * F.col("purchases"), facts.active_days())


def stability() -> Score:
    """Return the mean relative deviation of gaps from days per purchase. Lower is more stable."""
    return Score(F.col("deviation"), facts.active_days() * F.col("gaps"))


def discount_share() -> Score:
    """Return the number of discounted lines per purchase, which can exceed 1."""
    return Score(F.col("discounted_lines"), F.col("purchases"))


def groups_view(pairs: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return all scores for eligible pairs, from ``pair_statistics`` with ``money_sums``."""
    return scored_pairs(pairs, as_of).select(
        *PAIR_KEY,
        affinity().value.alias("group_affinity_index"),
        churn_rate(as_of).value.alias("group_churn_rate"),
        stability().value.alias("group_stability_index"),
        "group_margin",
        discount_share().value.alias("group_discount_share"),
        facts.minimum_discount().alias("group_minimum_discount"),
        safe_divide(F.col("paid"), F.col("list_value")).alias("group_average_discount"),
    )


def group_affinity_index(pairs: DataFrame) -> DataFrame:
    """Return the affinity of every pair in the periods view, from ``pair_statistics``."""
    return pairs.filter(facts.has_regular_line()).select(
        *PAIR_KEY, "window_rows", affinity().value.alias("group_affinity_index")
    )


def group_stability_index(pairs: DataFrame) -> DataFrame:
    """Return stability for pairs in the periods view with at least two distinct purchase times."""
    return pairs.filter(facts.has_regular_line() & (F.col("gaps") > 0)).select(
        *PAIR_KEY, stability().value.alias("group_stability_index")
    )


def group_churn_rate(totals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the churn rate of every pair in the periods view, from ``facts.pair_totals``."""
    return totals.filter(facts.has_regular_line()).select(
        *PAIR_KEY, churn_rate(as_of).value.alias("group_churn_rate")
    )


def group_discount_share(totals: DataFrame) -> DataFrame:
    """Return discounted lines per purchase for every pair that has a discounted line."""
    return totals.filter(F.col("discounted_lines") > 0).select(
        *PAIR_KEY, discount_share().value.alias("group_discount_share")
    )


def group_minimum_discount(lines: DataFrame) -> DataFrame:
    """Return the minimum discount of each pair, using the groups view's column name."""
    return facts.min_discount(lines).withColumnRenamed(
        "group_min_discount", "group_minimum_discount"
    )


def group_average_discount(lines: DataFrame) -> DataFrame:
    """Return each pair's ratio of amount paid to list value, where 1 means no discount."""
    return lines.groupBy(PAIR_KEY).agg(
        safe_divide(F.sum("line_paid"), F.sum("line_value")).alias(
            "group_average_discount"
        )
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Return the whole days between each pair's consecutive distinct purchase times.

    Only the last purchase in a quarter-hour bucket can be a day or more from the next, so only
    those rows share a pair-wide window partition. The others keep their bucket in the partition
    key to avoid skew.
    """
    txn_time = F.col("transaction_datetime")
    bucket_window = Window.partitionBy(*PAIR_KEY, "slice")
    is_bucket_end = F.col("inner_slice").isNull()
    cross_bucket_window = Window.partitionBy(*PAIR_KEY, "inner_slice").orderBy("slice")
    next_gap = whole_days_between(
        txn_time, F.lead("slice_opens").over(cross_bucket_window)
    )
    return (
        sales.select(*PAIR_KEY, txn_time)
        .distinct()
        .withColumn("slice", epoch_quarter_hour(txn_time))
        .withColumns(
            {
                "slice_opens": F.min(txn_time).over(bucket_window),
                "inner_slice": F.when(
                    txn_time < F.max(txn_time).over(bucket_window), F.col("slice")
                ),
            }
        )
        .select(
            *PAIR_KEY,
            txn_time,
            F.when(is_bucket_end, next_gap).otherwise(0).alias("interval_days"),
        )
        .filter(F.col("interval_days").isNotNull())
    )


def _margin_per_pair(df: DataFrame, margin: Column) -> DataFrame:
    return df.groupBy(
        F.col("customer_id").alias("result_customer_id"),
        F.col("group_id").alias("result_group_id"),
    ).agg(margin.alias("group_margin"))


def group_margin_by_period(
    lines: DataFrame, as_of: datetime | None, days: int | None
) -> DataFrame:
    """Return the margin per pair from the date ``days`` before ``as_of`` through ``as_of``.

    If ``days`` is ``None``, all history up to ``as_of`` is included.
    """
    txn_time = F.col("transaction_datetime")
    period_lines = lines.filter(txn_time <= timestamp_lit(as_of))
    if days is not None:
        period_lines = period_lines.filter(facts.is_recent(as_of, days))
    return _margin_per_pair(period_lines, facts.total_margin())


def purchase_margin_by_period(
    purchases: Split, as_of: datetime | None, days: int | None
) -> DataFrame:
    """Compute ``group_margin_by_period`` from purchases already partitioned by customer."""
    column_mapping = {"group_summ_paid": "line_paid", "group_cost": "line_cost"}
    return purchases.each(
        lambda df: group_margin_by_period(
            df.withColumnsRenamed(column_mapping), as_of, days
        )
    ).union()


def group_margin_by_quantity(
    lines: DataFrame, as_of: datetime | None, count: int | None
) -> DataFrame:
    """Return the margin per pair over the latest ``count`` purchases up to ``as_of``.

    The count applies across all customers. Ties go to the higher receipt id, then the lower group.
    """
    if count is None:
        return group_margin_by_period(lines, as_of, None)
    if count < 0:
        raise ValueError("the number of purchases cannot be negative")
    txn_time = F.col("transaction_datetime")
    history = facts.purchases(lines.filter(txn_time <= timestamp_lit(as_of))).select(
        *facts.PURCHASE_KEY, facts.purchase_margin().alias("margin")
    )
    if count <= TOP_ROWS_LIMIT:
        latest = history.orderBy(
            txn_time.desc(), F.desc("transaction_id"), "group_id"
        ).limit(count)
    else:
        sort_key = F.struct(
            timestamp_lit(as_of) - txn_time, F.bitwise_not("transaction_id")
        )
        latest = with_positions(history, "group_id", age=sort_key).filter(
            F.col("age_position") <= count
        )
    return _margin_per_pair(latest, F.sum("margin"))
