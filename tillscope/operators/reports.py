"""Management reports on segments, margins and products.

Window functions run after sales are aggregated, over the 27 segments or the product list.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import subtract_cost
from tillscope.functions.times import timestamp_lit, month_start
from tillscope.model import AMOUNT_SUM
from tillscope.operators import customers, facts
from tillscope.plans.lineage import materialize
from tillscope.plans.split import Split

# Upper bounds of classes A and B, as cumulative percentages of a store's margin.
ABC_PERCENTS = {"A": 80, "B": 95}


def segment_summary(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Aggregate customer count, mean check, revenue and margin by primary store and segment."""
    is_past = F.col("transaction_datetime") <= timestamp_lit(as_of)
    totals = customers.customer_totals(
        lines,
        as_of,
        revenue=F.when(is_past, F.col("line_paid")),
        cost=F.when(is_past, F.col("line_cost")),
    )
    store_customers = F.sum("customers").over(
        Window.partitionBy("customer_primary_store")
    )
    return (
        customers.with_segments(totals, as_of)
        .groupBy("customer_primary_store", "customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.avg("customer_average_check").alias("mean_check"),
            F.sum("revenue").cast(AMOUNT_SUM).alias("revenue"),
            F.sum("cost").alias("cost"),
        )
        .select(
            "customer_primary_store",
            "customer_segment",
            "customers",
            (F.col("customers") / store_customers).alias("store_share"),
            "mean_check",
            "revenue",
            subtract_cost(F.col("revenue"), F.col("cost")).alias("margin"),
        )
    )


def segment_top_skus(
    lines: DataFrame, segments: DataFrame, as_of: datetime | None, top_n: int = 10
) -> DataFrame:
    """Return each segment's top SKUs by buyer count, with their lift over all customers."""
    members = materialize(segments.select("customer_id", "customer_segment"))
    # One row per segment, so at most 27.
    segment_sizes = (
        members.groupBy("customer_segment")
        .agg(F.count("*").alias("members"))
        .withColumn("everybody", members.agg(F.count("*")).scalar())
    )
    is_sale = (F.col("sku_amount") > 0) & (
        F.col("transaction_datetime") <= timestamp_lit(as_of)
    )
    rank_window = Window.partitionBy("customer_segment").orderBy(
        F.desc("buyers"), "sku_id"
    )
    lift = (F.col("buyers") / F.col("members")) / (
        F.col("all_buyers") / F.col("everybody")
    )
    return (
        lines.filter(is_sale)
        .select("customer_id", "sku_id")
        .distinct()
        .join(members, "customer_id")
        .groupBy("customer_segment", "sku_id")
        .agg(F.count("*").alias("buyers"))
        .withColumn("all_buyers", F.sum("buyers").over(Window.partitionBy("sku_id")))
        .withColumn("sku_rank", F.row_number().over(rank_window))
        .filter(F.col("sku_rank") <= top_n)
        .join(F.broadcast(segment_sizes), "customer_segment")
        .select("customer_segment", "sku_rank", "sku_id", "buyers", lift.alias("lift"))
    )


def margin_rollup(lines: DataFrame | Split) -> DataFrame:
    """Roll up revenue, discounts, margin, receipts and customers by month, store and group.

    Distinct counts use staged aggregation: per receipt, per customer, then per output row.
    A receipt has one month and one store, so only the group level needs its own first stage.
    Input that is already split by customer is reshuffled only for the final stage.
    """
    month = "month_start"
    store = "transaction_store_id"
    group = "group_id"
    sums = [
        F.sum(name).alias(name) for name in ("line_paid", "line_discount", "line_cost")
    ]
    receipt_keys = ["customer_id", "transaction_id", month, store]
    grain = F.col("grain")
    grains = F.when(F.col(group).isNull(), F.lit(["store", "month", "total"]))

    def sum_by_customer(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(month, month_start(F.col("transaction_datetime")))
            .withColumn(group, F.explode(F.array(group, F.lit(None))))
            .groupBy(*receipt_keys, group)
            .agg(*sums)
            .withColumn("grain", F.explode(grains.otherwise(F.lit(["group"]))))
            .withColumn(month, F.when(grain != "total", F.col(month)))
            .withColumn(store, F.when(grain.isin("group", "store"), F.col(store)))
            .groupBy(grain, month, store, group, "customer_id")
            .agg(*sums, F.count("*").alias("receipts"))
        )

    totals = (
        lines.each(sum_by_customer).union()
        if isinstance(lines, Split)
        else sum_by_customer(lines)
    )
    return (
        totals.groupBy(grain, month, store, group)
        .agg(
            *sums, F.sum("receipts").alias("receipts"), F.count("*").alias("customers")
        )
        .select(
            grain,
            month,
            store,
            group,
            F.col("line_paid").cast(AMOUNT_SUM).alias("revenue"),
            F.col("line_discount").cast(AMOUNT_SUM).alias("discount_total"),
            subtract_cost(F.col("line_paid"), F.col("line_cost")).alias("margin"),
            "receipts",
            "customers",
        )
    )


def sku_abc_classes(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Assign ABC classes per store, using the cumulative margin share of higher-ranked SKUs."""
    # Reduce the precision so that multiplying by a percentage preserves all eight decimal places.
    decimal_type = "decimal(34,8)"
    margin = F.col("margin")
    profit = F.when(margin > 0, margin)
    margin_window = Window.partitionBy("transaction_store_id").orderBy(
        margin.desc(), "sku_id"
    )
    preceding_profit = F.sum(profit).over(
        margin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_profit = F.sum(profit).over(
        margin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    abc_class = F.when(margin <= 0, "loss")
    for name, percent in ABC_PERCENTS.items():
        abc_class = abc_class.when(
            100 * F.col("ahead") < percent * F.col("whole"), name
        )
    return (
        lines.filter(F.col("transaction_datetime") <= timestamp_lit(as_of))
        .groupBy(facts.LISTING_KEY)
        .agg(facts.total_margin().alias("margin"))
        .withColumns(
            {
                "ahead": F.zeroifnull(preceding_profit).cast(decimal_type),
                "whole": total_profit.cast(decimal_type),
            }
        )
        .select(*facts.LISTING_KEY, margin, abc_class.otherwise("C").alias("abc_class"))
    )


def discount_response(checks: DataFrame, sku: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount rate for each product group."""
    quantity = F.col("sku_amount").cast("double")
    rate = F.col("rate")
    has_variance = F.min(rate) < F.max(rate)
    return (
        checks.filter((F.col("sku_amount") > 0) & (F.col("sku_summ") > 0))
        .filter(F.col("sku_discount") >= 0)
        .withColumn("rate", facts.discount_rate())
        .join(sku.filter(F.col("group_id").isNotNull()), "sku_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("line_count"),
            F.avg(rate).alias("mean_discount"),
            F.when(has_variance, F.regr_slope(quantity, rate)).alias("slope"),
            F.when(has_variance, F.regr_intercept(quantity, rate)).alias("intercept"),
        )
    )
