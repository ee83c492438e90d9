"""Approximate aggregates from fixed-size mergeable sketches, for dashboards over large datasets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import safe_divide
from tillscope.functions.times import month_start
from tillscope.operators import customers
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

CHECK_PERCENTILES = (50, 65, 90, 99)


def active_customers(receipts: DataFrame) -> DataFrame:
    """Count receipts and approximate distinct customers by store and month, with all subtotals.

    HyperLogLog sketches are built once, then merged to compute the subtotals.
    """
    store = F.col("transaction_store_id")
    month = F.col("month_start")
    grain = (
        F.when(store.isNotNull() & month.isNotNull(), "store_month")
        .when(store.isNotNull(), "store")
        .when(month.isNotNull(), "month")
        .otherwise("total")
    )
    return (
        receipts.groupBy(
            store, month_start(F.col("transaction_datetime")).alias("month_start")
        )
        .agg(
            F.count("*").alias("receipts"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"),
        )
        .cube(store, month)
        .agg(
            F.sum("receipts").alias("receipts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_customers"),
        )
        .select(grain.alias("grain"), store, month, "receipts", "active_customers")
    )


def check_quantiles(receipts: DataFrame) -> DataFrame:
    """Estimate percentiles of positive receipt totals by store and year, as observed values.

    The sketch uses doubles, which lose precision on very large totals, so it only gives a cutoff.
    A second scan counts the totals below the cutoff and each of the few distinct totals that
    round to it, then selects one of the latter.
    """
    keys = ["transaction_store_id", "purchase_year"]
    total = F.col("total")
    quantile = F.col("share")
    quantiles = [percentile / 100 for percentile in CHECK_PERCENTILES]
    totals = receipts.withColumns(
        {
            "purchase_year": F.year("transaction_datetime"),
            "total": F.col("transaction_summ"),
        }
    ).filter(total > 0)
    total_double = total.cast("double")
    cutoff = F.col("cut")
    cutoffs = totals.groupBy(keys).agg(
        F.count("*").alias("receipts"),
        F.percentile_approx(total_double, quantiles, QUANTILE_ACCURACY).alias("cut"),
    )
    window = Window.partitionBy(*keys, quantile).orderBy(total)

    def select_percentile(percentile: int) -> Column:
        is_match = quantile == percentile / 100
        return F.coalesce(
            F.min(F.when(is_match & F.col("reached"), total)),
            F.max(F.when(is_match, total)),
        )

    return (
        totals.join(prepare_skew_join(cutoffs), keys)
        .select(
            *keys,
            "receipts",
            total,
            F.inline(F.arrays_zip(cutoff, F.lit(quantiles).alias("share"))),
        )
        .filter(total_double <= cutoff)
        .groupBy(
            *keys,
            "receipts",
            quantile,
            F.when(total_double == cutoff, total).alias("total"),
        )
        .count()
        .withColumn(
            "reached", F.sum("count").over(window) >= quantile * F.col("receipts")
        )
        .groupBy(*keys, "receipts")
        .agg(*[select_percentile(p).alias(f"p{p}") for p in CHECK_PERCENTILES])
    )


def customer_bands(sales: DataFrame) -> DataFrame:
    """Assign check and frequency bands from approximate quantiles, avoiding a global sort.

    Customers with equal scores always share a band.
    """
    time = F.col("transaction_datetime")
    line_count = F.sum("line_count")
    total = F.sum(customers.weighted_check())
    scores = materialize(
        sales.groupBy("customer_id").agg(
            safe_divide(total, line_count).alias("customer_average_check"),
            customers.check_score(total, line_count).cast("double").alias("check"),
            customers.frequency_score(F.min(time), F.max(time), line_count)
            .cast("double")
            .alias("pace"),
        )
    )
    quantiles = [percent / 100 for percent in customers.BAND_PERCENTS]
    cutoffs = scores.agg(
        *[
            F.percentile_approx(n, quantiles, QUANTILE_ACCURACY).alias(n)
            for n in ("check", "pace")
        ]
    ).head()

    def bucketize(bands: dict[str, int], score_col: str) -> Column:
        bounds = cutoffs[score_col] or [None] * len(quantiles)
        return customers.assign_band(
            bands, *[F.col(score_col) <= bound for bound in bounds]
        )

    return scores.select(
        "customer_id",
        "customer_average_check",
        bucketize(customers.CHECK_BANDS, "check").alias(
            "customer_average_check_segment"
        ),
        bucketize(customers.FREQUENCY_BANDS, "pace").alias(
            "customer_frequency_segment"
        ),
    )


def group_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the buyers of each pair of product groups.

    Each group's buyers are aggregated into one sketch, which avoids a self-join on customer.
    Only the sketches are joined, one pair per output row.
    """
    sketches = materialize(
        lines.filter(F.col("sku_amount") > 0)
        .groupBy("group_id")
        .agg(F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"))
        .withColumn("buyers", F.hll_sketch_estimate("sketch"))
    )
    left, right = (
        sketches.toDF(f"group_{s}", f"sketch_{s}", f"buyers_{s}") for s in "ab"
    )
    buyers_sum = F.col("buyers_a") + F.col("buyers_b")
    union_size = F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
    return (
        left.join(right, F.col("group_a") < F.col("group_b"))
        .withColumn(
            "either_buyers",
            F.least(F.greatest(union_size, "buyers_a", "buyers_b"), buyers_sum),
        )
        .withColumn("shared_buyers", buyers_sum - F.col("either_buyers"))
        .select("group_a", "group_b", "either_buyers", "shared_buyers")
    )
