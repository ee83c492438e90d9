"""Treatment effects of past campaign discounts, measured against randomized control groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import safe_divide

DEPTH_COLUMN = "offer_discount_depth"


def offer_outcomes(offers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each offer's ``margin`` and ``responded`` flag from orders in its validity period."""
    in_period = F.col("sold_at").between(F.col("start_date"), F.col("end_date"))
    margin = F.sum(F.when(in_period, F.col("group_summ_paid") - F.col("group_cost")))
    return (
        offers.join(sales, "offer_id", "left")
        .groupBy("offer_id", "campaign_id", DEPTH_COLUMN)
        .agg(
            F.zeroifnull(margin).alias("margin"),
            (F.count_if(in_period & (F.col("group_summ") > 0)) > 0).alias("responded"),
        )
    )


def campaign_effect(offers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute response rate and per-offer margin uplift by campaign and discount depth.

    ``standard_error`` is for the difference of two independent means and requires at least two
    offers per arm. Comparisons are null if the campaign has no control group.
    """
    count = F.count("*")
    arms = (
        offer_outcomes(offers, sales)
        .groupBy("campaign_id", DEPTH_COLUMN)
        .agg(
            F.struct(
                count.alias("offers"),
                (F.count_if("responded") / count).alias("response_rate"),
                safe_divide(F.sum("margin"), count).alias("mean"),
                (F.var_samp("margin") / count).alias("noise"),
            ).alias("arm")
        )
    )
    arm, control = F.col("arm"), F.col("control")
    control_arm = F.max(F.when(F.col(DEPTH_COLUMN) == 0, arm)).over(
        Window.partitionBy("campaign_id")
    )
    return (
        arms.withColumn("control", control_arm)
        .filter(F.col(DEPTH_COLUMN) != 0)
        .select(
            "campaign_id",
            DEPTH_COLUMN,
            "arm.offers",
            F.zeroifnull(control["offers"]).alias("control_offers"),
            "arm.response_rate",
            control["response_rate"].alias("control_response_rate"),
            (arm["mean"] - control["mean"]).alias("extra_margin"),
            F.sqrt(arm["noise"] + control["noise"]).alias("standard_error"),
        )
    )
