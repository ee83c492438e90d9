"""Estimate each customer's discount response and the discount depth that maximises margin.

The *response* is the relative increase in quantity per unit of discount: at 3, a 10% discount
sells 30% more. It is estimated from within-customer variation across line items, controlling for
each product's mean quantity and discount, so that discount-seeking customers and heavily promoted
products do not confound the effect. Estimates for customers with little data are shrunk toward the
chain-wide response (empirical Bayes). Past discounts were not randomly assigned, so validate any
policy against a control group.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.exact import safe_divide
from tillscope.functions.times import timestamp_lit
from tillscope.plans.joins import prepare_skew_join
from tillscope.plans.lineage import materialize, staged

DEPTHS = (0, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50)


def _observations(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Select sales up to ``as_of``, excluding returns, surcharges and free items."""
    gross_value = F.col("sku_summ")
    discount = F.col("sku_discount")
    quantity = F.col("sku_amount").cast("double")
    return lines.filter(
        (F.col("transaction_datetime") <= timestamp_lit(as_of))
        & (F.col("sku_amount") > 0)
        & (discount >= 0)
        & (discount < gross_value)
    ).select(
        "customer_id",
        "sku_id",
        quantity.alias("quantity"),
        safe_divide(discount, gross_value).alias("rate"),
        gross_value.cast("double").alias("value"),
        safe_divide(F.col("line_cost"), F.col("line_count")).alias("cost"),
    )


def _product_moments(observations: DataFrame) -> DataFrame:
    """Compute means and centred sums of squares of discount and quantity per customer and SKU."""
    return observations.groupBy("customer_id", "sku_id").agg(
        F.count("*").alias("lines"),
        *[F.avg(name).alias(name) for name in ("quantity", "rate")],
        *[F.sum(name).alias(name) for name in ("value", "cost")],
        F.regr_sxx("quantity", "rate").alias("xx"),
        F.regr_sxy("quantity", "rate").alias("xy"),
        F.regr_syy("quantity", "rate").alias("yy"),
    )


def _customer_moments(product_moments: DataFrame) -> DataFrame:
    """Compute each customer's sums of squares of discount (x) and relative quantity (y)."""
    line_count = F.col("lines")
    baseline_qty = F.col("usual_quantity")

    def weighted_mean(value: Column) -> Column:
        return F.sum(line_count * value) / F.sum(line_count)

    def between_sku_comoment(a: Column, b: Column) -> Column:
        return F.sum(line_count * a * b) - F.sum(line_count) * weighted_mean(
            a
        ) * weighted_mean(b)

    product_baselines = product_moments.groupBy("sku_id").agg(
        *[
            weighted_mean(F.col(name)).alias(f"usual_{name}")
            for name in ("quantity", "rate")
        ]
    )
    x = F.col("rate") - F.col("usual_rate")
    y = F.col("quantity") / baseline_qty
    return (
        product_moments.join(prepare_skew_join(product_baselines), "sku_id")
        .groupBy("customer_id")
        .agg(
            F.sum(line_count).alias("line_count"),
            weighted_mean(F.col("rate")).alias("mean_rate"),
            (F.sum("xx") + between_sku_comoment(x, x)).alias("xx"),
            (
                (F.sum(F.col("xy") / baseline_qty) + between_sku_comoment(x, y))
                / weighted_mean(y)
            ).alias("xy"),
            (
                (F.sum(F.col("yy") / baseline_qty**2) + between_sku_comoment(y, y))
                / weighted_mean(y) ** 2
            ).alias("yy"),
            F.sum("value").alias("value"),
            (1 - F.sum("cost") / F.sum("value")).alias("margin_rate"),
        )
    )


def _shrunk_slope(moments: DataFrame) -> Column:
    """Return each customer's slope of y on x, shrunk toward the pooled slope (empirical Bayes)."""
    xx, xy = F.col("xx"), F.col("xy")
    totals = (
        moments.filter(xx > 1e-12)
        .agg(
            F.count("*").alias("customers"),
            F.sum(xx).alias("xx"),
            F.sum(xx * xx).alias("xx_squared"),
            F.sum(xy).alias("xy"),
            F.sum("yy").alias("yy"),
            F.sum(xy * xy / xx).alias("explained"),
            F.sum(F.col("line_count") - 2).alias("freedom"),
        )
        .head()
    )
    if not totals.customers:
        return F.lit(0.0)
    pooled_slope = totals.xy / totals.xx
    if totals.customers == 1:
        return F.lit(pooled_slope)

    # Estimate the variance of the true slopes as the fitted slopes' variance in excess of noise.
    residual_var = max((totals.yy - totals.explained) / max(totals.freedom, 1), 1e-12)
    excess_ss = (
        totals.explained
        - pooled_slope * totals.xy
        - (totals.customers - 1) * residual_var
    )
    slope_var = max(excess_ss, 0) / (totals.xx - totals.xx_squared / totals.xx)
    return (slope_var * xy + residual_var * pooled_slope) / (
        slope_var * xx + residual_var
    )


def offer_uplift(
    lines: DataFrame, as_of: datetime | None, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Return each customer's discount response, optimal depth in ``depths`` and margin uplift.

    ``base_margin`` is the margin the customer's line items would have earned without any discount,
    and ``extra_margin`` is the increment from applying the chosen depth to all of them. Depth 0
    means no discount is profitable. ``break_even_margin_rate`` is the margin rate above which a
    discount becomes profitable.
    """
    with staged(_product_moments(_observations(lines, as_of))) as product_moments:
        moments = materialize(_customer_moments(product_moments))
    slope = F.col("slope")
    response = F.col("response")
    margin_rate = F.col("margin_rate")

    # The slope is relative to the customer's mean quantity, whereas the response is relative to
    # the undiscounted quantity.
    undiscounted_ratio = F.greatest(1 - slope * F.col("mean_rate"), F.lit(0.1))

    def evaluate_depth(depth: Column) -> Column:
        rate = depth / 100
        uplift = (
            F.greatest(1 + response * rate, F.lit(0)) * (margin_rate - rate)
            - margin_rate
        )
        return F.struct(
            (F.col("base_value") * uplift).alias("extra"), (-depth).alias("shallowest")
        )

    return (
        moments.withColumn("slope", _shrunk_slope(moments))
        .withColumn("response", slope / undiscounted_ratio)
        .withColumn("base_value", F.col("value") * undiscounted_ratio)
        .withColumn(
            "best", F.array_max(F.transform(F.lit(list(depths)), evaluate_depth))
        )
        .select(
            "customer_id",
            "line_count",
            response.alias("discount_response"),
            margin_rate,
            F.when(response > 0, 1 / response).alias("break_even_margin_rate"),
            (-F.col("best.shallowest")).alias("offer_discount_depth"),
            (F.col("base_value") * margin_rate).alias("base_margin"),
            F.col("best.extra").alias("extra_margin"),
        )
    )
