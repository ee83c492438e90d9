"""Campaign operations: limit sweeps, cost estimates, contact lists, control groups and tracking."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import decimal_lit, subtract_cost
from tillscope.functions.times import TimeLike, timestamp_lit, days
from tillscope.model import AMOUNT_SUM, PRODUCT_SUM
from tillscope.operators import rewards
from tillscope.operators.rewards import RewardLimits
from tillscope.plans.lineage import materialize
from tillscope.plans.ranking import with_positions
from tillscope.plans.running import running_totals


def reward_limit_sweep(
    pairs: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    churn_limits: Sequence[float],
    discount_share_limits: Sequence[float],
    margin_shares: Sequence[float],
) -> DataFrame:
    """Compute reward reach and mean discount depth for every combination of limits in one pass."""
    combinations = list(product(churn_limits, discount_share_limits, margin_shares))
    settings = [RewardLimits(*combination) for combination in combinations]
    reach = (
        rewards.select_rewards_by_setting(pairs, group_names, as_of, settings)
        .groupBy("customer_id", "setting")
        .agg(F.count("*").alias("rows"), F.sum("offer_discount_depth").alias("depths"))
        .groupBy("setting")
        .agg(
            F.count("*").alias("customers"),
            F.sum("rows").alias("reward_rows"),
            (F.sum("depths") / F.sum("rows")).alias("mean_depth"),
        )
    )
    limit_names = ("churn_limit", "discount_share_limit", "margin_share")
    limit_cols = [
        F.get(F.lit(list(values)), F.col("setting").cast("int")).alias(name)
        for name, values in zip(limit_names, zip(*combinations))
    ]
    return (
        pairs.sparkSession.range(len(settings), numPartitions=1)
        .toDF("setting")
        .join(reach, "setting", "left")
        .select(*limit_cols, "customers", "reward_rows", "mean_depth")
        .fillna(0, ["customers", "reward_rows"])
    )


def reward_cost_estimate(
    customer_rewards: DataFrame,
    purchases: DataFrame,
    group_names: DataFrame,
    as_of: datetime | None,
    lookback_days: int = 365,
) -> DataFrame:
    """Estimate each reward's cost and remaining margin from its customers' recent purchases."""
    time = F.col("transaction_datetime")
    recent_totals = (
        purchases.filter(
            (time > timestamp_lit(as_of) - days(lookback_days))
            & (time <= timestamp_lit(as_of))
        )
        .join(group_names, "group_id")
        .groupBy("customer_id", "group_name")
        .agg(F.sum("group_summ").alias("value"), F.sum("group_cost").alias("cost"))
    )
    list_value = F.col("list_value")
    discount_cost = list_value * F.col("offer_discount_depth") * decimal_lit("0.01")
    return (
        customer_rewards.join(recent_totals, ["customer_id", "group_name"], "left")
        .groupBy("group_name", "offer_discount_depth")
        .agg(
            F.count("*").alias("customers"),
            F.zeroifnull(F.sum("value")).cast(AMOUNT_SUM).alias("list_value"),
            F.zeroifnull(F.sum("cost")).alias("cost"),
        )
        .withColumn("discount_cost", discount_cost.cast(PRODUCT_SUM))
        .withColumn(
            "margin_left", subtract_cost(list_value - discount_cost, F.col("cost"))
        )
        .drop("cost")
    )


def _cheapest_offer(offers: DataFrame, offer_type: str, target_col: str) -> DataFrame:
    depth_window = Window.partitionBy("customer_id").orderBy(
        "offer_discount_depth", "group_name"
    )
    return (
        offers.withColumn("choice", F.row_number().over(depth_window))
        .filter(F.col("choice") == 1)
        .select(
            "customer_id",
            F.col("group_name").alias(f"{offer_type}_group_name"),
            target_col,
            F.col("offer_discount_depth").alias(f"{offer_type}_depth"),
        )
    )


def contact_list(
    personal_data: DataFrame,
    check_offers: DataFrame,
    visit_offers: DataFrame,
    cross_sell_offers: DataFrame,
) -> DataFrame:
    """Return one row per customer with an offer: contact details and up to one offer per type."""
    offers = (
        _cheapest_offer(check_offers, "check", "required_check_measure")
        .join(
            _cheapest_offer(visit_offers, "visit", "required_transactions_count"),
            "customer_id",
            "full",
        )
        .join(
            cross_sell_offers.withColumnRenamed(
                "offer_discount_depth", "cross_sell_depth"
            ),
            "customer_id",
            "full",
        )
    )
    contacts = personal_data.select(
        "customer_id", "customer_primary_email", "customer_primary_phone"
    )
    return contacts.join(offers, "customer_id")


def assign_control_group(
    customer_rewards: DataFrame, segments: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Hold out one in ``one_in`` of each segment's rewarded customers, rounded up.

    Sampling uses a seeded hash of the customer id, so it is independent of row order.
    """
    audience = segments.select("customer_id", "customer_segment").join(
        customer_rewards, "customer_id", "left_semi"
    )
    ranked = with_positions(
        audience,
        "customer_id",
        within=["customer_segment"],
        draw=F.xxhash64(F.lit(seed), "customer_id"),
    )
    in_control = (F.col("draw_position") - 1) * one_in < F.col("draw_population")
    return ranked.select(*audience.columns, in_control.alias("in_control"))


def visit_offer_progress(
    offers: DataFrame, receipts: DataFrame, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Return each offer recipient's purchase count in the campaign and when they met the target."""
    time = F.col("transaction_datetime")
    required = F.col("required_transactions_count")
    visits = receipts.filter(
        time.between(timestamp_lit(start), timestamp_lit(end))
        & (F.col("transaction_summ") > 0)
    )
    running_counts = running_totals(
        visits, "customer_id", "transaction_datetime", made=F.lit(1)
    )
    visit_count = F.col("made")
    prior_count = F.col("made_before")
    targets = materialize(offers.select("customer_id", required).distinct())
    reaches_target = (prior_count < required) & (prior_count + visit_count >= required)
    return (
        running_counts.join(targets, "customer_id")
        .select(
            "customer_id",
            required,
            visit_count,
            F.when(reaches_target, time).alias("met_at"),
        )
        .unionByName(targets.withColumn("made", F.lit(0)), allowMissingColumns=True)
        .groupBy("customer_id", required)
        .agg(F.sum(visit_count).alias("receipts_made"), F.min("met_at").alias("met_at"))
    )
