"""Streaming jobs that derive customer profiles, shopping visits and offer hits from receipts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.exact import Number, to_fraction, safe_divide
from tillscope.functions.times import timestamp_lit, seconds_between
from tillscope.model import AMOUNT_SUM, TIME
from tillscope.plans.lineage import materialize
from tillscope.sources.stored import IncrementalAggregateTable
from tillscope.streaming.job import StreamJob

# Receipts at most this many seconds apart belong to one visit.
VISIT_GAP_SECONDS = 30 * 60

CUSTOMER_STORE_KEY = ["customer_id", "transaction_store_id"]

PROFILE_SCHEMA = f"""
    customer_id bigint, receipts bigint, spend {AMOUNT_SUM},
    first_purchase {TIME}, last_purchase {TIME}, latest_store bigint
"""
VISITS_SCHEMA = f"""
    customer_id bigint, transaction_store_id bigint, visit_start {TIME}, visit_end {TIME},
    receipts bigint, spend {AMOUNT_SUM}
"""
HITS_SCHEMA = f"""
    customer_id bigint, required_check_measure double, hits bigint,
    first_transaction_id bigint, first_hit_at {TIME}
"""


class CustomerActivityJob(StreamJob):
    """Maintains each customer's receipt count, spend, first and last purchase and latest store."""

    def __init__(self, spark: SparkSession, folder: str, cards: DataFrame):
        super().__init__(folder)
        self.cards = cards
        self.profiles = IncrementalAggregateTable(
            spark, f"{folder}/profiles", PROFILE_SCHEMA, _merge_profiles
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        event_time = F.col("transaction_datetime")
        increments = batch_df.join(self.cards, "customer_card_id").select(
            "customer_id",
            F.lit(1).alias("receipts"),
            F.col("transaction_summ").alias("spend"),
            event_time.alias("first_purchase"),
            event_time.alias("last_purchase"),
            F.col("transaction_store_id").alias("latest_store"),
        )
        self.profiles.increase(batch_name, increments)

    def result(self) -> DataFrame:
        return self.profiles.read().select(
            "customer_id",
            "receipts",
            "spend",
            safe_divide(F.col("spend"), F.col("receipts")).alias("average_check"),
            "first_purchase",
            "last_purchase",
            "latest_store",
        )


def _merge_profiles(parts: DataFrame) -> DataFrame:
    latest_store_sort_key = F.struct("last_purchase", F.bitwise_not("latest_store"))
    return parts.groupBy("customer_id").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("spend").alias("spend"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.max_by("latest_store", latest_store_sort_key).alias("latest_store"),
    )


class ShoppingVisitsJob(StreamJob):
    """Sessionizes receipts by customer and store. A late receipt can merge two visits."""

    def __init__(self, spark: SparkSession, folder: str, cards: DataFrame):
        super().__init__(folder)
        self.cards = cards
        self.visits = IncrementalAggregateTable(
            spark, f"{folder}/visits", VISITS_SCHEMA, _merge_visits
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        event_time = F.col("transaction_datetime")
        increments = batch_df.join(self.cards, "customer_card_id").select(
            *CUSTOMER_STORE_KEY,
            event_time.alias("visit_start"),
            event_time.alias("visit_end"),
            F.lit(1).alias("receipts"),
            F.col("transaction_summ").alias("spend"),
        )
        self.visits.increase(batch_name, increments)

    def result(self) -> DataFrame:
        return self.visits.read()


def _merge_visits(parts: DataFrame) -> DataFrame:
    """Merge intervals that overlap or fall within the visit gap, per customer and store."""
    aggregations = [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("receipts").alias("receipts"),
        F.sum("spend").alias("spend"),
    ]
    # Intervals that start in the same gap-sized time bucket belong to one visit. Pre-aggregating
    # them limits even a hot key to one row per time bucket before the window sort.
    start_seconds = (F.col("visit_start") - timestamp_lit(datetime.min)).cast("bigint")
    time_bucket = F.call_function("div", start_seconds, F.lit(VISIT_GAP_SECONDS))
    visit_window = Window.partitionBy(CUSTOMER_STORE_KEY).orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(previous_end, F.col("visit_start"))
    return (
        parts.groupBy(*CUSTOMER_STORE_KEY, time_bucket.alias("slot"))
        .agg(*aggregations)
        .withColumn("starts_visit", gap_seconds > VISIT_GAP_SECONDS)
        .withColumn("visit", F.count_if("starts_visit").over(visit_window))
        .groupBy(*CUSTOMER_STORE_KEY, "visit")
        .agg(*aggregations)
        .drop("visit")
    )


class CheckOfferHitsJob(StreamJob):
    """Tracks customers who reach their target check after the analysis time, and their first hit.

    ``offers`` is the output of ``Analytics.check_offer_details`` for a campaign with the same
    ``coefficient``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cards: DataFrame,
        offers: DataFrame,
        coefficient: Number,
        as_of: datetime | None,
    ):
        super().__init__(folder)
        self.as_of = as_of
        self.coefficient = to_fraction(coefficient)
        self.hits = IncrementalAggregateTable(
            spark, f"{folder}/offer_hits", HITS_SCHEMA, _merge_hits
        )
        targets = offers.select(
            "customer_id", "required_check_measure", "check_total", "line_count"
        )
        self.card_targets = materialize(targets.distinct().join(cards, "customer_id"))

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        receipt_total = F.col("transaction_summ")
        event_time = F.col("transaction_datetime")
        reaches_target = (
            receipt_total * F.col("line_count") * self.coefficient.denominator
            >= F.col("check_total") * self.coefficient.numerator
        )
        increments = (
            batch_df.filter(
                (event_time > timestamp_lit(self.as_of)) & (receipt_total > 0)
            )
            .join(self.card_targets, "customer_card_id")
            .filter(reaches_target)
            .select(
                "customer_id",
                "required_check_measure",
                F.lit(1).alias("hits"),
                F.col("transaction_id").alias("first_transaction_id"),
                event_time.alias("first_hit_at"),
            )
        )
        self.hits.increase(batch_name, increments)

    def result(self) -> DataFrame:
        return self.hits.read()


def _merge_hits(parts: DataFrame) -> DataFrame:
    first_hit_sort_key = F.struct("first_hit_at", "first_transaction_id")
    return parts.groupBy("customer_id").agg(
        F.max("required_check_measure").alias("required_check_measure"),
        F.sum("hits").alias("hits"),
        F.min_by("first_transaction_id", first_hit_sort_key).alias(
            "first_transaction_id"
        ),
        F.min("first_hit_at").alias("first_hit_at"),
    )
