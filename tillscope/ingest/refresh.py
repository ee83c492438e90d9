"""Materialized views that are refreshed incrementally as new receipts and lines arrive."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.analytics import Analytics
from tillscope.functions.times import TimeLike, timestamp_lit, to_datetime
from tillscope.ingest import changes
from tillscope.model import (
    AMOUNT,
    AMOUNT_SUM,
    ANALYSIS_DATE,
    CHECKS,
    PRODUCT_SUM,
    RECEIPTS,
    TABLES,
    TIME,
)
from tillscope.operators import customers, facts, offers
from tillscope.plans.joins import split_by_key_bitmap
from tillscope.plans.lineage import materialize
from tillscope.plans.together import run_concurrently, union_all
from tillscope.sources.dataset import Dataset
from tillscope.sources.stored import INITIAL_BATCH, StoredTable

HISTORY_KEY = ["transaction_id", "group_id"]
HISTORY_SCHEMA = f"""
    customer_id bigint, transaction_id bigint, transaction_datetime {TIME}, group_id bigint,
    group_cost {PRODUCT_SUM}, group_summ {AMOUNT_SUM}, group_summ_paid {AMOUNT_SUM}
"""
TOTALS_SCHEMA = f"""
    customer_id bigint, line_count bigint, check_total decimal(38,4),
    first_purchase {TIME}, last_purchase {TIME}, last_seen {TIME}, latest_store bigint
"""
SEGMENTS_SCHEMA = """
    customer_id bigint, customer_average_check double, customer_average_check_segment string,
    customer_frequency double, customer_frequency_segment string,
    customer_inactive_period double, customer_churn_rate double, customer_churn_segment string,
    customer_segment int, customer_primary_store bigint, previous_segment int
"""
PURCHASES_SCHEMA = f"""
    customer_id bigint, transaction_id bigint, transaction_datetime {TIME}, group_id bigint,
    transaction_summ {AMOUNT}, line_count bigint, best_margin_rate double, least_discount double,
    discounted_lines bigint, regular_lines bigint
"""
OFFER_KEY = ["offer_type", "customer_id", "subject", "offer_discount_depth"]
OFFERS_SCHEMA = """
    offer_type string, customer_id bigint, subject string, offer_discount_depth int, target double
"""


@dataclass(frozen=True)
class Delivery:
    """A batch of rows to append to ``card_transactions`` and ``checks``.

    ``name`` is the idempotency key: a refresh applies each name only once.
    """

    name: str
    receipts: DataFrame
    lines: DataFrame

    @classmethod
    def from_inbox(cls, name: str, inbox: DataFrame, data: Dataset) -> "Delivery":
        """Build a delivery from the inbox's new receipts and the lines of its error-free files."""
        incoming = changes.usable(changes.receipt_lines(inbox, data[RECEIPTS.name]))
        receipts = changes.first_deliveries(incoming).select(RECEIPTS.columns)
        check_lines = changes.check_lines(inbox, data["sku"]).drop(
            "received_at", "raw_line"
        )
        receipts, lines = run_concurrently(
            inbox.sparkSession, materialize, [receipts, check_lines]
        )
        return cls(
            name, receipts, changes.in_flawless_files(lines).select(CHECKS.columns)
        )

    def added_to(self, data: Dataset) -> Dataset:
        """Return the dataset with this delivery appended."""
        return data.replace(
            card_transactions=data[RECEIPTS.name].unionByName(self.receipts),
            checks=data[CHECKS.name].unionByName(self.lines),
        )

    def touched_in(self, data: Dataset) -> Dataset:
        """Like ``added_to``, but filtered to receipts that are new or have new lines."""
        key = "transaction_id"
        affected_ids = self.receipts.select(key).union(
            self.lines.select(key).distinct()
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            candidates, _ = split_by_key_bitmap(df, affected_ids, key)
            return candidates.join(affected_ids, key, "left_semi")

        names = [RECEIPTS.name, CHECKS.name]
        sales = self.added_to(
            data.replace(**{name: filter_affected(data[name]) for name in names})
        )
        frames = run_concurrently(
            affected_ids.sparkSession, lambda name: materialize(sales[name]), names
        )
        return data.replace(**dict(zip(names, frames)))


def build_purchase_history(data: Dataset) -> DataFrame:
    """Build the purchase history of a dataset."""
    return facts.purchase_history(
        facts.customer_lines(data).each(facts.purchases).union()
    )


class StoredHistory:
    """The purchase history, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/purchase_history"
        self.table = StoredTable(spark, path, HISTORY_SCHEMA, HISTORY_KEY, bulky=True)

    def seed(self, data: Dataset) -> "StoredHistory":
        self.table.add(INITIAL_BATCH, build_purchase_history(data))
        return self

    def refresh(self, data: Dataset, delivery: Delivery) -> "StoredHistory":
        """Recompute the receipts affected by a delivery. ``data`` is the dataset before it.

        Late-arriving receipts are joined to existing lines, and late lines to existing receipts.
        """
        if not self.table.has(delivery.name):
            self.table.add(
                delivery.name, build_purchase_history(delivery.touched_in(data))
            )
        return self

    def read(self) -> DataFrame:
        """Return the history, with each row's ``outcome`` since it was first stored."""
        return self.table.read_with_outcome()


class StoredSegments:
    """The customers view and the totals used to score it, stored in ``folder``.

    A refresh merges the new sales lines into the stored totals and re-ranks all customers.
    Previously aggregated sales lines are not joined again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key = ["customer_id"]
        self.totals = StoredTable(
            spark, f"{folder}/customer_totals", TOTALS_SCHEMA, key
        )
        self.segments = StoredTable(spark, f"{folder}/customers_view", SEGMENTS_SCHEMA)

    def seed(self, data: Dataset) -> "StoredSegments":
        self.totals.add(
            INITIAL_BATCH,
            customers.customer_totals(_all_sales_lines(data), data.analysis_time),
        )
        self._score(INITIAL_BATCH, data.analysis_time)
        return self

    def refresh(
        self, data: Dataset, delivery: Delivery, as_of: TimeLike
    ) -> "StoredSegments":
        """Apply a delivery and set the analysis time to ``as_of``.

        ``data`` holds the tables and analysis time that were used for the previous scoring.
        """
        as_of = to_datetime(as_of)
        previous_as_of = data.analysis_time
        if previous_as_of is not None and as_of < previous_as_of:
            # Recompute in full: stored totals cannot provide last_seen as of an earlier time.
            sales = _all_sales_lines(delivery.added_to(data))
            self.totals.add(delivery.name, customers.customer_totals(sales, as_of))
        else:
            partial_totals = customers.partial_totals(
                _get_incremental_sales(data, delivery, as_of), as_of
            )
            self.totals.merge(delivery.name, partial_totals, customers.merge_totals)
        self._score(delivery.name, as_of)
        return self

    def read(self) -> DataFrame:
        """Return the current segments, with ``previous_segment`` from before the latest refresh."""
        return self.segments.read()

    def _score(self, batch_name: str, as_of: datetime | None) -> None:
        if not self.segments.has(batch_name):
            previous = self.segments.read().select(
                "customer_id", F.col("customer_segment").alias("previous_segment")
            )
            scored = customers.customers_view(self.totals.read(), as_of)
            self.segments.replace(
                batch_name, scored.join(previous, "customer_id", "left")
            )


class StoredOffers:
    """The current offers of all three types, stored in ``folder``.

    Churn depends on the analysis time even for customers with no new purchases, so each refresh
    recomputes and overwrites all offers. The underlying purchases are also stored, and are
    recomputed only for the receipts affected by a delivery.
    """

    def __init__(self, spark: SparkSession, folder: str, campaigns: offers.Campaigns):
        self.campaigns = campaigns
        self.table = StoredTable(spark, f"{folder}/offers", OFFERS_SCHEMA)
        self.purchases = StoredTable(
            spark,
            f"{folder}/offer_purchases",
            PURCHASES_SCHEMA,
            ["transaction_id"],
            bulky=True,
        )
        self.sources = StoredTable(spark, f"{folder}/offer_sources", "digest string")

    def seed(self, data: Dataset) -> "StoredOffers":
        if not self.table.has(INITIAL_BATCH):
            self.purchases.replace(INITIAL_BATCH, _all_purchases(data))
        return self._store(INITIAL_BATCH, data)

    def refresh(
        self, data: Dataset, delivery: Delivery, as_of: TimeLike
    ) -> "StoredOffers":
        """Apply a delivery and set the analysis time. ``data`` is the dataset before the delivery.

        If the source tables have otherwise changed since the last refresh, e.g. through price
        updates, all purchases are recomputed.
        """
        updated_data = delivery.added_to(data)
        if not self.purchases.has(delivery.name):
            if self._made_from(data):
                self.purchases.add(
                    delivery.name, _all_purchases(delivery.touched_in(data))
                )
            else:
                self.purchases.replace(delivery.name, _all_purchases(updated_data))
        return self._store(delivery.name, updated_data.dated(as_of))

    def read(self) -> DataFrame:
        """Return the previous and current offers, marked ``new``, ``kept`` or ``withdrawn``."""
        *_, previous_batch, _ = [None, None, *self.table.batch_names()]
        is_current = F.col("current")
        target = F.col("target")
        outcome = (
            F.when(F.min(is_current), "new")
            .when(F.max(is_current), "kept")
            .otherwise("withdrawn")
        )
        return (
            self.table.read_batch(previous_batch)
            .withColumn("current", F.lit(False))
            .unionByName(self.table.read().withColumn("current", F.lit(True)))
            .groupBy(OFFER_KEY)
            .agg(
                F.max(F.when(~is_current, target)).alias("previous_target"),
                F.max(F.when(is_current, target)).alias("target"),
                outcome.alias("outcome"),
            )
        )

    def _made_from(self, data: Dataset) -> bool:
        in_sync = self.sources.batch_names()[-1:] == self.purchases.batch_names()[-1:]
        return in_sync and self.sources.read().head() == _sales_digest(data).head()

    def _store(self, batch_name: str, data: Dataset) -> "StoredOffers":
        if not self.table.has(batch_name):
            self.sources.replace(batch_name, _sales_digest(data))
            analytics = Analytics(data, self.purchases.read())
            self.table.replace(batch_name, analytics.all_offers(self.campaigns))
        return self


def _sales_digest(data: Dataset) -> DataFrame:
    """Compute an order-independent checksum of all tables, excluding the analysis time."""
    hashes = union_all(
        data[name].select(
            F.xxhash64(
                F.lit(name), *table.columns, *map(F.isnull, table.columns)
            ).alias("hash")
        )
        for name, table in TABLES.items()
        if table != ANALYSIS_DATE
    )
    return hashes.agg(
        F.sum(F.col("hash").cast("decimal(20,0)")).cast("string").alias("digest")
    )


def _all_purchases(data: Dataset) -> DataFrame:
    lines = facts.customer_lines(data, need_analysis_time=False)
    return facts.sort_for_storage(lines.each(facts.purchases))


def _all_sales_lines(data: Dataset) -> DataFrame:
    """Return sales lines for the totals even with no analysis time, since a refresh sets one."""
    return facts.merged_lines(data, need_analysis_time=False)


def _get_incremental_sales(
    data: Dataset, delivery: Delivery, as_of: datetime
) -> DataFrame:
    """Return a delivery's new sales lines, plus those between the old and new analysis times.

    The latter are already in the totals, so they get zero weight and only update ``last_seen``.
    """
    time = F.col("transaction_datetime")
    was_future = F.coalesce(time > timestamp_lit(data.analysis_time), F.lit(True))
    newly_in_range = data[RECEIPTS.name].filter(
        was_future & (time <= timestamp_lit(as_of))
    )
    weighted_receipts = delivery.receipts.withColumn("weight", F.lit(1)).unionByName(
        newly_in_range.withColumn("weight", F.lit(0))
    )
    old_lines = _all_sales_lines(data.replace(card_transactions=weighted_receipts))
    new_lines = _all_sales_lines(delivery.added_to(data).replace(checks=delivery.lines))
    weighted_lines = old_lines.withColumn(
        "line_count", F.col("line_count") * F.col("weight")
    )
    return weighted_lines.drop("weight").unionByName(new_lines)
