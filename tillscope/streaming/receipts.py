"""Streaming jobs that ingest receipts from text lines and aggregate daily revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.times import days
from tillscope.ingest import changes
from tillscope.model import AMOUNT_SUM, RECEIPTS, TIME
from tillscope.plans.lineage import staged
from tillscope.sources.stored import IncrementalAggregateTable, Reach, StoredTable
from tillscope.streaming.job import StreamJob

# A receipt is late if its line arrives more than this many days after the purchase.
LATE_AFTER_DAYS = 2

STORE_DAY_KEY = ["transaction_store_id", "purchase_date"]
RECEIPTS_SCHEMA = f"{RECEIPTS.schema}, line_id bigint, received_at {TIME}"
REVENUE_SCHEMA = f"""
    transaction_store_id bigint, purchase_date date,
    receipts bigint, takings {AMOUNT_SUM}, late_receipts bigint
"""


class ReceiptImportJob(StreamJob):
    """Loads deduplicated receipts from a stream of inbox lines and quarantines invalid lines.

    Deduplication keeps the line with the lowest id, even if it arrives after a duplicate.
    Receipts already in ``loaded`` are skipped.
    """

    def __init__(self, spark: SparkSession, base_dir: str, loaded: DataFrame):
        super().__init__(base_dir)
        self.loaded = loaded
        self.receipts = StoredTable(
            spark,
            f"{base_dir}/receipts",
            RECEIPTS_SCHEMA,
            [RECEIPTS.key],
            shelved_by=RECEIPTS.key,
        )
        self.quarantine = changes.rejects_table(spark, base_dir)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        with staged(changes.parsed(batch_df, RECEIPTS)) as parsed_df:
            loaded_df = self.loaded.filter(Reach.of(parsed_df, RECEIPTS.key).in_range)
            validated_df = changes.judged_receipts(parsed_df, loaded_df)
            self.quarantine.add(batch_name, changes.rejected(validated_df))
            self.take(batch_name, changes.usable(validated_df))

    def take(self, batch_name: str, incoming_df: DataFrame) -> None:
        """Upsert a micro-batch's valid lines into the receipts table."""
        self.receipts.merge(batch_name, incoming_df, changes.first_deliveries)

    def result(self) -> DataFrame:
        return self.receipts.read().drop("received_at")


class DailyRevenueJob(ReceiptImportJob):
    """Maintains receipt counts and revenue per store and purchase date, with no lateness cutoff."""

    def __init__(self, spark: SparkSession, base_dir: str, loaded: DataFrame):
        super().__init__(spark, base_dir, loaded)
        self.takings = IncrementalAggregateTable(
            spark, f"{base_dir}/daily_takings", REVENUE_SCHEMA, _sum_revenue_deltas
        )

    def take(self, batch_name: str, incoming_df: DataFrame) -> None:
        # For a redelivered receipt, retract the stored row and add the row kept by deduplication.
        stored_df = self.receipts.lookup(incoming_df.select(RECEIPTS.key).distinct())
        deduplicated_df = changes.first_deliveries(incoming_df.unionByName(stored_df))
        deltas_df = _build_revenue_deltas(deduplicated_df, 1).unionByName(
            _build_revenue_deltas(stored_df, -1)
        )
        self.takings.increase(batch_name, deltas_df)
        super().take(batch_name, incoming_df)

    def result(self) -> DataFrame:
        return self.takings.read().filter(F.col("receipts") > 0)


def _build_revenue_deltas(receipts_df: DataFrame, sign: int) -> DataFrame:
    purchase_time = F.col("transaction_datetime")
    is_late = F.col("received_at") - purchase_time > days(LATE_AFTER_DAYS)
    return receipts_df.select(
        "transaction_store_id",
        purchase_time.cast("date").alias("purchase_date"),
        F.lit(sign).alias("receipts"),
        (F.col("transaction_summ") * sign).alias("takings"),
        (is_late.cast("int") * sign).alias("late_receipts"),
    )


def _sum_revenue_deltas(entries: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("receipts", "takings", "late_receipts")
    ]
    return entries.groupBy(STORE_DAY_KEY).agg(*sum_exprs)
