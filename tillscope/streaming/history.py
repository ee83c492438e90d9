"""Streaming jobs that maintain the purchase history and the periods view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.ingest.refresh import HISTORY_KEY, HISTORY_SCHEMA
from tillscope.model import CHECKS, RECEIPTS, TIME
from tillscope.operators import facts
from tillscope.plans.lineage import ScratchTables, staged
from tillscope.sources.dataset import Dataset
from tillscope.sources.stored import IncrementalAggregateTable, Reach, StoredTable
from tillscope.streaming.job import StreamJob

PAIR_TOTALS_SCHEMA = f"""
    customer_id bigint, group_id bigint, first_purchase {TIME}, last_purchase {TIME},
    purchases bigint, least_discount double, discounted_lines bigint, regular_lines bigint
"""


def union_receipts_and_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the two streams so that a single checkpoint tracks the progress of both."""
    return receipts.withColumn("is_receipt", F.lit(True)).unionByName(
        lines.withColumn("is_receipt", F.lit(False)), allowMissingColumns=True
    )


def _sum_purchases(parts: DataFrame) -> DataFrame:
    return parts.groupBy(facts.PURCHASE_KEY).agg(
        *[F.sum(c).alias(c) for c in facts.MONEY_SUMS]
    )


def _filter_pending_lines(lines: DataFrame) -> DataFrame:
    """Drop all rows of receipts that have a ``released`` tombstone, including the tombstone."""
    return lines.join(lines.filter("released"), RECEIPTS.key, "left_anti")


class PurchaseHistoryJob(StreamJob):
    """Maintains the purchase history from the ``union_receipts_and_lines`` stream.

    ``data`` provides the static tables. A line is counted in the first micro-batch in which both
    it and its receipt are available. The job stores all receipts, but buffers only the lines
    whose receipt has not arrived yet.
    """

    def __init__(self, spark: SparkSession, folder: str, data: Dataset):
        super().__init__(folder)
        self.data = data
        partitioning = {"shelved_by": RECEIPTS.key}
        pending_schema = f"{CHECKS.schema}, released boolean"
        self.history = IncrementalAggregateTable(
            spark, f"{folder}/purchase_history", HISTORY_SCHEMA, _sum_purchases
        )
        self.early_lines = IncrementalAggregateTable(
            spark,
            f"{folder}/early_lines",
            pending_schema,
            _filter_pending_lines,
            **partitioning,
        )
        self.receipts = StoredTable(
            spark, f"{folder}/receipts", RECEIPTS.schema, **partitioning
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        join_key = RECEIPTS.key
        new_receipts = batch_df.filter("is_receipt").select(RECEIPTS.columns)
        new_lines = batch_df.filter(~F.col("is_receipt")).select(CHECKS.columns)
        with ScratchTables() as scratch:
            # Look up stored receipts only for lines with no matching receipt in this micro-batch.
            unmatched_lines = scratch.table(
                new_lines.join(new_receipts, join_key, "left_anti")
            )
            candidates = self.receipts.read(Reach.of(unmatched_lines, join_key))
            matched_receipts = scratch.table(
                candidates.join(
                    unmatched_lines.select(join_key).distinct(), join_key, "left_semi"
                )
            )
            pending_lines = self.early_lines.read(
                Reach.of(new_receipts, join_key)
            ).select(CHECKS.columns)
            released_lines = pending_lines.join(new_receipts, join_key, "left_semi")

            receipts = new_receipts.unionByName(matched_receipts)
            lines = new_lines.unionByName(released_lines)
            self.history.increase(batch_name, self._purchases(receipts, lines))
            tombstones = released_lines.select(
                join_key, F.lit(True).alias("released")
            ).distinct()
            new_pending_lines = unmatched_lines.join(
                matched_receipts, join_key, "left_anti"
            )
            self.early_lines.add(
                batch_name,
                new_pending_lines.unionByName(tombstones, allowMissingColumns=True),
            )
        self.receipts.add(batch_name, new_receipts)

    def _purchases(self, receipts: DataFrame, lines: DataFrame) -> DataFrame:
        batch_dataset = self.data.replace(card_transactions=receipts, checks=lines)
        return facts.merged_lines(batch_dataset).select(
            *facts.PURCHASE_KEY,
            F.col("line_cost").alias("group_cost"),
            F.col("line_value").alias("group_summ"),
            F.col("line_paid").alias("group_summ_paid"),
        )

    def result(self) -> DataFrame:
        return self.history.read()


class PeriodsJob(StreamJob):
    """Maintains the periods view from a stream of receipt lines.

    ``data`` provides the static tables. A receipt's lines can span micro-batches, so the job
    stores the keys of counted purchases to avoid double counting.
    """

    def __init__(self, spark: SparkSession, folder: str, data: Dataset):
        super().__init__(folder)
        self.data = data
        self.totals = IncrementalAggregateTable(
            spark, f"{folder}/periods", PAIR_TOTALS_SCHEMA, facts.merge_pair_totals
        )
        self.counted = StoredTable(
            spark,
            f"{folder}/counted_purchases",
            "transaction_id bigint, group_id bigint",
            shelved_by=RECEIPTS.key,
        )

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        scan_filter = Reach.of(batch_df, RECEIPTS.key)
        receipts = self.data[RECEIPTS.name].filter(scan_filter.in_range)
        lines = facts.merged_lines(
            self.data.replace(card_transactions=receipts, checks=batch_df)
        )
        aggregated_df = lines.groupBy(facts.PURCHASE_KEY).agg(
            *facts.discount_measures()
        )
        with staged(aggregated_df) as purchases:
            counted_keys = self.counted.read(scan_filter).join(
                purchases, HISTORY_KEY, "left_semi"
            )
            flagged_df = purchases.join(
                counted_keys.withColumn("again", F.lit(True)), HISTORY_KEY, "left"
            )
            is_new = F.col("again").isNull()
            increments = facts.partial_pair_totals(flagged_df).withColumn(
                "purchases", is_new.cast("int")
            )
            self.totals.increase(batch_name, increments)
            self.counted.add(batch_name, flagged_df.filter(is_new))

    def result(self) -> DataFrame:
        return facts.periods(self.totals.read())
