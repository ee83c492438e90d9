"""Tables that hold one current record per key, upserted from incoming lines.

The change with the highest ``line_id`` wins, and each record stores its ``source_line_id``.
Upserts are therefore idempotent and independent of batch order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.ingest import changes
from tillscope.model import PERSONAL_DATA, STORES, Table
from tillscope.operators.facts import LISTING_KEY
from tillscope.plans.lineage import staged
from tillscope.sources.stored import INITIAL_BATCH, StoredTable


def _append_if_not_empty(table: StoredTable, df: DataFrame) -> None:
    with staged(df) as staged_df:
        if not staged_df.isEmpty():
            table.add(table.next_name(), staged_df)


def get_highest_priced_listings(stores: DataFrame) -> DataFrame:
    """Return the highest-priced listing per store and product, dropping rows with null keys."""
    price_order = (F.desc("sku_retail_price"), F.desc("sku_purchase_price"))
    return changes.first_per_key(
        stores.dropna(subset=LISTING_KEY), LISTING_KEY, *price_order
    )


class _CurrentRecords:
    def __init__(
        self, spark: SparkSession, folder: str, table: Table, key: Sequence[str]
    ):
        schema = f"{table.schema}, source_line_id bigint"
        self.records = StoredTable(spark, f"{folder}/{table.name}", schema, key)
        self.quarantine = changes.rejects_table(spark, folder)

    def _seed(self, df: DataFrame) -> None:
        self.records.add(INITIAL_BATCH, df.withColumn("source_line_id", F.lit(None)))

    def _apply(self, lines: DataFrame) -> None:
        key = self.records.key
        with staged(lines) as staged_lines:
            latest = changes.first_per_key(
                changes.usable(staged_lines), key, F.desc("line_id")
            )
            applied = self.records.read().filter(F.col("source_line_id").isNotNull())
            upserts = (
                latest.join(applied.select(*key, "source_line_id"), key, "left")
                .filter(
                    F.coalesce(F.col("line_id") > F.col("source_line_id"), F.lit(True))
                )
                .withColumn("source_line_id", F.col("line_id"))
            )
            _append_if_not_empty(self.records, upserts)
            rejects = changes.rejected(staged_lines)
            _append_if_not_empty(
                self.quarantine,
                rejects.join(self.quarantine.read(), "line_id", "left_anti"),
            )


class PriceList(_CurrentRecords):
    """One current price per store and product, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, STORES, LISTING_KEY)

    def seed(self, stores: DataFrame) -> "PriceList":
        """Seed the table from ``get_highest_priced_listings``."""
        self._seed(get_highest_priced_listings(stores))
        return self

    def apply(self, inbox: DataFrame, sku: DataFrame) -> "PriceList":
        """Upsert the inbox's valid price lines and quarantine the rest."""
        self._apply(changes.price_lines(inbox, sku))
        return self

    def read(self) -> DataFrame:
        """Return the current prices. ``source_line_id`` is null if a price was never updated."""
        return self.records.read()


class CustomerRegister(_CurrentRecords):
    """One current record per customer, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, PERSONAL_DATA, [PERSONAL_DATA.key])

    def seed(self, personal_data: DataFrame) -> "CustomerRegister":
        """Seed the table with the given customers, without validating them."""
        self._seed(personal_data)
        return self

    def apply(self, inbox: DataFrame) -> "CustomerRegister":
        """Upsert the inbox's valid customer lines and quarantine the rest with a reason."""
        self._apply(changes.customer_lines(inbox))
        return self

    def read(self) -> DataFrame:
        """Return the current customers, with the net ``outcome`` of all changes since seeding."""
        return self.records.read_with_outcome(ignore=["source_line_id"]).drop(
            "source_line_id"
        )
