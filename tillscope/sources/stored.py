"""Parquet tables written in named batches, each applied exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.plans.joins import split_by_key_bitmap
from tillscope.plans.lineage import COMPACT_CODEC, staged
from tillscope.sources.batches import (
    BATCH_COLUMN,
    Batch,
    list_complete_batches,
    write_batch,
)
from tillscope.sources.dataset import create_empty_df

INITIAL_BATCH = "initial"
_SNAPSHOT_PREFIX = "snapshot."

# Compact a table once reads have to merge more batches than this. Results are unaffected.
MAX_LIVE_BATCHES = 200

# Ranges of SHELF_IDS consecutive ids are assigned round-robin to SHELVES buckets.
SHELF_IDS, SHELVES = 1 << 20, 1024
BUCKET_COLUMN = "shelf"


def _bucket_id(column: str) -> Column:
    return F.pmod(
        F.call_function("div", F.col(column), F.lit(SHELF_IDS)), SHELVES
    ).cast("int")


class Reach(NamedTuple):
    """A scan filter for a set of ids: a range predicate for pushdown and the buckets to read."""

    in_range: Column
    shelves: list[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Reach":
        min_id, max_id, bucket_ids = df.agg(
            F.min(column), F.max(column), F.collect_set(_bucket_id(column))
        ).head()
        return cls(F.col(column).between(F.lit(min_id), F.lit(max_id)), bucket_ids)


class StoredTable:
    """A table stored as a folder of Parquet batches.

    Without a ``key``, the table is the union of all batches. With one, each batch is an upsert
    that replaces all earlier rows for its keys, so an update writes only what has changed. Writes
    are idempotent: an already committed batch name is skipped, so an interrupted job can be rerun.

    ``shelved_by`` names an id column that increases over time. Batches are then partitioned into
    buckets by id range, so looking up the ids of one incoming batch scans little of the history.

    Set ``bulky`` when the first batch is much larger than later ones. The table then uses stronger
    compression, and reads shuffle only those rows of the first batch that may have been replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        shelved_by: str | None = None,
        bulky: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.shelved_by = shelved_by
        self.bulky = bulky

    def batch_names(self) -> list[str]:
        """Return the names of the batches committed by jobs, oldest first."""
        names = [batch.name for batch in list_complete_batches(self.spark, self.folder)]
        return [
            name.removeprefix(_SNAPSHOT_PREFIX)
            for name in names
            if name != _SNAPSHOT_PREFIX
        ]

    def has(self, name: str) -> bool:
        return name in self.batch_names()

    def next_name(self) -> str:
        """Return an unused batch name, for jobs that do their own change detection."""
        numbers = [
            batch.number for batch in list_complete_batches(self.spark, self.folder)
        ]
        return f"run{max(numbers, default=0) + 1}"

    def add(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the batch ``name``, unless that batch is already committed."""
        if not self.has(name):
            self._write(name, df)
            if len(self._live()) > MAX_LIVE_BATCHES:
                self.compact()

    def replace(self, name: str, df: DataFrame) -> None:
        """Like ``add``, but write a snapshot that supersedes all earlier batches."""
        if not self.has(name):
            self._write(_SNAPSHOT_PREFIX + name, df)

    def merge(
        self, name: str, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge partial aggregates into the table, using ``combine`` to aggregate rows by key.

        ``df`` is pre-aggregated first to reduce hot keys before merging with the stored rows.
        """
        committed_names = self.batch_names()
        if not committed_names:
            self.add(name, combine(df))
        elif name not in committed_names:
            with staged(combine(df)) as aggregated_df:
                self.add(
                    name, combine(aggregated_df.unionByName(self.lookup(aggregated_df)))
                )

    def read(self, scan_filter: Reach | None = None) -> DataFrame:
        """Return the current rows, optionally pruning a partitioned table with ``scan_filter``.

        Only the batches after the first are shuffled to find the latest rows per key.
        """
        live_batches = self._live()
        if not self.key or len(live_batches) < 2:
            return self._scan(live_batches, scan_filter).drop(BATCH_COLUMN)
        changes_df = self._scan(live_batches[1:], scan_filter)
        _, unchanged_df = self._replaced_and_kept(
            self._scan(live_batches[:1], scan_filter).drop(BATCH_COLUMN), changes_df
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def read_batch(self, name: str) -> DataFrame:
        """Return the rows written by a single ``add`` or ``replace`` call."""
        batches = list_complete_batches(self.spark, self.folder)
        matching = [
            batch
            for batch in batches
            if batch.name.removeprefix(_SNAPSHOT_PREFIX) == name
        ]
        return self._scan(matching).drop(BATCH_COLUMN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        scan_filter = Reach.of(keys_df, self.shelved_by) if self.shelved_by else None
        return self.read(scan_filter).join(
            keys_df.select(self.key), self.key, "left_semi"
        )

    def read_with_outcome(self, ignore: Sequence[str] = ()) -> DataFrame:
        """Return the current rows with an ``outcome`` column comparing them to the first batch.

        The outcome is ``inserted``, ``updated`` or ``unchanged``. Requires one row per key.
        Columns in ``ignore`` are not compared.
        """
        base_batches = list_complete_batches(self.spark, self.folder)[:1]
        base_df = self._scan(base_batches).drop(BATCH_COLUMN)
        changes_df = self._scan(
            [batch for batch in self._live() if batch not in base_batches]
        )
        excluded_columns = {*self.key, *ignore}
        values = F.struct(
            *[name for name in self.schema.names if name not in excluded_columns]
        )
        replaced_df, unchanged_df = self._replaced_and_kept(base_df, changes_df)
        previous_df = replaced_df.select(*self.key, values.alias("was"))
        outcome = (
            F.when(F.col("was").isNull(), "inserted")
            .when(F.col("was") == values, "unchanged")
            .otherwise("updated")
        )
        return (
            self._newest(changes_df)
            .join(previous_df, self.key, "left")
            .select(*self.schema.names, outcome.alias("outcome"))
            .unionByName(unchanged_df.withColumn("outcome", F.lit("unchanged")))
        )

    def compact(self) -> list[str]:
        """Rewrite the table as a single snapshot batch to speed up reads.

        Returns the folders whose Parquet files are obsolete, excluding the first batch, which is
        the baseline for ``read_with_outcome``. The caller is responsible for deleting those files.
        The completion markers must be kept, as they record which batches have been applied.
        """
        superseded = self._live()
        if len(superseded) < 2:
            return []
        self._write(_SNAPSHOT_PREFIX, self.read())
        return [batch.path for batch in superseded if batch.number > 1]

    def _replaced_and_kept(
        self, base_df: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        candidates_df, unmatched_df = (
            split_by_key_bitmap(base_df, changes_df, self.key[0])
            if self.bulky
            else (base_df, None)
        )
        replaced_df, unchanged_df = (
            candidates_df.join(changes_df, self.key, how) for how in ("semi", "anti")
        )
        return replaced_df, (
            unchanged_df
            if unmatched_df is None
            else unchanged_df.unionByName(unmatched_df)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(self, name: str, df: DataFrame) -> None:
        typed_df = self._typed(df)
        writer = typed_df.write
        if self.shelved_by:
            bucketed_df = typed_df.withColumn(
                BUCKET_COLUMN, _bucket_id(self.shelved_by)
            )
            rebalanced_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
            writer = rebalanced_df.sortWithinPartitions(
                BUCKET_COLUMN, self.shelved_by
            ).write
            writer = writer.partitionBy(BUCKET_COLUMN)
        if self.bulky:
            writer = writer.option("compression", COMPACT_CODEC)
        write_batch(self.spark, self.folder, name, writer.parquet)

    def _live(self) -> list[Batch]:
        batches = list_complete_batches(self.spark, self.folder)
        snapshot_indices = [
            i
            for i, batch in enumerate(batches)
            if batch.name.startswith(_SNAPSHOT_PREFIX)
        ]
        return batches[max(snapshot_indices, default=0) :]

    def _scan(
        self, batches: list[Batch], scan_filter: Reach | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add(BATCH_COLUMN, "string")
        if not batches:
            return create_empty_df(self.spark, schema)
        columns = list(schema.names)
        reader = self.spark.read.schema(schema.add(BUCKET_COLUMN, "integer"))
        df = reader.option("basePath", self.folder).parquet(
            *[batch.path for batch in batches]
        )
        if scan_filter:
            df = df.filter(
                F.col(BUCKET_COLUMN).isin(scan_filter.shelves) & scan_filter.in_range
            )
        return df.select(columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            df.withColumn("_age", batch_rank)
            .filter(F.col("_age") == 1)
            .select(self.schema.names)
        )


class IncrementalAggregateTable(StoredTable):
    """An aggregate table whose batches hold only increments, so appends read no stored rows.

    ``fold`` aggregates the increments into totals when the table is read or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        shelved_by: str | None = None,
    ):
        super().__init__(spark, folder, schema, shelved_by=shelved_by)
        self.fold = fold

    def increase(self, name: str, increments: DataFrame) -> None:
        """Append a batch of increments, pre-aggregated so that a hot key is written as one row."""
        self.add(name, self.fold(increments))

    def read(self, scan_filter: Reach | None = None) -> DataFrame:
        df = super().read(scan_filter)
        return self._typed(self.fold(df)) if len(self._live()) > 1 else df
