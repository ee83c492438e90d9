"""The eight warehouse tables, and imports that append to them while enforcing all constraints."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.ingest.by_file import FILE_COLUMNS, decide_files
from tillscope.ingest.by_line import decide_lines
from tillscope.ingest.status import Status, validate_lines
from tillscope.model import INBOX, TABLES, Table, get_table
from tillscope.plans.lineage import staged
from tillscope.plans.together import run_concurrently, union_all
from tillscope.sources import delimited
from tillscope.sources.dataset import Dataset
from tillscope.sources.stored import INITIAL_BATCH, StoredTable

_FILE_SCHEMA = "table_name string, file_id string"
REPORT_SCHEMA = (
    f"{_FILE_SCHEMA}, line_count bigint, status string, digest string, attempt int"
)
QUARANTINE_SCHEMA = f"{_FILE_SCHEMA}, line_id bigint, raw_line string, status string"
JOURNAL_SCHEMA = f"{QUARANTINE_SCHEMA}, fields array<string>"

# Broadcast the names of loaded files when there are at most this many.
MAX_BROADCAST_FILES = 100_000


class Warehouse:
    """A folder containing the eight tables and their import history.

    An import first writes every new line and its status to the ``journal``, a write-ahead log. It
    then populates the tables, the ``quarantine`` of rejected lines and, last, the per-file
    ``report``. An interrupted import is completed by the next one. A loaded file is skipped while
    its name and lines are unchanged; a rejected file is revalidated each time it is submitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = {
            name: StoredTable(spark, f"{folder}/{name}", table.schema)
            for name, table in TABLES.items()
        }
        self.journal = StoredTable(spark, f"{folder}/journal", JOURNAL_SCHEMA)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.report = StoredTable(spark, f"{folder}/report", REPORT_SCHEMA)

    def seed(self, data: Dataset, names: Iterable[str] = TABLES) -> "Warehouse":
        """Seed the tables with rows that are already typed and valid. Reseeding is a no-op."""
        run_concurrently(
            self.spark,
            lambda name: self.tables[name].add(INITIAL_BATCH, data[name]),
            names,
        )
        return self

    def dataset(self) -> Dataset:
        """Return the current state of the tables."""
        frames = {name: table.read() for name, table in self.tables.items()}
        return Dataset.from_frames(self.spark, frames)

    def import_table(
        self,
        table_name: str,
        path: str,
        separator: str | None = delimited.TAB,
        line_end: str = delimited.LINE_FEED,
    ) -> DataFrame:
        """Append the headerless text files at ``path`` to a table, and return the report.

        A single invalid line rejects its whole file. If ``separator`` is None, ``path`` is read as
        an inbox, where each line specifies its own separator.
        """
        target = get_table(table_name)
        if separator is None:
            inbox = self.spark.read.schema(INBOX.schema).parquet(path)
            return self.import_files(delimited.split_inbox_lines(inbox, target))
        lines = delimited.read_lines(self.spark, target, path, separator, line_end)
        return self.import_files(lines)

    def import_dataset(
        self,
        folder: str,
        separator: str = delimited.TAB,
        extension: str = "tsv",
        suffix: str = "",
        line_end: str = delimited.LINE_FEED,
    ) -> DataFrame:
        """Import all eight tables from ``<table><suffix>.<extension>`` files in one folder."""
        paths = delimited.locate_tables(self.spark, folder, extension, suffix)
        return self.import_files(
            union_all(
                delimited.read_lines(
                    self.spark, TABLES[name], path, separator, line_end
                )
                for name, path in paths.items()
            )
        )

    def import_files(
        self,
        lines: DataFrame,
        batch_name: str | None = None,
        parents_first: bool = True,
    ) -> DataFrame:
        """Import split lines file by file, in ascending ``file_id`` order.

        An import with a ``batch_name`` is applied only once, even if rerun. Returns the latest
        status of every file processed so far.
        """
        self._finish_import()
        if batch_name is None or not self.journal.has(batch_name):
            assign_status = partial(decide_files, parents_first=parents_first)
            self._import(self._not_yet_loaded(lines), assign_status, batch_name)
        attempt_rank = F.rank().over(
            Window.partitionBy(FILE_COLUMNS).orderBy(F.desc("attempt"))
        )
        latest = (
            self.report.read().withColumn("age", attempt_rank).filter(F.col("age") == 1)
        )
        return latest.select(*FILE_COLUMNS, "line_count", "status")

    def import_lines(self, lines: DataFrame) -> DataFrame:
        """Import split inbox lines individually, so invalid lines do not block valid ones.

        Returns the status of every line processed so far.
        """
        self._finish_import()
        self._import(
            lines.join(self.journal.read(), "line_id", "left_anti"), decide_lines
        )
        return self.journal.read().select("line_id", "table_name", "status")

    def imported_rows(self, table_name: str) -> DataFrame:
        """Return the rows imported into a table, each with its source ``line_id``."""
        return _loaded_rows(self.journal.read(), get_table(table_name))

    def _not_yet_loaded(self, lines: DataFrame) -> DataFrame:
        loaded = (
            self.report.read()
            .filter(_is_loaded())
            .withColumnRenamed("file_id", "file_name")
        )
        join_keys = ["table_name", "file_name"]
        incoming = lines.withColumn("file_name", F.col("file_id").cast("string"))
        # Broadcast to avoid skew: after a shuffle by file, one task would validate a whole large file.
        can_broadcast = loaded.count() <= MAX_BROADCAST_FILES

        def maybe_broadcast(files: DataFrame) -> DataFrame:
            return F.broadcast(files) if can_broadcast else files

        unchanged = (
            incoming.join(maybe_broadcast(loaded), join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(_digest())
            .join(loaded, [*join_keys, "digest"], "left_semi")
        )
        return incoming.join(maybe_broadcast(unchanged), join_keys, "left_anti")

    def _import(
        self,
        lines: DataFrame,
        assign_status: Callable[[DataFrame, Dataset], DataFrame],
        batch_name: str | None = None,
    ) -> None:
        # Store only the fields of loaded lines and only the raw text of rejected lines.
        payload_columns = {
            "fields": F.when(_is_loaded(), F.col("fields")),
            "raw_line": F.when(~_is_loaded(), F.col("raw_line")),
        }
        # Sort by table so that later single-table scans can skip the pages of other tables.
        with staged(
            validate_lines(lines).sortWithinPartitions("table_name")
        ) as validated:
            if not validated.isEmpty():
                entries = assign_status(validated, self.dataset()).withColumns(
                    payload_columns
                )
                self.journal.add(batch_name or self.journal.next_name(), entries)
        self._finish_import()

    def _finish_import(self) -> None:
        """Apply the latest journal batch, resuming it if an earlier import was interrupted."""
        batches = self.journal.batch_names()
        if not batches or self.report.has(batches[-1]):
            return
        batch_name = batches[-1]
        lines = self.journal.read_batch(batch_name)
        table_names = (
            lines.filter(_is_loaded()).agg(F.collect_set("table_name")).head()[0]
        )
        writes = {
            self.tables[name]: _loaded_rows(lines, TABLES[name]) for name in table_names
        }
        writes[self.quarantine] = lines.filter(~_is_loaded())
        run_concurrently(
            self.spark, lambda target: target.add(batch_name, writes[target]), writes
        )
        report = lines.groupBy(*FILE_COLUMNS, "status").agg(
            F.count("*").alias("line_count"), _digest()
        )
        self.report.add(batch_name, report.withColumn("attempt", F.lit(len(batches))))


def _digest() -> Column:
    """Aggregate a file's split lines into an order-independent checksum."""
    return (
        F.sum(F.xxhash64("fields").cast("decimal(20,0)")).cast("string").alias("digest")
    )


def _is_loaded() -> Column:
    return F.col("status") == Status.LOADED.label


def _loaded_rows(journal: DataFrame, table: Table) -> DataFrame:
    loaded = journal.filter((F.col("table_name") == table.name) & _is_loaded())
    return loaded.select("line_id", *delimited.typed_columns(table))
