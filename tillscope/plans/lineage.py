"""Materialize intermediate results so they are computed once and survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"

# Parquet codec for tables on the scale of the sales data, where size matters more than speed.
COMPACT_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder all executors can access: the checkpoint dir, or else the warehouse dir."""
    return (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(WAREHOUSE_DIR_CONF)
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in the shared folder that lasts until the application ends."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    Unlike caching, this uses no executor memory and truncates the lineage. Downstream reads get
    column pruning, and Spark has accurate size statistics when planning broadcast joins.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession), compression)


def materialize_in_buckets(
    rows: DataFrame, key: str, num_buckets: int, sort_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` bucketed by ``key`` and return a bucketed read and a plain Parquet read.

    Operations on the key need no shuffle with the bucketed read. Spark only gets bucketing metadata
    from a catalog, so the files are registered as an external table just long enough to load them.
    """
    spark = rows.sparkSession
    table_name = f"tillscope_buckets_{uuid4().hex}"
    path = f"{create_scratch_folder(spark)}/rows"
    writer = rows.write.bucketBy(num_buckets, key).sortBy(key, *sort_cols)
    try:
        writer.saveAsTable(table_name, "parquet", path=path, compression=COMPACT_CODEC)
        return spark.table(table_name), spark.read.schema(rows.schema).parquet(path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ScratchTables:
    """Context manager for temporary materialized tables, deleted on release or on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the shared folder as Parquet and read them back."""
        folder = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        try:
            table = _write_and_read(rows, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring DataFrames that this instance does not manage."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()

    def replace(self, previous: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's ``rows``, then release the previous table."""
        table = self.table(rows)
        self.release(previous)
        return table

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so long runs do not accumulate them."""
    with ScratchTables() as scratch:
        yield scratch.table(rows)
