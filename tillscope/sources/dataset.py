"""Access to the eight typed tables that make up a dataset."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope.functions.times import TimeLike, timestamp_lit
from tillscope.model import ANALYSIS_DATE, INBOX, TABLES, Table
from tillscope.session import configure


def parquet_path(folder: str, table: Table) -> str:
    """Return the path of the table's Parquet file or directory under ``folder``."""
    return f"{folder}/{table.name}.parquet"


def read_parquet(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one of the tables in ``folder`` with its declared schema."""
    return (
        configure(spark).read.schema(table.schema).parquet(parquet_path(folder, table))
    )


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw text lines pending import in ``folder``."""
    return read_parquet(spark, folder, INBOX)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


class Dataset:
    """The eight tables, keyed by name and loaded lazily on first access."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        time_source: "Dataset | None" = None,
    ):
        """Reuse the analysis time of ``time_source``, if given, so it is read only once."""
        self._open_table = cache(load_table)
        self._dated_like = time_source

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Dataset":
        """Create a dataset from tables stored as ``<folder>/<table>.parquet``."""
        return cls(lambda name: read_parquet(spark, folder, TABLES[name]))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Dataset":
        """Create a dataset from catalog tables named ``<database>.<table>``."""
        configure(spark)
        return cls(
            lambda name: spark.table(f"{database}.{name}").select(TABLES[name].columns)
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> "Dataset":
        """Create a dataset from DataFrames. Omitted tables are empty."""
        configure(spark)
        return cls(lambda name: create_empty_df(spark, TABLES[name].schema)).replace(
            **frames
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replace(self, **frames: DataFrame) -> "Dataset":
        """Return a copy of the dataset with the given tables replaced."""
        time_source = None if ANALYSIS_DATE.name in frames else self
        return Dataset(
            lambda name: frames[name] if name in frames else self[name], time_source
        )

    def dated(self, as_of: TimeLike) -> "Dataset":
        """Return a copy of the dataset with the analysis time set to ``as_of``."""
        single_row_df = self[ANALYSIS_DATE.name].sparkSession.range(1, numPartitions=1)
        analysis_date_df = single_row_df.select(
            timestamp_lit(as_of).alias("analysis_formation")
        )
        return self.replace(**{ANALYSIS_DATE.name: analysis_date_df})

    @cached_property
    def analysis_time(self) -> datetime | None:
        """The as-of timestamp: the latest analysis date, or ``None`` if there is none."""
        if self._dated_like is not None:
            return self._dated_like.analysis_time
        latest = (
            self[ANALYSIS_DATE.name]
            .orderBy(F.desc_nulls_last("analysis_formation"))
            .head()
        )
        return latest.analysis_formation if latest else None

    def register(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in TABLES:
            self[name].createOrReplaceTempView(name)
