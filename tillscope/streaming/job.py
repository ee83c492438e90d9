"""Shared file source and base class for exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.model import Table
from tillscope.session import configure
from tillscope.sources import files

# Approximate limit on Parquet input per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 << 30


def read_stream(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Stream ``<folder>/<table>.parquet``, a file or a growing folder, with the declared schema.

    ``options`` are passed to Spark's file source. The micro-batch size limit defaults to
    ``MAX_BATCH_BYTES``.
    """
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = f"{files.escape_glob(folder)}/{{{table.name}.parquet}}"
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return (
        configure(spark)
        .readStream.schema(table.schema)
        .options(**options)
        .parquet(pattern)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    On restart, Spark replays the unfinished micro-batch under the same name, and tables that have
    already committed it skip the write. A job with several tables writes each derived table before
    updating its source tables, so a replay sees the same inputs as the first attempt.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply a named micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start processing ``stream`` from the last checkpoint with the given trigger options."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        writer = writer.foreachBatch(
            lambda df, batch_id: self.apply(f"stream{batch_id}", df)
        )
        return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
