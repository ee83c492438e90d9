"""Ingest text files into the inbox, the staging table for validation, upserts and streams."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillscope.functions.times import TimeLike, timestamp_lit
from tillscope.model import INBOX, get_table
from tillscope.plans.lineage import materialize
from tillscope.plans.ranking import with_positions
from tillscope.sources import files
from tillscope.sources.dataset import parquet_path, read_inbox
from tillscope.sources.delimited import LINE_FEED, natural_sort_key


def _last_ids(spark: SparkSession, folder: str) -> tuple[int, int]:
    if not files.find(spark, folder, f"{INBOX.name}.parquet"):
        return 0, 0
    max_line_id, max_file_id = (
        read_inbox(spark, folder).agg(F.max("line_id"), F.max("file_id")).head()
    )
    return max_line_id or 0, max_file_id or 0


def get_import_name(spark: SparkSession, folder: str) -> str:
    """Return an import name based on the inbox's highest line ID, used to detect restarts."""
    return f"through_line{_last_ids(spark, folder)[0]}"


def ingest_files(
    spark: SparkSession,
    folder: str,
    table: str,
    path: str,
    separator: str,
    received_at: TimeLike,
    line_end: str = LINE_FEED,
) -> None:
    """Append the raw lines of the text files at ``path`` to the inbox in ``folder``.

    Files are numbered by name and lines by their position in the file, both continuing from the
    inbox's highest IDs. A file that is received twice is treated as a resend.
    """
    table_name = get_table(table).name
    max_line_id, max_file_id = _last_ids(spark, folder)

    # Large files are read in blocks; within a block, the generated IDs preserve line order.
    raw_lines = materialize(
        spark.read.text(path, lineSep=line_end).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("raw_line"),
        )
    )
    file_sort_key = natural_sort_key(F.col("file")).alias("name")
    numbered_files = with_positions(
        raw_lines.select("file").distinct(), "file", file=file_sort_key
    )
    numbered_lines = with_positions(
        raw_lines, "place", line=F.struct(file_sort_key, "file", "block")
    )
    numbered_lines.join(materialize(numbered_files), "file").select(
        (max_line_id + F.col("line_position")).alias("line_id"),
        (max_file_id + F.col("file_position")).alias("file_id"),
        F.lit(table_name).alias("table_name"),
        F.lit(separator).alias("field_separator"),
        timestamp_lit(received_at).alias("received_at"),
        "raw_line",
    ).write.mode("append").parquet(parquet_path(folder, INBOX))
