"""Read corpus tables and apply per-document decisions to them."""

import gc
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.joins import broadcast_if_small
from tillscope.session import configure

BLOCK_CHARACTERS = 1 << 17
# Spark's default Arrow batches of text would use hundreds of megabytes off-heap, for no benefit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table stored at ``<directory>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{directory}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking the lowest hashes of ``key``.

    Prefilter on the hash, or every partition would send ``max_rows`` rows to a single task.
    """
    scaled_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash * df.count() <= 1.2 * max_rows + 100)
        .orderBy(scaled_hash)
        .limit(max_rows)
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise retain it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    process_block: Callable[[pa.Array, list[str]], pa.RecordBatch],
    schema: str,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Apply ``process_block`` to the ids and full texts of each block of documents.

    A block is flushed once it reaches ``block_characters``, so task memory depends only on the
    longest text. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for batch in batches:
            texts, char_count = [], 0
            for end, raw_text in enumerate(batch["text"], 1):
                texts.append(raw_text.as_py().decode(errors="replace"))
                char_count += len(texts[-1]) + 1
                if char_count >= block_characters or end == batch.num_rows:
                    yield process_block(batch["doc_id"][end - len(texts) : end], texts)
                    texts, char_count = [], 0

    return (
        select_texts(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(process_partition, schema)
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, values_per_row: Column | None = None
) -> tuple[DataFrame, str]:
    """Left-join a materialized table of ``doc_id`` and one value column to the corpus.

    Return the joined DataFrame and the unique name of the value column. The texts are shuffled only
    if the table, sized at ``values_per_row`` numbers per row, is too large to broadcast.
    """
    join_key, value_column = (
        f"{prefix}_{uuid4().hex}" for prefix in ("key", "decision")
    )
    lookup = broadcast_if_small(decisions, values_per_row).toDF(join_key, value_column)
    return (
        docs.join(lookup, F.col("doc_id") == F.col(join_key), "left").drop(join_key),
        value_column,
    )


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the documents listed in the materialized ``rejected`` table, keeping all columns."""
    join_key = f"key_{uuid4().hex}"
    rejected_ids = broadcast_if_small(rejected.select(F.col("doc_id").alias(join_key)))
    return docs.join(rejected_ids, F.col("doc_id") == F.col(join_key), "left_anti")
