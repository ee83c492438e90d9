"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    licenses,
    lines,
    pii,
    sharding,
    toxicity,
)
from tillscope.llm.corpus import read_table, select_texts
from tillscope.llm.lexicon import Lexicon
from tillscope.llm.pii_patterns import PATTERNS

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, either intact or reordered."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def learned_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels")
    return toxicity.learn_lexicon(
        docs, labels.filter(~toxicity.held_out(F.col("doc_id")))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from lexicon training."""
    docs = _read_documents(spark, data_dir)
    return toxicity.toxicity_scores(
        docs, learned_lexicon(spark, docs, data_dir)
    ).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "matches",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 Jaccard threshold."""
    return jaccard.near_duplicate_classes(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that differ from an earlier line by at most two words."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("before")
    )
    removed = F.zeroifnull(F.col("before") - F.length("text")).cast("long")
    return lines.drop_duplicate_lines(docs).select(
        "doc_id", "text", removed.alias("removed_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families named in each document's notices."""
    docs = _read_documents(spark, data_dir)
    return licenses.scan_licenses(docs, licenses.train(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(TOKENIZER_FILE)
    return bpe.encode(
        _read_documents(spark, data_dir), vocabulary, decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join("token_ids", " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-based kinds."""
    docs = _read_documents(spark, data_dir)
    model = pii.train_default_model(docs)

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(docs, model).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        _sha256(format_spans(list(PATTERNS))).alias("base_sha256"),
        format_spans([*PATTERNS, *model.kinds]).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard after adding one more.

    ``law`` is always ``key``: assignment depends only on the document ID and the shard count.
    Sizes include a one-byte separator.
    """
    text_bytes = F.col("text").cast("binary")
    records = select_texts(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(records, NUM_SHARDS).select(
        "record.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("record.doc_id"), NUM_SHARDS + 1).alias(
            "grown_shard"
        ),
    )
