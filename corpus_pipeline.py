"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import bpe, decontamination, jaccard, lines, toxicity
from tillscope.llm.corpus import read_table
from tillscope.llm.queries import TOKENIZER_FILE, learned_lexicon
from tillscope.plans.lineage import ScratchTables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from ``labels``. Empty texts are kept."""
    return toxicity.drop_toxic(docs, learned_lexicon(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents emptied as a result, and update ``n_chars``."""
    deduped_df = lines.drop_duplicate_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster, and all documents with no words."""
    return jaccard.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``decoded`` and ``n_tokens`` per document (no tokens if no text)."""
    encoded_df = bpe.encode(
        docs, bpe.Vocabulary.from_file(TOKENIZER_FILE), decoded=True
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in filter_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
