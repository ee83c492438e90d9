"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "size",
    "count",
    "key",
    "tokens",
    "line_no",
    "line_nos",
    "score",
    "label",
    "shard",
    "a.b",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus with IDs starting at 0 and extra columns that test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def random_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random synthetic words."""
    digits_to_letters = str.maketrans("0123456789", "bdfhkmpvwz")
    return [
        f"u{rng.randrange(vocab_size)}e".translate(digits_to_letters)
        for _ in range(count)
    ]


def apply_random_edits(
    rng: Random, words: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_removed] = random_words(
            rng, num_added, vocab_size
        )
    return words


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def has_python_stage(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
