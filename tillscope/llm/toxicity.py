"""Toxicity scoring with a weighted lexicon that can be extended and refitted on labelled documents.

Text is normalized so that leetspeak ("1d10t") and homoglyphs match the plain word. One Aho-Corasick
pass finds all terms outside exception phrases, and the score is derived from their weight per word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm import lexicon as lexicons
from tillscope.llm.corpus import bounded_sample, map_texts, select_texts, drop_rejected
from tillscope.llm.folding import fold, folding_table
from tillscope.llm.lexicon import (
    ENGLISH_LEXICON,
    PRIOR_WORDS,
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
)
from tillscope.plans.lineage import materialize, staged

THRESHOLD = 0.5
STEM_LENGTHS = range(4, 10)
# Thresholds for a new term: occurrences in toxic texts, and toxic to non-toxic density ratio.
MIN_SUPPORT, MIN_LIFT = 3, 5
PENALTY = 0.5


def held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 20% holdout split, which is never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _normalize_batch(
    table: np.ndarray, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids, "text": fold(table, texts)})


def _compute_densities(
    matcher: LexiconMatcher, labels: pa.Array, folded: list[str]
) -> pa.RecordBatch:
    counts = [matcher.counts(text) for text in folded]
    lengths = map(lexicons.padded_length, folded)
    densities = [
        [n / length for n in matches.values()]
        for matches, length in zip(counts, lengths)
    ]
    terms = pa.array(map(list, counts), pa.list_(pa.int32()))
    densities = pa.array(densities, pa.list_(pa.float32()))
    return pa.record_batch({"toxic": labels, "terms": terms, "densities": densities})


def _score(
    table: np.ndarray, matcher: LexiconMatcher, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    folded = fold(table, texts)
    counts = [matcher.counts(text) for text in folded]
    weight = np.array(
        [sum(matcher.weights[term] * n for term, n in c.items()) for c in counts]
    )
    score = lexicons.density_to_score(
        weight / list(map(lexicons.padded_length, folded))
    )
    return pa.record_batch(
        {"doc_id": ids, "score": score, "matches": [c.total() for c in counts]}
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the labelled documents and return distinct (label, normalized text) rows."""
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean").cast("long")).alias("toxic"))
    )
    sample = bounded_sample(doc_labels, "doc_id", max_rows)
    labelled = select_texts(docs).join(F.broadcast(sample), "doc_id", "left_semi")
    folded = map_texts(
        labelled,
        partial(_normalize_batch, folding_table()),
        "doc_id bigint, text string",
    )
    return folded.join(F.broadcast(sample), "doc_id").select("toxic", "text").distinct()


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the words and stems whose density best separates toxic from non-toxic examples."""
    toxic, word = F.col("toxic"), F.col("word")
    class_counts = dict(examples.groupBy(toxic).count().collect())
    if len(class_counts) < 2:
        return []
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(F.left(word, F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    totals = [F.sum(name).alias(name) for name in ("support", "inside", "outside")]
    smoothing = 0.1 / PRIOR_WORDS
    lift = (
        F.col("inside")
        / class_counts[1]
        / ((F.col("outside") + smoothing) / class_counts[0])
    )
    return (
        examples.select(toxic, F.split(F.trim("text"), " ").alias("words"))
        .withColumn("share", 1 / (F.size("words") + PRIOR_WORDS))
        .select(
            F.explode(F.array_distinct("words")).alias("word"),
            toxic.alias("support"),
            (F.col("share") * toxic).alias("inside"),
            (F.col("share") * (1 - toxic)).alias("outside"),
        )
        .filter((word != "") & ~word.contains("#"))
        .groupBy(word)
        .agg(*totals)
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(*totals)
        .filter((F.col("support") >= MIN_SUPPORT) & (lift >= MIN_LIFT))
        .orderBy(F.desc(F.col("inside") * F.log(lift)), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_pylist()
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_LEXICON,
    max_rows: int = 30_000,
    max_terms: int = 4_000,
) -> Lexicon:
    """Extend ``seed`` and refit its weights on ``labels`` (``doc_id``, ``toxic``), in any language.

    At most ``max_rows`` labelled documents are sampled by id hash, and at most ``max_terms`` new
    terms are evaluated; term statistics are collected to the driver, never the texts. Null labels
    are ignored, and conflicting labels resolve to toxic. Without labels, the result is ``seed``.
    """
    with staged(_sample_examples(docs, labels, max_rows)) as examples:
        candidates = dict(seed.weights)
        candidates |= {
            term: 0.0
            for term in _select_candidate_terms(examples, max_terms)
            if term not in candidates
        }
        matcher = LexiconMatcher(Lexicon(candidates, seed.exceptions), folding_table())
        compute_densities = partial(_compute_densities, matcher)
        schema = "toxic bigint, terms array<int>, densities array<float>"
        # Pass the label through map_texts in the doc_id column.
        features = map_texts(
            examples.toDF("doc_id", "text"), compute_densities, schema
        ).toArrow()
    weights = lexicons.fit_weights(
        pc.list_parent_indices(features["terms"]).to_numpy(),
        pc.list_flatten(features["terms"]).to_numpy(),
        pc.list_flatten(features["densities"]).to_numpy(),
        features["toxic"].to_numpy(),
        matcher.weights,
        PENALTY,
    )
    term_weights = zip(candidates, weights.round(3).tolist())
    return Lexicon(
        {term: weight for term, weight in term_weights if weight}, seed.exceptions
    )


def toxicity_scores(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the number of ``matches`` for each row.

    A text without matches, such as an empty one, scores 0. No shuffle is required.
    """
    score_batch = partial(
        _score, folding_table(), LexiconMatcher(lexicon, folding_table())
    )
    return map_texts(docs, score_batch, "doc_id bigint, score double, matches bigint")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop documents that score ``threshold`` or more, preserving all columns."""
    rejected = toxicity_scores(docs, lexicon).filter(F.col("score") >= threshold)
    return drop_rejected(docs, materialize(rejected.select("doc_id")))
