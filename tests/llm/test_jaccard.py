"""Test the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SCHEMA,
    make_corpus,
    apply_random_edits,
    reference_components,
    random_words,
)
from tillscope.llm import jaccard, shingles
from tillscope.llm.jaccard import SimilarityConfig


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def families(seed: int) -> list[str | None]:
    """Generate texts above and below the threshold, edit chains, shared passages and edge cases."""
    rng = Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É b",
        "é b",
        "a b c d",
        "a b\x0bc\rd",
        "a\xa0b c d",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "x " * 3000, "x " * 7]
    passage = random_words(rng, 30)
    for length in (9, 12, 40, 70, 70, 120):
        base = chain = random_words(rng, length)
        for _ in range(25):
            chain = apply_random_edits(rng, chain, 1)
            variant = apply_random_edits(rng, base, rng.randrange(4))
            texts += [" ".join(words) for words in (variant, chain)]
    texts += [
        " ".join(passage + random_words(rng, rng.randrange(12))) for _ in range(40)
    ]
    long_doc = random_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:50_000]),
        " ".join(long_doc[:30_000]),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("boundary", [None, 0, 40])
def test_clusters_match_brute_force_on_both_sides_of_size_boundary(spark, boundary):
    texts = families(seed=boundary or 0)
    sets = [shingle_set(text, 5) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        reference_components(len(sets), brute_force_similar_pairs(sets, 75)),
    )
    clusters_df = jaccard.near_duplicate_classes(
        make_corpus(spark, texts), boundary=boundary
    )
    assert sorted(map(tuple, clusters_df.collect())) == list(expected)


def test_finds_all_similar_pairs_among_distinct_sets_of_frequent_words(spark):
    rng = Random(3)
    texts = [" ".join(random_words(rng, rng.randrange(1, 22), 24)) for _ in range(400)]
    sets = [shingle_set(text, 1) for text in texts]
    config = SimilarityConfig(width=1, percent=70)
    edges = brute_force_similar_pairs(sets, 70)
    pairs_df, members_df = jaccard.similar_pairs(
        make_corpus(spark, texts), config, boundary=4
    )
    representatives = {row.doc_id: row.leader for row in members_df.collect()}
    assert representatives == {
        doc_id: sets.index(word_set) for doc_id, word_set in enumerate(sets)
    }
    assert sorted(map(tuple, pairs_df.collect())) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in edges
        if representatives[i] == i and representatives[j] == j
    ]
    clusters_df = jaccard.near_duplicate_classes(
        make_corpus(spark, texts), config, boundary=4
    )
    assert [
        row.component_id for row in sorted(clusters_df.collect())
    ] == reference_components(400, edges)


def test_large_cluster_and_shared_passage_generate_few_candidates(spark):
    rng = Random(0)
    original = random_words(rng, 150)
    passage = random_words(rng, 84)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(2000)]
    passage_docs = [passage + random_words(rng, 20, 10**9) for _ in range(2000)]
    original_verify = jaccard._verified
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    with patch.object(jaccard, "_verified", count_and_verify):
        clusters_df = jaccard.near_duplicate_classes(
            make_corpus(spark, map(" ".join, near_duplicates + passage_docs))
        )
    assert [row.component_id for row in sorted(clusters_df.collect())] == [0] * 2000 + [
        *range(2000, 4000)
    ]
    assert sum(candidate_counts) < 20_000


def test_size_boundary_is_chosen_by_cost(spark):
    rng = Random(0)
    unrelated = [(sorted(rng.sample(range(300), 6)),) for _ in range(3000)]
    near_duplicates = [(list(range(1000, 1012)),)] * 200
    signatures_df = spark.createDataFrame(
        unrelated + near_duplicates, "signature array<long>"
    )
    assert jaccard.choose_boundary(signatures_df) == 6


def test_shared_passage_does_not_skew_buckets():
    batch = shingles._pack_shingles(
        5, 16, pa.array(range(8000)), ["the same five words here"] * 8000
    )
    assert (
        max(len(packed) for packed in batch["shingles"].to_pylist())
        < 8 * 8000 / 16 * 1.3
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = make_corpus(spark, ["a b c d e f", "A b c d e f", None, None, "other"])
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3, 4]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(-4, "a b"), (-4, "a b"), (2, "a b"), (None, "a b")], SCHEMA
    )
    actual = sorted(map(tuple, jaccard.near_duplicate_classes(docs).collect()), key=str)
    assert actual == [(-4, 1, -4), (-4, 1, -4), (2, 1, -4), (None, 1, None)]
    assert jaccard.near_duplicate_classes(docs.limit(0)).isEmpty()
