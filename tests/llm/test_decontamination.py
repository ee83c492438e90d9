"""Test greedy string tiling against a naive reference, and benchmark contamination detection."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    SCHEMA,
    make_corpus,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tillscope.llm import decontamination
from tillscope.llm.decontamination import ContaminationRule, benchmark_matches
from tillscope.llm.tiling import greedy_tiles

ITEM_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = (0, 0, min_length - 1)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while (
                    i + length < len(pattern)
                    and pattern[i + length : i + length + 1]
                    == text[j + length : j + length + 1]
                ):
                    length += 1
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_length:
            return tiles
        pattern[i : i + length], text[j : j + length] = ["<"] * length, [">"] * length
        tiles.append(longest_match)


tokens = st.lists(st.integers(1, 3), max_size=30)


@given(tokens, tokens, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == reference_greedy_tiling(pattern, text, min_length)


def test_benchmark_matches_equal_brute_force_with_shared_template(spark):
    rng = Random(0)
    template = random_words(rng, 6)
    items = [template + random_words(rng, rng.randrange(3, 25)) for _ in range(12)]
    texts = [
        random_words(rng, rng.randrange(9))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
        + rng.choice([[], template])
        for _ in range(60)
    ]
    tilings = [
        (doc_id, item_id, sorted(reference_greedy_tiling(item, text, 3)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        row
        for row in tilings
        if 2 * sum(tile[2] for tile in row[2]) >= len(items[row[1]])
    ]
    benchmark = spark.createDataFrame(enumerate(map(" ".join, items)), ITEM_SCHEMA)
    matches_df = benchmark_matches(
        make_corpus(spark, map(" ".join, texts)), benchmark, ContaminationRule(3, 50, 0)
    )
    assert sorted(map(tuple, matches_df.drop("coverage").collect())) == expected != []


@pytest.fixture(scope="module")
def planted(spark):
    rng = Random(1)
    item = random_words(rng, 30)
    filler = random_words(rng, 150_000)
    chinese = "这是一个用来测试的问题它没有空格"
    reordered = item[20:] + filler[:50] + item[10:20] + filler[50:90] + item[:10]
    texts = [
        " ".join(filler + item),
        "!! ".join(reordered).upper(),
        f"前言{chinese}结尾",
        " ".join(item[:5] + filler[:40] + item[-5:]),
        " ".join(filler[:40] + item[:9]),
        " ".join(reversed(item)),
        None,
        "",
        "too short",
    ]
    rows = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (3, chinese),
        (4, None),
        (5, "too short"),
    ]
    return make_corpus(spark, texts), with_conflicting_columns(
        spark.createDataFrame(rows, ITEM_SCHEMA)
    )


def test_report_flags_full_reordered_and_partial_matches_but_not_clean_texts(planted):
    report = sorted(decontamination.contamination_report(*planted).collect())
    assert [row.item_ids for row in report] == [[7], [7], [3], [7], [], [], [], [], []]
    assert [row.coverage for row in report] == [1, 1, 1, 1 / 3, 0, 0, 0, 0, 0]
    assert [row.contaminated for row in report] == [True] * 4 + [False] * 5


def test_keeps_clean_documents_and_preserves_columns(planted):
    clean_df = decontamination.decontaminate(*planted)
    assert clean_df.columns == planted[0].columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 6, 7, 8]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")], SCHEMA
    )
    benchmark = spark.createDataFrame([(5, "a b c d e")] * 2, ITEM_SCHEMA)
    assert [row[:3] for row in benchmark_matches(docs, benchmark).collect()] == [
        (1, 5, 1.0)
    ]
    assert benchmark_matches(docs.limit(0), benchmark).isEmpty()
    assert benchmark_matches(docs, benchmark.limit(0)).isEmpty()
