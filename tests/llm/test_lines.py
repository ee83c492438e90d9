"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

from random import Random

import pytest

from tests.llm.corpora import (
    SCHEMA,
    make_corpus,
    apply_random_edits,
    random_words,
    has_python_stage,
)
from tests.shuffles import NO_AUTOMATIC_BROADCASTS, shuffle_sizes
from tillscope.llm.lines import (
    CHARACTERS,
    PRECOMPUTED_LENGTHS,
    EditThreshold,
    drop_duplicate_lines,
)


def within_edit_distance(left: list[str], right: list[str], max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left) + len(right) <= max_edits
    steps = [(1, 0), (0, 1), (1, 1)] if max_edits else []
    return any(
        within_edit_distance(left[a:], right[b:], max_edits - 1) for a, b in steps
    )


def reference_line_dedup(
    texts: list[str | None], threshold: EditThreshold
) -> list[str | None]:
    seen, cleaned = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = (
                list(line.rstrip()) if threshold.unit == CHARACTERS else line.split()
            )
            is_duplicate = any(
                within_edit_distance(
                    tokens,
                    other,
                    threshold.edits
                    * (min(len(tokens), len(other)) >= threshold.min_length),
                )
                for other in seen
            )
            retained_lines += [] if tokens and is_duplicate else [line]
            seen.append(tokens)
        cleaned.append(None if text is None else "\n".join(retained_lines))
    return cleaned


def run_line_dedup(docs, *args, **kwargs) -> list[str | None]:
    return [
        row.text
        for row in drop_duplicate_lines(docs, *args, **kwargs).sort("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "bound",
    [
        EditThreshold(),
        EditThreshold(edits=1, min_length=8),
        EditThreshold(edits=3, min_length=6),
        EditThreshold(2, CHARACTERS, 20),
        EditThreshold(edits=0),
    ],
)
def test_result_equals_brute_force(spark, bound):
    rng = Random(1)
    # Use a tiny vocabulary so that runs of repeated words and chance matches are common.
    bases = [random_words(rng, rng.randrange(5, 13), 4) for _ in range(25)]

    def make_line() -> str:
        words = apply_random_edits(rng, rng.choice(bases), rng.randrange(5), 4)
        return rng.choice([" "] * 8 + ["  ", "\t"]).join(words) + rng.choice(
            ["", "", "\r"]
        )

    texts = [
        "\n".join(rng.choice([make_line()] * 9 + [" "]) for _ in range(4))
        for _ in range(80)
    ]
    texts += [None, "", "\n\n", "naïve 😀 line\n\nnaïve 😀 line\n"]
    expected = reference_line_dedup(texts, bound)
    assert run_line_dedup(make_corpus(spark, texts), bound) == expected != texts


def test_default_threshold_allows_two_edits_for_six_or_more_words(spark):
    rng = Random(2)
    bases = [
        random_words(rng, length) for length in [*range(5, 20), *range(30, 36), 66] * 8
    ]
    texts = [" ".join(base) for base in bases]
    for base in bases:
        pos = rng.choice([0, len(base) // 2, len(base) - 2])
        contiguous = [base[:pos] + base[pos + 2 :], base[: pos + 2] + base[pos:]]
        scattered = [apply_random_edits(rng, base, edits) for edits in (2, 2, 3)]
        texts.append(" ".join(rng.choice(contiguous + scattered)))
    texts += ["a b c d e f", "a b x d e f", "y b c d e z", "a b c d e"]
    expected = reference_line_dedup(texts, EditThreshold(edits=2, min_length=6))
    assert expected[-4:] == ["a b c d e f", "", "", "a b c d e"]
    assert run_line_dedup(make_corpus(spark, texts)) == expected


def test_keeps_only_first_of_many_lines_sharing_a_variant(spark):
    texts = [
        f"This page was made for visitor {number} of the day\nown {number}"
        for number in range(3000)
    ]
    assert run_line_dedup(make_corpus(spark, texts)) == [
        texts[0],
        *(f"own {n}" for n in range(1, 3000)),
    ]


def test_very_long_lines_and_texts(spark):
    words = random_words(Random(0), 100_000)
    multiline_text = "\n".join(map(str, range(30_000)))
    texts = [
        " ".join(words),
        " ".join(words[:-5] + words[-4:]),
        "x " * 50_000,
        "x " * 50_001,
    ]
    docs = make_corpus(spark, [*texts, f"{multiline_text}\n{multiline_text}"])
    assert run_line_dedup(docs) == [texts[0], "", texts[2], "", multiline_text]


def test_optionally_drops_emptied_documents_and_preserves_other_columns(spark):
    docs = make_corpus(spark, ["a\nb", "b\n\na", "", None, "a\nc"])
    deduplicated = drop_duplicate_lines(docs, keep_emptied=False)
    assert deduplicated.columns == docs.columns and not has_python_stage(deduplicated)
    assert sorted(row[:3] for row in deduplicated.collect()) == [
        (0, "a\nb", "size"),
        (2, "", "size"),
        (3, None, "size"),
        (4, "c", "size"),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a"), (2, "a"), (2, "a")], SCHEMA
    )
    assert run_line_dedup(docs) == ["a", "a", "a", "", ""]
    assert run_line_dedup(docs.limit(0)) == []


def test_lines_match_across_precomputed_length_boundary(spark):
    words = random_words(Random(3), PRECOMPUTED_LENGTHS + 1)
    texts = [" ".join(words), " ".join(words[1:-1]), " ".join(words[4:-1])]
    assert run_line_dedup(make_corpus(spark, texts)) == [texts[0], "", texts[2]]


def test_non_branching_prefixes_and_suffixes_are_shuffled_once(spark, settings):
    settings(NO_AUTOMATIC_BROADCASTS)
    rng = Random(4)
    bases = [random_words(rng, 40) for _ in range(200)]
    lines = bases + [[*base[:20], "changed", *base[21:]] for base in bases]
    docs = make_corpus(spark, [" ".join(line) for line in lines])
    num_contexts = 2 * 40 * len(lines)
    sizes = shuffle_sizes(lambda: drop_duplicate_lines(docs))
    assert sum(size >= num_contexts / 2 for size in sizes) == 1


def test_partially_overlapping_lines_avoid_per_word_shuffle(spark, settings):
    settings(NO_AUTOMATIC_BROADCASTS)
    rng = Random(5)
    bases = [random_words(rng, 60) for _ in range(200)]
    texts = [
        " ".join(line)
        for line in bases + [base[:30] + random_words(rng, 30) for base in bases]
    ]
    sizes = shuffle_sizes(lambda: drop_duplicate_lines(make_corpus(spark, texts)))
    assert max(sizes) < 10 * len(texts)


@pytest.mark.parametrize("compared", [0, 3])
def test_result_is_independent_of_common_segment_threshold(
    spark, monkeypatch, compared
):
    monkeypatch.setattr("tillscope.llm.lines.COMPARED_LINES", compared)
    rng = Random(6)
    bases = [random_words(rng, rng.randrange(6, 36), 6) for _ in range(40)]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(4), 6)
        for _ in range(200)
    ]
    texts = [
        rng.choice(["", " "]) + " ".join(line) + rng.choice(["", " "]) for line in lines
    ]
    assert (
        run_line_dedup(make_corpus(spark, texts))
        == reference_line_dedup(texts, EditThreshold())
        != texts
    )


def test_near_duplicate_variant_count_is_linear_in_line_length(spark, settings):
    settings(NO_AUTOMATIC_BROADCASTS)
    base = random_words(Random(7), 100)
    texts = [
        " ".join([*base[:pos], f"changed{pos}", *base[pos + 1 :]])
        for pos in range(len(base))
    ]
    sizes = shuffle_sizes(lambda: drop_duplicate_lines(make_corpus(spark, texts)))
    assert max(sizes) < 8 * len(base) * len(texts)


@pytest.mark.parametrize("order", [1, -1])
def test_line_with_most_common_word_at_both_edit_positions_matches_near_duplicate(
    spark, order
):
    rng, pairs, others = Random(8), [], []
    for first, second in [(["x"], ["y"]), (["x"], []), ([], ["y"]), ([], [])]:
        base = random_words(rng, 40)
        pairs += [base, [*base[:5], *first, *base[6:34], *second, *base[35:]]][::order]
        others += [[*base[:20], word, *base[21:]] for word in ("p", "q")]
    texts = [" ".join(line) for line in pairs + others]
    assert [
        text for text in run_line_dedup(make_corpus(spark, texts)) if text
    ] == texts[: len(pairs) : 2]
