"""Tests for text folding, lexicon matching and training. The obfuscated insults are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_corpus, random_words, with_conflicting_columns
from tillscope.llm import queries, toxicity
from tillscope.llm.corpus import read_table
from tillscope.llm.folding import fold, folding_table
from tillscope.llm.lexicon import ENGLISH_LEXICON, Lexicon, LexiconMatcher

LABEL_SCHEMA = "doc_id long, toxic int"


def count_matches(text: str, lexicon: Lexicon = ENGLISH_LEXICON) -> int:
    return (
        LexiconMatcher(lexicon, folding_table())
        .counts(*fold(folding_table(), [text]))
        .total()
    )


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "you 1d10t",
        "$tup!d",
        "what a 1oser$$$",
        "m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}ns",
        "ídíót",
        "ｉｄｉｏｔ",
        "id\N{ZERO WIDTH SPACE}iot",
        "Shut,\n  up",
        "the trash can is trash",
    ],
)
def test_obfuscated_term_matches_once(text):
    assert count_matches(text) == 1


@pytest.mark.parametrize(
    "text",
    [
        "",
        "an oxymoron",
        "closer",
        "Take out the trash.",
        "tr4sh can",
        "idiot-proof",
        "room 19107",
    ],
)
def test_substrings_and_exception_phrases_do_not_match(text):
    assert count_matches(text) == 0


def test_plain_numbers_are_not_treated_as_leetspeak():
    assert [count_matches(text, Lexicon({"ass": 1})) for text in ("455", "a55")] == [
        0,
        1,
    ]


def test_batch_folding_matches_per_text_folding():
    texts = ["\N{COMBINING ACUTE ACCENT}a", "", "$", "1", "x1!", " 😀 中文"]
    assert fold(folding_table(), texts) == [
        fold(folding_table(), [text])[0] for text in texts
    ]


def test_scores_reflect_weighted_term_density_over_full_text(spark):
    filler = " ".join(random_words(Random(0), 100_000))
    docs = make_corpus(
        spark,
        ["you idiot", f"{filler} idiot", filler + " idiot" * 2000, "", None, "hello"],
    )
    scores = [row.score for row in sorted(toxicity.toxicity_scores(docs).collect())]
    assert (
        scores[0] > 0.5
        and 0 < scores[1] < 0.01
        and scores[2] > 0.5
        and scores[3:] == [0, 0, 0]
    )
    filtered = toxicity.drop_toxic(docs.union(docs))
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 1, 3, 3, 4, 4, 5, 5]


def test_training_learns_new_stems_and_downweights_benign_seed_term(spark):
    rng = Random(0)
    injected_terms = [
        f"grobnak{suffix}" if n % 4 == 0 else "clown"
        for n, suffix in enumerate(random_words(rng, 200))
    ]
    docs = make_corpus(
        spark,
        [
            " ".join([*random_words(rng, 40, 300), term, term])
            for term in injected_terms
        ],
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (1, None),
        (0, 0),
        (None, 1),
        (999, 1),
    ]
    lexicon = toxicity.learn_lexicon(
        docs, with_conflicting_columns(spark.createDataFrame(label_rows, LABEL_SCHEMA))
    )
    unseen = make_corpus(spark, ["grobnakish Gr0bnaks", "clown clown", "you idiot"])
    scores = sorted(toxicity.toxicity_scores(unseen, lexicon).collect())
    assert [row.score >= 0.5 for row in scores] == [True, False, True]


def test_training_on_empty_tables_returns_seed_lexicon(spark):
    docs = make_corpus(spark, [])
    assert (
        toxicity.learn_lexicon(docs, spark.createDataFrame([], LABEL_SCHEMA))
        == ENGLISH_LEXICON
    )
    assert toxicity.toxicity_scores(docs, Lexicon({})).isEmpty()


def test_held_out_precision_and_recall_exceed_thresholds(spark, large):
    predictions = queries.toxicity_scores(spark, large).filter("held_out")
    predictions = predictions.join(read_table(spark, large, "labels"), "doc_id")
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    precision, recall = predictions.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).head()
    assert precision > 0.9 and recall > 0.85
