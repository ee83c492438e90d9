"""Test speculative byte-pair encoding against the tokenizers library."""

import os
from functools import cache
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_corpus
from tillscope.llm import bpe, queries
from tillscope.llm.corpus import read_table
from tillscope.llm.merges import BpeMerges

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's 12:30, WE'LL go\x1c\x85\xa0on!!!",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é ﬁ 😀 中文 \x00",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 1001 + " " + "!" * 333,
    "".join(Random(0).choices("etaoinsh", k=50_000)),
]


@cache
def loaded(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = Path(os.environ[bpe.FOLDER_VARIABLE], name)
    return bpe.Vocabulary.from_file(name), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    vocabulary, reference = loaded(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(texts)
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_texts_match_reference(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)


def test_fast_path_characters_match_reference():
    fast_path_chars = [
        c for c in map(chr, range(0x2100)) if not bpe.MAY_NEED_NORMALIZATION.search(c)
    ]
    assert_matches_reference_tokenizer(
        TOKENIZER_FILES[0], [f"A{c}b {c}{c}1 '{c}." for c in fast_path_chars]
    )


@settings(deadline=None)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(st.text() | st.text("ab' 1é"), max_size=4),
)
def test_arbitrary_texts_match_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("seed", range(20))
def test_flags_exactly_the_incorrect_speculations_for_random_merges(seed):
    rng, pairs = Random(seed), []
    while len(pairs) < 25:
        pair = tuple(rng.choices(range(min(2 + len(pairs), 9)), k=2))
        pairs += [] if pair in pairs else [pair]
    merges = BpeMerges(27, [(*pair, 2 + rank) for rank, pair in enumerate(pairs)])
    words = [rng.choices([0, 1], k=rng.randrange(1, 14)) for _ in range(300)]
    tokens, offsets = merges.speculate(
        np.concatenate(words), np.cumsum([0, *map(len, words)])
    )
    candidates = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    mismatches = [
        i for i, word in enumerate(words) if candidates[i] != merges.merge(word)
    ]
    assert merges.failing(tokens, offsets).tolist() == mismatches


def test_decode_skips_null_and_unknown_ids():
    vocabulary, _ = loaded(TOKENIZER_FILES[0])
    ids = pa.array([None, [0, None, -1, 10**7, 1]], pa.list_(pa.int64()))
    assert vocabulary.decode(ids).to_pylist() == ["", '! "']


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary, _ = loaded(TOKENIZER_FILES[1])
    docs = make_corpus(spark, [*EDGE_CASE_TEXTS, None])
    decoded_df = bpe.decode(bpe.encode(docs.union(docs), vocabulary), vocabulary)
    assert sorted(map(tuple, decoded_df.collect())) == sorted(
        [*enumerate([*EDGE_CASE_TEXTS, ""])] * 2
    )
    assert bpe.encode(docs.limit(0), vocabulary).isEmpty()


def test_sample_corpus_digests_match_reference(spark, small):
    _, reference = loaded(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text, *_ in read_table(spark, small, "documents").collect():
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(map(tuple, queries.token_digests(spark, small).collect())) == sorted(
        expected
    )
