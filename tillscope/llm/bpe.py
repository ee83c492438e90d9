"""Encode and decode a corpus with a byte-level BPE vocabulary in ``tokenizer.json`` format.

Results match the ``tokenizers`` library without added special tokens, truncation or padding.
Special tokens that appear literally in a text are encoded as such and preserved when decoding.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm.corpus import BLOCK_CHARACTERS, map_texts
from tillscope.llm.merges import BpeMerges
from tillscope.llm.words import to_list_array

FOLDER_VARIABLE = "TOKENIZER_DIR"
WORD_CACHE_SIZE = 250_000
DECODE_BATCH_SIZE = 256
ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"

# Bytes that a byte-level vocabulary maps to their own code point; the rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Normaliser config used by lower-case vocabularies with an end-of-word suffix.
LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
# Pre-tokenisation regex used by those vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Outside Latin, Cyrillic and common punctuation, Unicode versions or casing rules can disagree.
MAY_NEED_NORMALIZATION = re.compile(r"[^\u0000-\u02ff\u0400-\u045f\u2000-\u205f]")


class PreTokenizer:
    """Split text into words for byte-level BPE using a tokenizer's normaliser and pre-tokeniser."""

    def __init__(self, config: dict, char_to_byte: dict[str, int]):
        self._byte_of = char_to_byte
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))
        match config["pre_tokenizer"]:
            case {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                pattern == WORD_PATTERN and config["normalizer"] == LOWERCASE_NORMALIZER
            ):
                self._words = regex.compile(pattern)
            case {"type": "ByteLevel"} | {"pretokenizers": [*_, {"type": "ByteLevel"}]}:
                self._words = None
            case _:
                raise ValueError("only byte-level pre-tokenisers are supported")

    def __call__(self, text: str) -> list[str]:
        """Split text with a single-regex fast path, falling back to the library's pipeline."""
        if self._words and not MAY_NEED_NORMALIZATION.search(text):
            return self._words.findall(normalize("NFC", text).lower())
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            bytes(map(self._byte_of.__getitem__, piece)).decode() for piece, _ in pieces
        ]


class Vocabulary:
    """A tokenizer's lookup tables, which take a few megabytes regardless of corpus size."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"only BPE models without {', '.join(unsupported_options)} are supported"
            )
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError(
                "only added tokens that match the raw text as they are are supported"
            )
        if (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder, or none, is supported")

        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._split = PreTokenizer(config, char_to_byte)
        self._inner = np.array([vocab[char] for char in alphabet])
        self._final = np.array([vocab[char + suffix] for char in alphabet])

        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = BpeMerges(
            max(id_to_token) + 1, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        # Without a decoder, the raw vocabulary tokens are joined with spaces.
        self._joint = b"" if config["decoder"] else b" "
        pieces = [id_to_token.get(token_id) for token_id in range(self.merges.size)]
        self._pieces = pa.array(
            [
                (
                    bytes(map(char_to_byte.get, piece))
                    if config["decoder"] and piece and set(piece) <= char_to_byte.keys()
                    else piece
                )
                for piece in pieces
            ],
            pa.binary(),
        )
        self._known: dict[str | int, bytes] = {}

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load from an absolute path or a file in ``folder`` (default: ``TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get(FOLDER_VARIABLE, ""), name)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def _words(self, text: str) -> list[str | int]:
        """Split text into words, replacing special tokens with their ids."""
        words = []
        for index, segment in enumerate(self._specials.split(text)):
            if segment:
                words += [self._special[segment]] if index % 2 else self._split(segment)
        return words

    def _learn(self, words: list[str]) -> None:
        word_bytes = [word.encode() for word in words]
        offsets = np.cumsum([0, *map(len, word_bytes)])
        data = np.frombuffer(b"".join(word_bytes), np.uint8)
        symbols = self._inner[data]
        symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        for word, tokens in zip(words, self.merges.encode(symbols, offsets)):
            self._known[word] = array("i", tokens).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, using a per-word cache that is reset when full."""
        if not 0 < len(self._known) <= WORD_CACHE_SIZE:
            self._known = {
                token: array("i", [token]).tobytes() for token in self._special.values()
            }
        words_per_text = [self._words(text) for text in texts]
        self._learn(
            list(set(chain.from_iterable(words_per_text)).difference(self._known))
        )
        packed = [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // np.dtype(np.int32).itemsize
        return to_list_array(np.frombuffer(b"".join(packed), np.int32), offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Null lists count as empty; null and unknown ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self.merges.size))
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        raw_offsets = np.append(0, np.cumsum(lengths))
        offsets = raw_offsets - np.searchsorted(
            np.flatnonzero(pieces.is_null()), raw_offsets
        )
        piece_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), pieces.drop_null()
        )
        joined = pc.binary_join(piece_lists, pa.scalar(self._joint)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _encode(
    vocabulary: Vocabulary, decoded: bool, ids: pa.Array, texts: list[str]
) -> pa.RecordBatch:
    batch = pa.record_batch({"doc_id": ids, "token_ids": vocabulary.encode(texts)})
    return (
        batch.append_column("decoded", vocabulary.decode(batch["token_ids"]))
        if decoded
        else batch
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of each row's full text. Null text has no tokens.

    If ``decoded`` is set, add a ``decoded`` column with the round-tripped text. Needs no shuffle.
    """
    schema = f"{ENCODED_SCHEMA}, decoded string" if decoded else ENCODED_SCHEMA
    return map_texts(
        docs, partial(_encode, vocabulary, decoded), schema, 4 * BLOCK_CHARACTERS
    )


def _decode(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DECODE_BATCH_SIZE):
            doc_ids, token_ids = batch.slice(start, DECODE_BATCH_SIZE).columns
            yield pa.record_batch(
                {"doc_id": doc_ids, "text": vocabulary.decode(token_ids)}
            )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``. Skips unknown ids."""
    tokens_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<bigint>")
    )
    return tokens_df.mapInArrow(
        partial(_decode, vocabulary), "doc_id bigint, text string"
    )
