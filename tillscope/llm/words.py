"""Vectorized 64-bit hashing of words and word n-grams in a batch of texts, for use on executors."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
# Above this code point, Unicode has only tags, variation selectors and private-use characters.
MAX_MAPPED_CODE_POINT = 0x33FFF
# The odd multiplier of the Karp-Rabin polynomial.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def to_code_points(
    texts: Sequence[str], terminator: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat code point array, with ``terminator`` after each text, and the text offsets."""
    encoded = terminator.join([*texts, ""]).encode("utf-32-le")
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(encoded, np.uint32), offsets


def build_character_table(convert: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table of ``convert`` per character. Index it with ``take(mode="clip")``."""
    return np.array(
        [convert(chr(code)) for code in range(MAX_MAPPED_CODE_POINT + 1)], np.uint32
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers in place, with the SplitMix64 constants."""
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_segments(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash consecutive segments of ``codes`` with the given lengths. Segments must be non-empty."""
    starts = np.cumsum(lengths) - lengths
    packed = np.arange(1, len(codes) + 1) - np.repeat(starts, lengths)
    packed <<= 21
    packed |= codes
    return mix_bits(np.add.reduceat(mix_bits(packed.view(np.uint64)), starts))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` values."""
    count = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:count].copy()
    for step in range(1, width):
        window_hashes *= HASH_BASE
        window_hashes += hashes[step : step + count]
    return window_hashes


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, viewing uint64 as int64 because Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


class Words(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, codes: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        """Tokenize and hash ``codes``, treating each true run in ``word_mask`` as a word."""
        starts, ends = find_runs(word_mask)
        return cls(
            hash_segments(codes[word_mask], ends - starts),
            np.searchsorted(starts, offsets),
        )

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and starting word indices of n-grams that cross no text boundary."""
        window_hashes = rolling_hashes(self.hashes, width)
        text_end = np.repeat(self.offsets[1:], np.diff(self.offsets))[
            : len(window_hashes)
        ]
        starts = np.flatnonzero(np.arange(len(window_hashes)) + width <= text_end)
        return window_hashes[starts], starts
