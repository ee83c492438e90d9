"""Greedy string tiling of a pattern against a text, using running Karp-Rabin matching.

A tile is a run of tokens common to both sequences that overlaps no other tile in either. Longer
tiles are matched first and may appear in any order, so reordered passages are still detected
(Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993).
"""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from tillscope.llm.words import HASH_BASE

_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _HashedSequence:
    """Token hashes with a mask of tiled tokens and prefix sums for constant-time window hashing."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._powers = np.cumprod(np.full(len(tokens), HASH_BASE))
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), _BASE_INVERSE)), out=self._sums[1:]
        )

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of windows with no marked tokens."""
        marked_counts = np.cumsum(np.append(0, self.marked))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        ends = starts + length
        return starts, (self._sums[ends] - self._sums[starts]) * self._powers[ends - 1]


def _longest_match(
    pattern: _HashedSequence, text: _HashedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest hash match between unmarked windows, up to ``max_length``.

    Return its length, or ``min_length - 1`` if there is no match.
    """
    best_length = min_length - 1
    while best_length < max_length:
        length = (best_length + max_length + 1) // 2
        if np.isin(pattern.free_windows(length)[1], text.free_windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
    return best_length


def _mark_tiles(
    pattern: _HashedSequence, text: _HashedSequence, length: int
) -> list[Tile]:
    starts, hashes = pattern.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    in_pattern = np.isin(text_hashes, hashes)
    starts_by_hash = defaultdict(deque)
    for start, key in zip(
        text_starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        starts_by_hash[key].append(start)

    tiles = []
    for start, key in zip(starts.tolist(), hashes.tolist()):
        span = slice(start, start + length)
        while starts_by_hash[key] and not pattern.marked[span].any():
            text_span = slice(
                text_start := starts_by_hash[key].popleft(), text_start + length
            )
            if (
                not text.marked[text_span].any()
                and (pattern.tokens[span] == text.tokens[text_span]).all()
            ):
                pattern.marked[span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens.

    Ties are broken by earliest position in the pattern, then in the text.
    """
    sequences = _HashedSequence(pattern.view(np.uint64)), _HashedSequence(
        text.view(np.uint64)
    )
    tiles = []
    max_length = min(len(pattern), len(text))
    while (length := _longest_match(*sequences, min_length, max_length)) >= min_length:
        tiles += _mark_tiles(*sequences, length)
        max_length = min(length - 1, np.count_nonzero(~sequences[0].marked))
    return tiles
