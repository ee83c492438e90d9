"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the correct BPE encoding of its bytes if and only if every adjacent pair is the
correct encoding of its own bytes. A greedy longest match proposes tokens for the whole batch, array
operations validate every adjacent pair, and only words that fail fall back to sequential merging.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd

NO_RANK = np.iinfo(np.int32).max


class BpeMerges:
    """BPE merge table over token ids. Input words are sequences of single-byte token ids."""

    def __init__(self, size: int, merges: Sequence[tuple[int, int, int]]):
        """Build the table from ``merges``: (left, right, result) token ids in rank order."""
        self.size = size
        left, right, self.results = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left * size + right)
        self._parts = np.full((2, size), -1, np.int32)
        self._parts[:, self.results] = left, right
        self._rank = np.full(size, -1, np.int32)
        self._rank[self.results] = ranks = np.arange(len(merges))
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not is_ordered.all() or (self._rank[self.results] != ranks).any():
            raise ValueError(
                "each token must come from one merge, of tokens that were made earlier"
            )

        # Some tokens are unreachable because an earlier merge always crosses their split point.
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        for (first, second, token), is_valid in zip(
            merges, self.compatible(left, right, ranks)
        ):
            if is_valid and first in token_symbols and second in token_symbols:
                token_symbols[token] = token_symbols[first] + token_symbols[second]
        self._edges, self._token_at = _build_trie(token_symbols, size)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below ``rank_limit`` crosses its boundary.

        Merges are undone in reverse order, always splitting the more recently merged token. A pair
        fails if the tokens exposed at the boundary would have merged first.
        """
        is_valid = np.ones(len(left), bool)
        rows = np.arange(len(left))
        while len(rows):
            rank = self._pairs.get_indexer(left * self.size + right)
            crosses = (rank >= 0) & (rank < rank_limit)
            is_valid[rows[crosses]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so the boundary wins ties with the right token.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._parts[1, left], left)
            right = np.where(undo_left, right, self._parts[0, right])
            active = ~crosses & (right >= 0)
            rows = rows[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_valid

    def speculate(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the tokens and each word's token offsets.

        The longest token is found at all positions at once. Each word's token chain is then traced
        by pointer doubling, so the number of steps is logarithmic in the word length.
        """
        positions = np.arange(len(symbols))
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest = symbols.copy()
        next_start = np.append(positions + 1, len(symbols))
        starts = positions
        pos = positions
        nodes = np.zeros(len(symbols), np.int64)
        while len(starts):
            nodes = self._edges.get_indexer(nodes * self.size + symbols[pos]) + 1
            pos = pos + 1
            tokens = self._token_at[nodes]
            is_token = tokens >= 0
            longest[starts[is_token]], next_start[starts[is_token]] = (
                tokens[is_token],
                pos[is_token],
            )
            active = (nodes > 0) & (pos < word_end[starts])
            starts = starts[active]
            pos = pos[active]
            nodes = nodes[active]

        is_boundary = np.zeros(len(next_start), bool)
        is_boundary[offsets] = True
        while not is_boundary[reached := next_start[is_boundary]].all():
            is_boundary[reached] = True
            next_start = next_start[next_start]
        starts = np.flatnonzero(is_boundary[:-1])
        return longest[starts], np.searchsorted(starts, offsets)

    def failing(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words with an adjacent token pair that BPE would not produce."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_valid = self.compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), NO_RANK)
        )
        return np.unique(word_ids[pairs[~is_valid]])

    @cached_property
    def _steps(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs.tolist(), enumerate(self.results.tolist())))

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply exact BPE to one word, merging lowest rank first and breaking ties left to right."""
        get_merge = self._steps.get
        size = self.size
        end = len(symbols)
        tokens = list(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [
            (rule, pos, first, second)
            for pos, (first, second) in enumerate(pairwise(tokens))
            if (rule := get_merge(first * size + second))
        ]
        heapify(heap)
        while heap:
            (_, token), pos, first, second = heappop(heap)
            if tokens[pos] != first or tokens[next_pos[pos]] != second:
                continue
            tokens[pos], tokens[next_pos[pos]] = token, -1
            left = prev_pos[pos]
            right = next_pos[next_pos[pos]]
            next_pos[pos], prev_pos[right] = right, pos
            if left >= 0 and (rule := get_merge(tokens[left] * size + token)):
                heappush(heap, (rule, left, tokens[left], token))
            if right < end and (rule := get_merge(token * size + tokens[right])):
                heappush(heap, (rule, pos, token, tokens[right]))
        return [token for token in tokens if token >= 0]

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Encode a batch of words, where word ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""
        tokens, token_offsets = self.speculate(symbols, offsets)
        proposed = tokens.tolist()
        encoded = [
            proposed[start:end] for start, end in pairwise(token_offsets.tolist())
        ]
        for word_id in self.failing(tokens, token_offsets).tolist():
            encoded[word_id] = self.merge(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
        return encoded


def _build_trie(
    token_symbols: Mapping[int, tuple[int, ...]], size: int
) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges (``node * size + symbol``) and node tokens. Edge ``i`` enters node ``i + 1``."""
    children, terminal_nodes = {}, []
    for symbols in token_symbols.values():
        node = 0
        for symbol in symbols:
            node = children.setdefault(node * size + symbol, len(children) + 1)
        terminal_nodes.append(node)
    node_tokens = np.full(len(children) + 1, -1, np.int32)
    node_tokens[terminal_nodes] = list(token_symbols)
    return pd.Index(list(children)), node_tokens
