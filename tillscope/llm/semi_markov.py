"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A labeling splits a text into bounded-length entities and single outside (non-entity) tokens. Its
score is the sum of each entity's feature weights for its kind, plus a transition weight for each
pair of adjacent entities. Outside tokens score zero. Training maximizes the conditional likelihood
of the gold labeling.

Decoding is exact. A cheap upper bound prunes only segments that cannot be in the best labeling, so
the result matches exhaustive scoring for any weights.
"""

import warnings
from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np

from tillscope.llm.pii_patterns import Span, find_pattern_spans
from tillscope.llm.segments import (
    FAMILY_BITS,
    MAX_COUNTED_DIGITS,
    MAX_TOKENS,
    TEMPLATE_SHIFT,
    TokenizerTables,
    Tokens,
    count_features,
)

# Log-space values: a stand-in for log(0), and a floor for probabilities not worth computing.
IMPOSSIBLE, NEGLIGIBLE = -1e4, -60
BATCH_TEXTS = 48
LEARNING_RATE = 0.5
# Generous bound, per unit of weight, on floating-point differences caused by summation order.
ROUNDING_TOLERANCE = 1e-4
# Feature families whose hashes match above this bit share the largest of their upper bounds.
UPPER_BOUND_SHIFT = 48


class _HashIndex:
    """Indexes sorted hashes by their leading bits so that most lookups avoid a binary search."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 2
        self._keys = np.append(keys, ~np.uint64(0))
        self._shift = 64 - bits
        prefixes = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._firsts = np.searchsorted(keys, prefixes).astype(np.int32)

    def rows(self, query_keys: np.ndarray) -> np.ndarray:
        """Return each key's row index, or one past the end if the key is missing."""
        flat_keys = query_keys.ravel()
        rows = self._firsts.take((flat_keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        misses = np.flatnonzero(self._keys.take(rows) != flat_keys)
        collisions = misses[self._keys.take(rows[misses]) < flat_keys[misses]]
        indices = np.searchsorted(self._keys, flat_keys[collisions])
        found = self._keys[indices] == flat_keys[collisions]
        rows[misses] = len(self._keys) - 1
        rows[collisions[found]] = indices[found]
        return rows.reshape(query_keys.shape)


def _family_upper_bounds(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return an upper bound on each family's score for any kind, indexed by its leading bits."""
    groups, starts = np.unique(keys >> TEMPLATE_SHIFT, return_index=True)
    by_template = np.maximum.reduceat(np.maximum(weights, 0), starts)
    families, starts = np.unique(
        (groups << TEMPLATE_SHIFT) & FAMILY_BITS, return_index=True
    )
    by_family = np.add.reduceat(by_template, starts).max(axis=1)
    upper_bounds = np.zeros(1 << 64 - UPPER_BOUND_SHIFT, weights.dtype)
    np.maximum.at(upper_bounds, families >> UPPER_BOUND_SHIFT, by_family)
    return upper_bounds


class SegmentModel:
    """A trained CRF. ``weights`` has one row per sorted feature key and one column per kind."""

    def __init__(
        self,
        kinds: Sequence[str],
        keys: np.ndarray,
        weights: np.ndarray,
        transitions: np.ndarray,
    ):
        self.kinds, self.touching = kinds, transitions
        self._lookup = _HashIndex(keys)
        self._weights = np.pad(weights, ((0, 1), (0, 0)))
        counts = np.indices((MAX_TOKENS, MAX_COUNTED_DIGITS + 1, MAX_TOKENS + 1))
        self._by_counts = self._summed(count_features(*counts)).max(axis=-1)
        self._by_family = _family_upper_bounds(keys, weights)
        self._slack = ROUNDING_TOLERANCE * np.abs(self._weights).max()

    def _summed(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        return self._weights.take(self._lookup.rows(np.asarray(columns)), axis=0).sum(
            axis=0
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each segment for each kind. Features unseen in training have zero weight."""
        return self._summed(features.T)

    def ceilings(
        self, tokens: Tokens, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each segment's score by maximizing each term over all kinds."""
        ends = np.arange(first.min(), last.max() + 1)
        opening_max, closing_max = (
            np.asfortranarray(self._summed(columns)).max(axis=1)
            for columns in (
                tokens.opening_features(first),
                tokens.closing_features(ends),
            )
        )
        total = opening_max + self._slack + closing_max.take(last - ends[0])
        n_extra, n_digits, n_lower = tokens.counts(first, last)
        _, digit_dim, lower_dim = self._by_counts.shape
        total += self._by_counts.take(
            (n_extra * digit_dim + n_digits) * lower_dim + n_lower
        )
        for family in tokens.families(first, last):
            total += self._by_family.take((family >> UPPER_BOUND_SHIFT).view(np.int64))
        return total

    def find(
        self,
        tables: TokenizerTables,
        texts: Sequence[str],
        excluded_spans: Sequence[list[Span]],
    ) -> list[list[Span]]:
        """Return the entities in each text's best labeling, skipping ``excluded_spans``."""
        tokens, segments = Tokens(tables, texts), []
        # An entity is never selected if even its best transitions cannot offset its negative score.
        margin = np.maximum(self.touching.max(axis=0), 0) + np.maximum(
            self.touching.max(axis=1), 0
        )

        def is_viable(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return self.ceilings(tokens, first, last) > -margin.max()

        for first, last in tokens.candidates(excluded_spans, is_viable):
            scores = self.scores(tokens.features(first, last))
            rows, kinds = np.nonzero(scores + margin > 0)
            segments += zip(
                *(
                    x.tolist()
                    for x in (first[rows], last[rows], kinds, scores[rows, kinds])
                )
            )

        entities = [[] for _ in texts]
        for first, last, kind in viterbi_decode(segments, self.touching):
            text_idx = np.searchsorted(tokens.offsets, first, "right") - 1
            bounds = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_starts[text_idx]
            )
            entities[text_idx].append(Span(self.kinds[kind], *bounds.tolist()))
        return entities


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run Viterbi decoding over (first, last, kind, score) segments sorted by first token."""
    weights, backpointers = transitions.tolist(), []
    best_gap, end_heap, ending_at = (0.0, -1), [], {}
    for idx, (first, last, kind, score) in enumerate(segments):
        while end_heap and end_heap[0] < first - 1:
            best_gap = max(best_gap, *ending_at.pop(heappop(end_heap)).values())
        adjacent = ending_at.get(first - 1, {}).items()
        total, prev_idx = max(
            [best_gap, *[(t + weights[k][kind], n) for k, (t, n) in adjacent]]
        )
        backpointers.append(prev_idx)
        if last not in ending_at:
            heappush(end_heap, last)
        best = ending_at.setdefault(last, {})
        best[kind] = max(best.get(kind, (-np.inf, -1)), (total + score, idx))

    _, idx = max(
        [best_gap, *[end for best in ending_at.values() for end in best.values()]]
    )
    path = []
    while idx >= 0:
        path.append(segments[idx][:3])
        idx = backpointers[idx]
    return path[::-1]


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    exp_values = np.exp(np.maximum(values - max_value, NEGLIGIBLE))
    return max_value.squeeze(axis) + np.log(exp_values.sum(axis))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts using forward-backward.

    ``scores`` is indexed by (first token, length - 1, text, label). Label 0 is the outside label.
    """
    n_tokens, max_length, n_texts, n_labels = scores.shape
    alpha = np.full(
        (n_tokens + max_length + 1, n_texts, n_labels), IMPOSSIBLE, scores.dtype
    )
    beta = alpha.copy()
    alpha_start = alpha[:n_tokens].copy()
    beta_start = alpha[:n_tokens].copy()
    alpha[0, :, 0] = beta[n_tokens] = 0
    for pos in range(n_tokens):
        alpha_start[pos] = _logsumexp(alpha[pos, :, :, None] + transitions, 1)
        offsets = np.arange(min(max_length, pos + 1))
        alpha[pos + 1] = _logsumexp(
            alpha_start[pos - offsets] + scores[pos - offsets, offsets], 0
        )
    suffix_scores = np.empty_like(scores)
    for pos in reversed(range(n_tokens)):
        suffix_scores[pos] = scores[pos] + beta[pos + 1 : pos + 1 + max_length]
        beta_start[pos] = _logsumexp(suffix_scores[pos], 0)
        beta[pos] = _logsumexp(beta_start[pos, :, None, :] + transitions, 2)
    log_z = beta[0, :, :1]
    edges = (
        (alpha[:n_tokens] - log_z)[..., None] + transitions + beta_start[:, :, None, :]
    )
    segments = (alpha_start - log_z)[:, None] + suffix_scores
    segments, edges = (
        np.exp(np.maximum(log_probs, NEGLIGIBLE)) for log_probs in (segments, edges)
    )
    return segments, edges.sum(axis=(0, 1))


class _TrainingBatch:
    """Candidate segments and gold label counts for a batch of annotated texts."""

    def __init__(
        self,
        tables: TokenizerTables,
        examples: Sequence[tuple[str, list[Span]]],
        kinds: list[str],
    ):
        texts, gold_spans = zip(*examples)
        tokens = Tokens(tables, texts)
        pattern_spans = [find_pattern_spans(text) for text in texts]
        batches = [np.zeros((2, 0), np.int64), *tokens.candidates(pattern_spans)]
        first, last = np.hstack(batches)
        features = tokens.features(first, last)
        self.keys, self._features = np.unique(features, return_inverse=True)
        text_idx = np.searchsorted(tokens.offsets, first, "right") - 1
        self._cells = first - tokens.offsets[text_idx], last - first, text_idx
        self._shape = (
            np.diff(tokens.offsets).max(),
            MAX_TOKENS,
            len(texts),
            len(kinds) + 1,
        )

        self._marked = np.zeros((len(first), len(kinds)))
        self.unreachable = 0
        spans = [
            (span, matches)
            for gold, matches in zip(gold_spans, pattern_spans)
            for span in gold
        ]
        for (span, matches), start, end in zip(spans, *tokens.covering(gold_spans)):
            is_gold = (first == start) & (last == end)
            self._marked[is_gold, kinds.index(span.kind)] = 1
            has_overlap = any(
                other.start < span.end and span.start < other.end for other in matches
            )
            self.unreachable += not (is_gold.any() or has_overlap)
        rows, kind_ids = np.nonzero(self._marked)
        is_adjacent = last[rows[:-1]] + 1 == first[rows[1:]]
        self._touching = np.zeros((len(kinds), len(kinds)))
        np.add.at(
            self._touching, (kind_ids[:-1][is_adjacent], kind_ids[1:][is_adjacent]), 1
        )

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts, given the weights for this batch's ``keys``."""
        scores = np.full(self._shape, IMPOSSIBLE, np.float32)
        scores[:, 0, :, 0] = 0
        scores[*self._cells, 1:] = weights[self._features].sum(axis=1)
        marginals, expected_transitions = forward_backward(
            scores, np.pad(transitions, (1, 0))
        )
        residuals = self._marked - marginals[*self._cells, 1:]
        active = np.abs(residuals).max(axis=1) > 1e-4
        weight_grad = np.zeros_like(weights)
        np.add.at(
            weight_grad,
            self._features[active],
            residuals[active, None].astype(np.float32),
        )
        return weight_grad, self._touching - expected_transitions[1:, 1:]


def fit(
    tables: TokenizerTables, examples: Sequence[tuple[str, list[Span]]], epochs: int = 4
) -> SegmentModel:
    """Train a model with AdaGrad on short texts and their annotated spans.

    Spans that overlap a fixed-pattern match are left to the pattern matcher. A warning reports how
    many of the remaining spans are not candidate segments and so cannot be learned.
    """
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    if not kinds:
        raise ValueError("at least one example must have a span")
    starts = range(0, len(examples), BATCH_TEXTS)
    batches = [
        _TrainingBatch(tables, examples[start : start + BATCH_TEXTS], kinds)
        for start in starts
    ]
    if unreachable := sum(batch.unreachable for batch in batches):
        reason = f"an entity has 1 to {MAX_TOKENS} tokens within one line"
        warnings.warn(
            f"{unreachable} marked spans cannot be learned: {reason}", stacklevel=2
        )
    keys = np.unique(
        np.concatenate([np.zeros(1, np.uint64), *[batch.keys for batch in batches]])
    )
    weights, transitions = (
        np.zeros((n_rows, len(kinds)), np.float32) for n_rows in (len(keys), len(kinds))
    )
    weight_accum = weights + 0.1
    transition_accum = transitions + 1
    for batch in batches * epochs:
        rows = np.searchsorted(keys, batch.keys)
        weight_grad, transition_grad = batch.gradient(weights[rows], transitions)
        weight_accum[rows] += weight_grad**2
        transition_accum += transition_grad**2
        weights[rows] += LEARNING_RATE * weight_grad / np.sqrt(weight_accum[rows])
        transitions += LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
    keep_mask = (np.abs(weights).max(axis=1) > 0.01) | (keys == 0)
    return SegmentModel(kinds, keys[keep_mask], weights[keep_mask], transitions)
