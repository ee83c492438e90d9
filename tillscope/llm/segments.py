"""Candidate segments of a block of texts, and features that describe each segment as a whole.

A token is a run of letters and digits, a line break, or one other visible character. Every run of
at most ``MAX_TOKENS`` within a line is a candidate, whatever it holds.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np

from tillscope.llm import words
from tillscope.llm.pii_patterns import Span

MAX_TOKENS = 12
MAX_COUNTED_DIGITS = 24
START_BATCH_SIZE = 4096
LOWER, UPPER, DIGIT, MARK, BREAK = (1 << bit for bit in range(5))
ALPHANUMERIC = LOWER | UPPER | DIGIT
KIND_SHIFT = 24
# The keys of one family share their upper half. The three bits below it number their template.
FAMILY_BITS = np.uint64(0xFFFFFFFF << 32)
TEMPLATE_SHIFT = 29

# Common words of each class. A class stands in for its words in the shape of a segment.
WORD_CLASSES = {
    "given name": (
        "ahmed alice anna carlos chloe daniel david elena emily emma fatima hans james javier jean"
        " jennifer john jose julia laura linda lucia maria marie mary michael mohammed olga olivia"
        " paul peter pierre priya robert sarah sofia thomas wei william yuki"
    ).split(),
    "family name": (
        "ali anderson bernard brown chen davis dubois fernandez fischer garcia gonzalez ivanov"
        " johnson jones khan kim kumar lee lopez martin martinez meyer miller moreau müller nguyen"
        " patel rodriguez rossi sato schmidt schneider silva singh smith taylor wang weber williams"
        " wilson"
    ).split(),
    "street": "avenue ave boulevard blvd court drive lane place rd road square street way".split(),
    "month": (
        "january february march april may june july august september october november december"
    ).split(),
    "title": "mr mrs ms dr prof".split(),
    "credential": "password passwd pwd passphrase secret token apikey key bearer".split(),
    "spelled dot": ["dot"],
}
# One integer counts a segment's words of all classes, in a field each, whose top bit is spare.
FIELD_BITS = MAX_TOKENS.bit_length() + 1
FIELD_ONES = sum(1 << FIELD_BITS * n for n in range(len(WORD_CLASSES) + 1))
FIELD_TOPS = FIELD_ONES << FIELD_BITS - 1


def _encode_character(character: str) -> int:
    """The character's kind, above its lower-case form. All digits read as 0, and blanks are 0."""
    if character.isspace():
        return (BREAK << KIND_SHIFT) * (character in "\n\r")
    if character.isdigit():
        return DIGIT << KIND_SHIFT | ord("0")
    kind = UPPER if character.isupper() else LOWER if character.isalpha() else MARK
    return kind << KIND_SHIFT | ord(character.lower()[0])


def _combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    mixed = np.ones(1, np.uint64)
    for part in parts:
        mixed = mixed * words.HASH_BASE + np.asarray(part).astype(np.uint64, copy=False)
    return words.mix_bits(mixed)


def _keys(side: int, templates: Sequence[tuple]) -> list[np.ndarray]:
    return [_combine_hashes(side, n, *parts) for n, parts in enumerate(templates)]


def _family_keys(family: np.ndarray, templates: Sequence[tuple]) -> list[np.ndarray]:
    keys = [_combine_hashes(n, family, *parts) for n, parts in enumerate(templates)]
    return [
        (family & FAMILY_BITS) | (n << TEMPLATE_SHIFT) | (key >> 64 - TEMPLATE_SHIFT)
        for n, key in enumerate(keys)
    ]


def count_features(
    extra: np.ndarray, digits: np.ndarray, plain: np.ndarray
) -> list[np.ndarray]:
    """The keys for a segment's ``Tokens.counts``."""
    return _keys(2, [(extra,), (digits, plain)])


def _make_range_sum(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that sums ``values`` from a first to a last place, in constant time."""
    totals = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    return lambda first, last: totals[1:].take(last) - totals.take(first)


class TokenizerTables:
    """What tokenising needs. Build it once with ``tables``, outside the tasks."""

    def __init__(self) -> None:
        self.characters = words.build_character_table(_encode_character)
        known = [
            (word, n)
            for n, found in enumerate(WORD_CLASSES.values(), 1)
            for word in found
        ]
        codes, offsets = words.to_code_points([word for word, _ in known])
        hashes = words.Words.split(codes, codes != words.SPACE, offsets).hashes
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._classes = np.array([n for _, n in known])[order]

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's class, counted from 1, or 0."""
        places = np.searchsorted(self._hashes[:-1], hashes)
        return self._classes[places] * (self._hashes[places] == hashes)


@cache
def tables() -> TokenizerTables:
    return TokenizerTables()


class Tokens:
    """The tokens of several texts in one sequence. A line break closes each text."""

    def __init__(self, known: TokenizerTables, texts: Sequence[str]):
        codes, self.text_starts = words.to_code_points(texts, "\n")
        entries = known.characters.take(codes, mode="clip")
        kinds = (entries >> KIND_SHIFT).astype(np.uint8)
        visible = kinds > 0
        joins = kinds & ALPHANUMERIC > 0
        joins &= np.roll(joins, 1)
        self.starts = np.flatnonzero(visible & ~joins)
        self.ends = np.flatnonzero(visible & ~np.roll(joins, -1)) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._word = words.hash_segments(
            entries[visible] & ((1 << KIND_SHIFT) - 1), self.ends - self.starts
        )
        self._class = known.classes(self._word)
        self._kinds = np.bitwise_or.reduceat(kinds, self.starts)
        self._first_kind, self._first_code = kinds[self.starts], codes[self.starts]
        self._spaced = (self.starts > np.roll(self.ends, 1)) & (
            np.roll(self._kinds, 1) != BREAK
        )
        # The nearest earlier token that is no punctuation mark; the last line break for the first.
        places = np.where(self._kinds == MARK, -1, np.arange(len(self.starts)))
        self._word_before = np.append(-1, np.maximum.accumulate(places)[:-1])

        # A token's shape is its punctuation mark, or its word class and kinds of characters.
        mark = self._first_code * (self._kinds == MARK)
        self._shape = _combine_hashes(mark, self._class, self._kinds, self._first_kind)
        # Running Karp-Rabin sums give the hash of any run of shapes, wherever it stands.
        powers, self._inverses = (
            np.cumprod(
                np.full(len(mark), pow(int(words.HASH_BASE), sign, 1 << 64), np.uint64)
            )
            for sign in (1, -1)
        )
        widths = (self.ends - self.starts) * (self._kinds == DIGIT)
        self._shapes_in = _make_range_sum(
            _combine_hashes(self._shape, self._spaced) * powers
        )
        self._widths_in = _make_range_sum(_combine_hashes(widths) * powers)
        self._digits_in = _make_range_sum(
            np.add.reduceat(kinds == DIGIT, self.starts, dtype=np.uint32)
        )
        self._plain_words_in = _make_range_sum(self._kinds == LOWER)
        self._classes_in = _make_range_sum(1 << FIELD_BITS * self._class)

    def covering(
        self, spans: Iterable[Iterable[Span]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first and last token of each span of each text."""
        places = [
            (at + s.start, at + s.end)
            for at, own in zip(self.text_starts, spans)
            for s in own
        ]
        starts, ends = np.array(places, np.int64).reshape(-1, 2).T
        return (
            np.searchsorted(self.ends, starts, "right"),
            np.searchsorted(self.starts, ends) - 1,
        )

    def candidates(
        self,
        taken: Iterable[Iterable[Span]],
        keep: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The first and last tokens of the candidates outside ``taken``, in ordered lots.

        ``keep`` picks among a lot, given its first tokens and a row of last ones for each size.
        """
        barred = self._kinds == BREAK
        for first, last in zip(*self.covering(taken)):
            barred[first : last + 1] = True
        barriers = np.flatnonzero(barred)
        starts = np.flatnonzero(~barred)

        for lot in range(0, len(starts), START_BATCH_SIZE):
            first = starts[lot : lot + START_BATCH_SIZE]
            last = first + np.arange(MAX_TOKENS)[:, None]
            furthest = barriers[np.searchsorted(barriers, first)] - 1
            chosen = last <= furthest
            if keep:
                chosen &= keep(first, np.minimum(last, furthest))
            at, extra = np.divmod(np.flatnonzero(chosen.T), MAX_TOKENS)
            yield first[at], first[at] + extra

    def opening_features(self, first: np.ndarray) -> list[np.ndarray]:
        """The keys that all segments with the same first token share."""
        cue = self._word_before[first]
        far_cue = np.where(self._kinds[cue] == BREAK, cue, self._word_before[cue])
        opening = _combine_hashes(self._shape[first - 1], self._spaced[first])
        templates = [
            (self._word[cue],),
            (self._word[cue], self._word[far_cue]),
            (self._shape[cue], opening),
            (self._shape[first], opening),
            (np.zeros_like(first),),
        ]
        return _keys(0, templates)

    def closing_features(self, last: np.ndarray) -> list[np.ndarray]:
        """The keys that all segments with the same last token share."""
        after = last + 1
        closing = _combine_hashes(self._shape[after], self._spaced[after])
        beyond = np.where(self._kinds[after] == BREAK, after, after + 1)
        templates = [
            (self._word[last],),
            (self._shape[last], closing),
            (closing, self._shape[beyond], self._spaced[beyond]),
        ]
        return _keys(1, templates)

    def counts(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """How many tokens beyond the first, digits and plain words a segment has."""
        digits = np.minimum(
            self._digits_in(first, last).view(np.int64), MAX_COUNTED_DIGITS
        )
        return last - first, digits, self._plain_words_in(first, last).view(np.int64)

    def families(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of a segment's outline, which is all its shapes and blanks, and of its two ends."""
        outline = (
            self._shapes_in(first + 1, last) * self._inverses[first]
            + self._shape[first]
        )
        return outline, self._shape[first] * words.HASH_BASE + self._shape.take(last)

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A row of feature keys for each segment."""
        (outline, ends), cue = self.families(first, last), self._word_before[first]
        length = self.ends[last] - self.starts[first]
        classes = (
            self._classes_in(first, last) + (FIELD_TOPS - FIELD_ONES)
        ) & FIELD_TOPS
        with_outline = [
            (),
            (self._widths_in(first, last) * self._inverses[first],),
            (np.minimum(length // 4, 12),),
            (self._class[cue],),
            (self._word[cue],),
            (np.minimum(length, 65), self._first_code[first]),
        ]
        columns = [
            *self.opening_features(first),
            *self.closing_features(last),
            *count_features(*self.counts(first, last)),
            *_family_keys(outline, with_outline),
            *_family_keys(ends, [(classes,)]),
        ]
        return np.stack(columns, axis=1)
