"""Normalize obfuscated spellings by folding case, accents, homoglyphs and leetspeak."""

from functools import cache
from unicodedata import category, normalize

import numpy as np

from tillscope.llm import words

# Latin letters mapped to their Cyrillic, Greek and other homoglyphs. The letter l folds to i,
# because the digit 1 and a capital I can represent either.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒьЬ",
    "c": "сСϲϹ",
    "d": "ԁԀđĐ",
    "e": "еЕεΕєЄ",
    "h": "нНһҺΗ",
    "i": "lLіІιΙıłŁӏӀ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пПηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "r": "гГ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ωԝԜ",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols mapped to the letters they replace inside words.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Each table entry packs the folded code point in the low bits and the character kind above it.
KIND_SHIFT = 24
INVISIBLE, SEPARATOR, SYMBOL, DIGIT, LETTER = range(5)


def _encode_character(character: str) -> int:
    base = (
        character
        if character in _HOMOGLYPH_TO_LETTER
        else normalize("NFKD", character)[0]
    )
    if category(character) in ("Mn", "Me", "Cf"):
        kind = INVISIBLE
    elif base in LEET_SUBSTITUTIONS and not base.isdigit():
        kind = SYMBOL
    elif character.isalnum() or category(character) == "Mc":
        kind = DIGIT if base.isdigit() else LETTER
    else:
        kind = SEPARATOR
    if category(character) == "Lo" or base.isspace():
        base = character
    folded = (
        LEET_SUBSTITUTIONS.get(base)
        or _HOMOGLYPH_TO_LETTER.get(base)
        or base.lower()[0]
    )
    return kind << KIND_SHIFT | ord(folded)


@cache
def folding_table() -> np.ndarray:
    """Return the character lookup table for ``fold``. Build it once on the driver."""
    return words.build_character_table(_encode_character)


def fold(table: np.ndarray, texts: list[str]) -> list[str]:
    """Normalize each text to folded words, with one space before, between and after them.

    Combining marks and invisible characters are removed. Symbols are treated as letters only when
    followed by a letter or digit, so the "!" in "idiot!" does not become "i". Standalone numbers
    are replaced with runs of ``#`` rather than folded to letters.
    """
    codes, offsets = words.to_code_points(texts)
    entries = table.take(codes, mode="clip")
    invisible_indices = np.flatnonzero(entries < SEPARATOR << KIND_SHIFT)
    if len(invisible_indices):
        entries = np.delete(entries, invisible_indices)
        offsets = offsets - np.searchsorted(invisible_indices, offsets)
    kinds = (entries >> KIND_SHIFT).astype(np.uint8)
    codes = entries & ((1 << KIND_SHIFT) - 1)

    starts, ends = words.find_runs(is_symbol := kinds == SYMBOL)
    kinds[is_symbol] = np.repeat(
        np.where(kinds[ends] > SYMBOL, DIGIT, SEPARATOR), ends - starts
    )
    starts, ends = words.find_runs(is_digit := kinds == DIGIT)
    is_number = np.repeat(
        (kinds[starts - 1] != LETTER) & (kinds[ends] != LETTER), ends - starts
    )
    codes[np.flatnonzero(is_digit)[is_number]] = ord("#")

    is_word_char = kinds != SEPARATOR
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    folded = (
        np.where(is_word_char, codes, words.SPACE)[keep_mask]
        .tobytes()
        .decode("utf-32-le")
    )
    folded_offsets = (
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    ).tolist()
    return [
        " " + folded[start:end]
        for start, end in zip(folded_offsets, folded_offsets[1:])
    ]
