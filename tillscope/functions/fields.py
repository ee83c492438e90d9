"""Parse and format the fields of headerless delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.model import AMOUNT, ID, TEXT, TIME

NULL_FIELD = r"\N"

# Accepted formats for each type. Dates are day first (7.11.2022) or year first (2022-11-07).
_YEAR = r"(?!0000)[0-9]{4}"
_DATE = r"(?:[0-9]{1,2}\.[0-9]{1,2}\." + _YEAR + "|" + _YEAR + r"-[0-9]{2}-[0-9]{2})"
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
PATTERNS = {
    ID: r"\A-?[0-9]+\z",
    AMOUNT: r"\A-?[0-9]+(?:\.[0-9]+)?\z",
    TIME: rf"\A{_DATE} {_TIME_OF_DAY}\z",
}

# Stricter patterns that only match in-range values: short numbers and days valid in every month.
_SAFE_DAY_FIRST = r"(?:0?[1-9]|1[0-9]|2[0-8])\.(?:0?[1-9]|1[0-2])\." + _YEAR
_SAFE_YEAR_FIRST = _YEAR + r"-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_SAFE_PATTERNS = {
    ID: r"-?[0-9]{1,18}",
    AMOUNT: r"-?[0-9]{1,13}(?:\.[0-9]+)?",
    TIME: rf"(?:{_SAFE_DAY_FIRST}|{_SAFE_YEAR_FIRST}) {_TIME_OF_DAY}",
    TEXT: r"[^\t]*",
}

# Backslash escapes for control characters, as in the text dumps of SQL databases.
CONTROL_ESCAPES = {
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\v": r"\v",
    "\f": r"\f",
    "\r": r"\r",
}

BACKSLASH = "\\"


def validate_separator(separator: str) -> str:
    """Return the separator, converting a literal ``\\t`` to a tab. Raise if it is ambiguous."""
    separator = "\t" if separator == CONTROL_ESCAPES["\t"] else separator
    if len(separator) != 1 or separator.isalnum() or separator in "\\\r\n .:-":
        raise ValueError(f"{separator!r} cannot separate fields")
    return separator


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _octal_escape(character: str) -> str:
    return f"{BACKSLASH}{ord(character):03o}"


def escape(text: Column, separator: str) -> Column:
    """Escape backslashes, control characters and the separator in a string value."""
    literal_escapes = {
        character: BACKSLASH + character for character in (BACKSLASH, separator)
    }
    return _replace_all(text, literal_escapes | CONTROL_ESCAPES)


def split_plain(line: Column, separator: Column) -> Column:
    """Split a line without escapes on a literal separator, treating ``\\N`` as null."""
    pattern = F.regexp_replace(separator, r"[^A-Za-z0-9]", r"\\$0")
    fields = F.when(separator == "", F.array(line)).otherwise(F.split(line, pattern))
    with_nulls = F.transform(fields, lambda field: F.when(field != NULL_FIELD, field))
    return F.when(line.contains(NULL_FIELD), with_nulls).otherwise(fields)


def split_escaped(line: Column, separator: str) -> Column:
    """Split a line and unescape fields encoded by ``escape``, treating ``\\N`` as null.

    Escaped backslashes and separators are masked as octal escapes during the split.
    """
    literals = (BACKSLASH, separator)
    pattern = BACKSLASH + separator
    masks = {BACKSLASH + character: _octal_escape(character) for character in literals}
    masked = _replace_all(line, masks)
    unescape_map = {
        escaped: character for character, escaped in CONTROL_ESCAPES.items()
    }
    unescape_map |= {
        _octal_escape(character): character for character in reversed(literals)
    }
    unescaped = F.transform(
        F.split(masked, pattern),
        lambda field: F.when(field != NULL_FIELD, _replace_all(field, unescape_map)),
    )
    return F.when(line.contains(BACKSLASH), unescaped).otherwise(F.split(line, pattern))


def cast_field(text: Column, field_type: str) -> Column:
    """Cast a field that already matches its type's format, returning null if out of range."""
    if field_type == TIME:
        text = F.regexp_replace(text, r"\A([0-9]+)\.([0-9]+)\.([0-9]+)", "$3-$2-$1")
    return text.try_cast(field_type)


def parse_field(text: Column, field_type: str) -> Column:
    """Parse a field, returning null if it is invalid. Amounts round to four decimal places."""
    if field_type == TEXT:
        return text
    return F.when(text.rlike(PATTERNS[field_type]), cast_field(text, field_type))


def passes_fast_validation(raw_fields: Column, field_types: list[str]) -> Column:
    """Validate the field count and all field formats with a single regex match.

    False does not mean the fields are invalid, only that they need full validation.
    """
    pattern = "\t".join(_SAFE_PATTERNS[field_type] for field_type in field_types)
    return F.array_join(raw_fields, "\t", NULL_FIELD).rlike(rf"\A{pattern}\z")


def format_field(value: Column, field_type: str, separator: str) -> Column:
    """Format a value as text. Timestamps are year first, and amounts keep their full scale."""
    text = escape(value, separator) if field_type == TEXT else value.cast("string")
    return F.coalesce(text, F.lit(NULL_FIELD))
