"""Expressions for cleaning and normalising text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    btrim,
    coalesce,
    create_map,
    equal_null,
    java_method,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    substring,
    trim,
    try_element_at,
    when,
    zip_with,
)

# The Unicode White_Space characters and the four ASCII information separators, as a literal
# string and as a regex character class.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Missing-value markers that spreadsheets, databases and numeric libraries write to CSV.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Long strings are compared in chunks of this many characters.
_CHUNK_LENGTH = 64


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including the tabs and no-break spaces that ``trim`` leaves.

    Trimming by a character list is slow, so it is skipped when both ends are visible ASCII.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def fold(text: Column) -> Column:
    """Trim and lowercase text so that comparisons ignore padding and case."""
    return lower(strip(text))


def nullify_tokens(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null, without trimming first."""
    too_long = octet_length(text) > max(
        (len(token.encode()) for token in tokens), default=-1
    )
    return when(too_long | ~text.isin(*tokens), text)


def fill_missing(
    text: Column, default: str, placeholders: Sequence[str] = ()
) -> Column:
    """Replace nulls and ``placeholders`` with ``default``."""
    cleaned = nullify_tokens(text, placeholders) if placeholders else text
    return coalesce(cleaned, lit(default))


def map_aliases(text: Column, aliases: Mapping[str, str]) -> Column:
    """Look up the exact value in a small alias map, returning null if it is not found."""
    alias_map = create_map(*(lit(part) for entry in aliases.items() for part in entry))
    return try_element_at(alias_map, text)


def normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, with single spaces between words.

    Spark has no function for NFC, so this calls the ICU library bundled with Spark.
    """
    is_ascii = octet_length(name) == length(name)
    nfc_name = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    composed = when(~is_ascii, nfc_name).otherwise(name)
    return trim(regexp_replace(lower(composed), f"{WHITE_SPACE_CLASS}+", " "))


def edit_distance(a: Column, b: Column, threshold: int) -> Column:
    """Return the Levenshtein distance between two strings, or null if it exceeds ``threshold``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so the common prefix and
    suffix of long strings are stripped first. This does not change the distance.
    """
    reversed_suffixes = (reverse(suffix) for suffix in _strip_common_prefix(a, b))
    stripped_distance = levenshtein(
        *_strip_common_prefix(*reversed_suffixes), threshold
    )
    is_long = octet_length(a) > 4 * _CHUNK_LENGTH
    return nullif(
        when(is_long, stripped_distance).otherwise(levenshtein(a, b, threshold)),
        lit(-1),
    )


def _strip_common_prefix(a: Column, b: Column) -> list[Column]:
    chunks = (
        regexp_extract_all(text, lit(f"(?s).{{{_CHUNK_LENGTH}}}"), 0) for text in (a, b)
    )
    prefix_chunk_count = (
        array_position(array_append(zip_with(*chunks, equal_null), False), False) - 1
    )
    return [
        substr(text, prefix_chunk_count.cast("int") * _CHUNK_LENGTH + 1)
        for text in (a, b)
    ]
