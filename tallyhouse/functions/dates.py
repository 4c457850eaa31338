"""Date and time expressions, independent of the session time zone and parser settings."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    lower,
    substring_index,
    when,
)

ISO_DATE = "yyyy-MM-dd"

# The date range of a nanosecond timestamp. Buddhist-era years fall outside it.
PLAUSIBLE_DATES = (date(1677, 9, 22), date(2262, 4, 11))

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse already trimmed text with the first of ``formats`` that yields a valid date, else null.

    A format consists of a year (``yyyy``), a month (``M``, ``MM`` or the English ``MMM``) and a
    day (``d`` or ``dd``) in any order, joined by the same separator. It is only tried on text that
    matches its pattern, because every failed parse costs a JVM exception.
    """
    attempts = (
        when(
            matches_date_format(text, fmt), _reorder_to_iso(text, fmt).try_cast("date")
        )
        for fmt in formats
    )
    return coalesce(*attempts)


def null_if_out_of_range(
    date_col: Column, valid_range: tuple[date, date] = PLAUSIBLE_DATES
) -> Column:
    """Replace dates outside ``valid_range`` with null."""
    return when(date_col.between(*valid_range), date_col)


def matches_date_format(text: Column, date_format: str) -> Column:
    """Check whether the entire text matches ``date_format``, without validating the date."""
    separator, fields = _split_date_format(date_format)
    pattern = re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)
    return text.contains(separator) & text.rlike(rf"^{pattern}\z")


def find_date_format_position(text: Column, formats: Sequence[str]) -> Column:
    """Return the 1-based position of the first matching format, or null if none matches."""
    indexed_formats = enumerate(formats, start=1)
    return coalesce(
        *(when(matches_date_format(text, fmt), pos) for pos, fmt in indexed_formats)
    )


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date_col.cast("string")


def format_iso_month(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(format_iso_date(date_col), "-", 2)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def _split_date_format(date_format: str) -> tuple[str, list[str]]:
    """Validate a date format and return its separator and three fields."""
    separator = date_format.lstrip("yMd")[:1]
    fields = date_format.split(separator) if separator else []
    if unsupported := sorted(set(fields) - _FIELD_PATTERNS.keys()):
        raise ValueError(
            f"unsupported field {unsupported[0]!r} in date format {date_format!r}"
        )
    if sorted(field[0] for field in fields) != ["M", "d", "y"]:
        raise ValueError(f"date format {date_format!r} needs a year, a month and a day")
    return separator, fields


def _reorder_to_iso(text: Column, date_format: str) -> Column:
    """Reorder text in ``date_format`` to year-month-day, as a cast is faster than ``to_date``."""
    separator, fields = _split_date_format(date_format)
    if separator == "-" and re.fullmatch("yyyy-MM?-dd?", date_format):
        return text
    first = substring_index(text, separator, 1)
    last = substring_index(text, separator, -1)
    middle = substring_index(substring_index(text, separator, 2), separator, -1)
    parts = {field[0]: part for field, part in zip(fields, (first, middle, last))}
    if "MMM" in fields:
        parts["M"] = find_in_set(lower(parts["M"]), lit(_MONTH_NAMES)).cast("string")
    return concat_ws("-", parts["y"], parts["M"], parts["d"])
