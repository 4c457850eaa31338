"""Expressions for parsing numbers from text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, replace, when

from tallyhouse.functions.text import WHITE_SPACE_CLASS

_DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_NUMBER_PATTERN = (
    rf"^{WHITE_SPACE_CLASS}*+({_DECIMAL_NUMBER_PATTERN}){WHITE_SPACE_CLASS}*+\z"
)
# Fast path: nearly all numbers use this format, which needs no trimming and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"^[0-9]{1,20}+\.?[0-9]*+\z"


def is_finite(number: Column) -> Column:
    """Check whether a number is neither infinite nor NaN. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(is_finite(number), number)


def parse_number(value: Column, group_separator: str | None = None) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid.

    Surrounding whitespace is ignored. A plain cast would also accept ``2d``, ``0x1p3``, ``inf``
    and ``NaN``, and Spark treats NaN as greater than zero. All occurrences of
    ``group_separator``, if given, are removed regardless of position.
    """
    text = value.cast("string")
    if group_separator:
        text = replace(text, lit(group_separator), lit(""))
    fallback = finite_or_null(
        regexp_extract(text, _PADDED_NUMBER_PATTERN, 1).try_cast("double")
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_PADDED_NUMBER_PATTERN), fallback
    )
