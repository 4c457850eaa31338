"""Many-to-one joins that handle skewed join keys.

None of these joins forces a broadcast. Dimension tables grow over time, so Spark broadcasts them
only while they are under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, xxhash64

from tallyhouse.operators.frames import ColumnNames, to_name_list
from tallyhouse.operators.rules import all_not_null
from tallyhouse.operators.sizing import fits_broadcast


@dataclass(frozen=True)
class AllKeysExcept:
    """Represents a dimension that contains every lookup key except those in ``missing``."""

    missing: DataFrame


KnownKeys = DataFrame | AllKeysExcept


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``dimension``. The join key must have the same type on both sides.

    Null keys never match unless ``null_safe`` is set.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. Deduplicating the dimension by
    the key just before the join, or aggregating by it afterwards, silently disables this. Adding
    the key's hash to the condition gives the join its own partitioning, so skew is always handled.
    """
    left_keys = to_name_list(on)
    right_keys = [f"_dimension_{name}" for name in left_keys]
    equal = equal_null if null_safe else operator.eq
    conditions = [
        xxhash64(*left_keys) == xxhash64(*right_keys),
        *(equal(col(left), col(right)) for left, right in zip(left_keys, right_keys)),
    ]
    renamed = dimension.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return df.join(renamed, conditions, how).drop(*right_keys)


def known_keys(
    dimension: DataFrame,
    asked: DataFrame,
    on: ColumnNames,
    keep: Callable[[DataFrame], DataFrame],
) -> KnownKeys:
    """Return the keys of ``dimension`` in the cheapest form for looking up the keys of ``asked``.

    Joining to a dimension that is too large to broadcast shuffles full rows. In that case, find
    the missing keys by shuffling only the key columns, and materialise them with ``keep``. If they
    can be broadcast, use them in place of the dimension to avoid shuffling the rows.
    """
    keys = to_name_list(on)
    dimension_keys = dimension.select(*keys)
    if fits_broadcast(dimension_keys):
        return dimension_keys
    lookup_keys = asked.select(*keys, lit(False).alias("_listed")).filter(
        all_not_null(keys)
    )
    all_keys = lookup_keys.unionByName(dimension_keys.withColumn("_listed", lit(True)))
    flagged_keys = all_keys.groupBy(*keys).agg(F.max("_listed").alias("_listed"))
    missing_keys = keep(flagged_keys.filter(~col("_listed")).select(*keys))
    return (
        AllKeysExcept(missing_keys) if fits_broadcast(missing_keys) else dimension_keys
    )


def flag_matched(
    df: DataFrame, dimension: KnownKeys, on: ColumnNames, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` marking keys found in ``dimension``, which needs unique keys."""
    if isinstance(dimension, AllKeysExcept):
        flagged = flag_matched(df, dimension.missing, on, flag_col)
        return flagged.withColumn(
            flag_col, all_not_null(to_name_list(on)) & ~col(flag_col)
        )
    flagged = lookup(
        df, dimension.select(*to_name_list(on), lit(True).alias(flag_col)), on
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def filter_matched(
    df: DataFrame, dimension: KnownKeys, on: ColumnNames, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose key is in ``dimension``. Null keys never match :class:`AllKeysExcept`."""
    if isinstance(dimension, AllKeysExcept):
        return filter_unmatched(
            df.filter(all_not_null(to_name_list(on))), dimension.missing, on
        )
    return lookup(
        df, dimension.select(*to_name_list(on)), on, "left_semi", null_safe=null_safe
    )


def filter_unmatched(
    df: DataFrame, dimension: DataFrame, on: ColumnNames, *, null_safe: bool = False
) -> DataFrame:
    """Return rows whose key is not in ``dimension``."""
    return lookup(
        df, dimension.select(*to_name_list(on)), on, "left_anti", null_safe=null_safe
    )
