"""Deduplicate rows by key, and list or count the duplicates.

All functions treat null keys as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, zeroifnull

from tallyhouse.functions.digests import hash_row
from tallyhouse.operators.frames import ColumnNames, to_name_list
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.storage.scratch import materialise


def top_n_per_group(
    df: DataFrame, by: ColumnNames, order: Sequence[Column | str], limit: int, rank: str
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in the ``rank`` column.

    Spark applies a small limit like this in every map task before the shuffle, so a group of
    any size shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_name_list(by)).orderBy(*order)
    )
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def keep_first(
    df: DataFrame, key: ColumnNames, order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order``. ``dropDuplicates`` would keep an arbitrary row."""
    return top_n_per_group(df, key, order, 1, "_copy_no").drop("_copy_no")


def find_duplicate_keys(
    df: DataFrame, key: ColumnNames, *extra_aggs: Column
) -> DataFrame:
    """Return the keys with more than one row, with their ``row_count`` and any extra aggregates."""
    key_counts = df.groupBy(*to_name_list(key)).agg(
        count("*").alias("row_count"), *extra_aggs
    )
    return key_counts.filter(col("row_count") > 1)


def find_duplicate_rows(
    df: DataFrame, key: ColumnNames, order_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return the rows :func:`keep_first` drops when ordering by the unique column ``order_col``.

    Each row includes the retained row's ``first_position``, its own ``copy_no`` (starting at 2)
    and ``is_exact``, which is true if its ``content_cols`` match those of the retained row.
    ``df`` is scanned twice, and only a hash of the content is shuffled.
    """
    keys = to_name_list(key)
    digests = df.select(*keys, order_col, hash_row(content_cols).alias("_digest"))
    originals = find_duplicate_keys(
        digests,
        keys,
        F.min(order_col).alias("first_position"),
        min_by("_digest", order_col).alias("_original"),
    )
    is_exact = col("_digest") == col("_original")
    duplicates = materialise(
        lookup(digests, materialise(originals), keys, "inner", null_safe=True)
        .filter(col(order_col) != col("first_position"))
        .select(*keys, order_col, "first_position", is_exact.alias("is_exact"))
    )
    numbered = with_preceding_aggregates(
        duplicates, "first_position", [order_col], sums={"copy_no": lit(1)}
    )
    return numbered.withColumn("copy_no", col("copy_no") + 2)


def compute_key_statistics(
    df: DataFrame, key: ColumnNames, by: ColumnNames = ()
) -> DataFrame:
    """Compute duplicate key statistics for each ``by`` group, or for the whole table.

    A key with three rows adds one to ``duplicate_keys`` and two to ``surplus_rows``.
    """
    group_cols = to_name_list(by)
    rows_per_key = col("count")
    key_counts = df.groupBy(*group_cols, *to_name_list(key)).count()
    return key_counts.groupBy(*group_cols).agg(
        zeroifnull(F.sum(rows_per_key)).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(rows_per_key > 1).alias("duplicate_keys"),
        zeroifnull(F.sum(rows_per_key - 1)).alias("surplus_rows"),
        zeroifnull(F.max(rows_per_key)).alias("max_copies"),
    )
