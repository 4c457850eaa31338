"""Column profiling that covers a whole table in one scan and one pre-aggregated shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, when, zeroifnull

from tallyhouse.functions.text import strip
from tallyhouse.functions.totals import sum_or_zero
from tallyhouse.operators.frames import (
    ColumnNames,
    union_with_label,
    to_name_list,
    quoted_col,
    union_all,
)


def count_values(
    df: DataFrame, counts: Mapping[str, Column], id_cols: ColumnNames = ()
) -> DataFrame:
    """Unpivot ``df`` and compute the named ``counts`` per ``column_name`` and string ``value``.

    Columns in ``id_cols`` are not unpivoted, but the count expressions may reference them.
    """
    id_names = to_name_list(id_cols)
    value_cols = [
        quoted_col(name).cast("string").alias(name)
        for name in df.columns
        if name not in id_names
    ]
    grouped = df.unpivot(id_names, value_cols, "column_name", "value").groupBy(
        "column_name", "value"
    )
    return grouped.agg(*(count.alias(name) for name, count in counts.items()))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts and the most frequent value for each column, even if ``df`` is empty.

    Ties for ``top_value`` resolve to the smallest value by code point.
    """
    column_names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return (
        union_all([count_values(df, {"count": F.count("*")}), column_names_df])
        .groupBy("column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_or_zero(when(strip(value) != value, count)).alias("padded_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def describe_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts for every column of each named source."""
    profiles = {name: profile_columns(df) for name, df in sources.items()}
    return union_with_label("source_name", profiles).select(
        "source_name", "column_name", "row_count", "null_count", "distinct_count"
    )
