"""Helpers for reshaping and combining DataFrames."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when
from pyspark.sql.types import DataType, StructType

ColumnNames = str | Sequence[str]


def to_name_list(names: ColumnNames) -> list[str]:
    """Normalise one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes filters below projections and re-evaluates a column for each reference to it.
    Exploding a one-element or null array keeps the same rows but cannot be pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")


def union_with_label(name: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames, labelling each row with its source's key in a leading column ``name``."""
    return union_all(
        df.select(lit(label).alias(name), "*") for label, df in dfs.items()
    )


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(metric_dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def flatten(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Flatten nested structs, except those in ``keep``, into columns with dot-separated names.

    A field is null if its parent is null. Arrays are left unchanged.
    """

    def iter_leaves(column: Column, path: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType) and path not in keep:
            for field in data_type:
                yield from iter_leaves(
                    column[field.name], f"{path}.{field.name}", field.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaves(quoted_col(field.name), field.name, field.dataType)
        )
    )


def aggregate_per_label(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute each label's named aggregates in a single pass, returning one row per label.

    Unlike ``groupBy``, a row can contribute to several labels, and labels with no matching rows
    still appear in the output.
    """
    label_structs = (
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        for label, aggs in aggs_by_label.items()
    )
    return df.agg(array(*label_structs).alias("lines")).select(inline("lines"))
