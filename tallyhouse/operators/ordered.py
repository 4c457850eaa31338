"""Order-dependent aggregations that tolerate skewed groups.

A window function sends each group to one task, which becomes a straggler when a group is a large
share of the table. These operators range-partition the rows into evenly sized blocks regardless
of group, aggregate within each block, and carry one summary row across each block boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.frames import ColumnNames, to_name_list
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import task_count
from tallyhouse.storage.scratch import materialise


def with_preceding_aggregates(
    df: DataFrame,
    by: ColumnNames,
    order: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    block_count: int | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Add running sums and maxima per group, excluding the current row.

    ``order`` must be unique within a group. An empty ``by`` treats the table as one group, and
    null is a valid group key. The first row of a group gets sums of 0 and null maxima.
    ``block_count`` does not affect the result and by default is derived from the size of ``df``.
    ``keep`` materialises the sorted intermediate rows that the result is read from.
    """
    measures = {
        name: (value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
    }
    measures |= {
        name: (value, F.max, greatest) for name, value in (maxima or {}).items()
    }
    # Sorting by a hash first keeps groups together and is much cheaper than comparing long keys.
    group_cols = ["_group_hash", *to_name_list(by)]
    block_count = block_count or task_count(df)
    blocks_df = (
        df.withColumn("_group_hash", xxhash64(lit(0), *to_name_list(by)))
        .repartitionByRange(block_count, *group_cols, *order)
        .withColumn("_block", spark_partition_id())
        .repartitionById(block_count, "_block")
    )

    block_window = Window.partitionBy("_block").orderBy(*group_cols, *order)
    preceding_rows_window = (
        Window.partitionBy("_block", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Range boundaries are sampled, so materialise the blocks before reading them twice.
    partial_df = keep(
        blocks_df.select(
            "*",
            lag("_block").over(block_window).isNull().alias("_opens"),
            lead("_block").over(block_window).isNull().alias("_closes"),
            *(
                aggregate(value).over(preceding_rows_window).alias(name)
                for name, (value, aggregate, _) in measures.items()
            ),
        )
    )

    preceding_blocks_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carry_exprs = (
        aggregate(when(col("_closes"), merge(col(name), value)))
        .over(preceding_blocks_window)
        .alias(f"_carried_{name}")
        for name, (value, aggregate, merge) in measures.items()
    )
    # Only a block's first group can start in an earlier block, so broadcast one row per block.
    carry_df = (
        partial_df.filter(col("_opens") | col("_closes"))
        .select("_block", *group_cols, "_opens", *carry_exprs)
        .filter("_opens")
        .drop("_opens")
    )
    return lookup(
        partial_df, broadcast(carry_df), ["_block", *group_cols], null_safe=True
    ).select(
        *df.columns,
        *(
            merge(col(name), col(f"_carried_{name}")).alias(name)
            for name, (_, _, merge) in measures.items()
        ),
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def with_previous_row(
    df: DataFrame, by: ColumnNames, order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``value_cols``, or null."""
    return with_preceding_aggregates(
        df, by, order, maxima={"previous": struct(*order, *value_cols)}
    )


def order_statistics(
    df: DataFrame,
    by: ColumnNames,
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return ``value_count`` and the exact values at the given ascending ranks for each group.

    Each function in ``ranks`` maps the group's count of non-null values to a 1-based rank.
    Duplicate values are pre-aggregated into counts before sorting.
    """
    group_cols = to_name_list(by)
    counts_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_df = with_preceding_aggregates(
        counts_df, group_cols, [value_col], sums={"below": col("count")}
    )
    sizes_df = cumulative_df.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    if group_cols:
        cumulative_df = lookup(
            cumulative_df, sizes_df, group_cols, "inner", null_safe=True
        )
    else:
        cumulative_df = cumulative_df.withColumn("size", sizes_df.scalar())
    return cumulative_df.groupBy(*group_cols).agg(
        zeroifnull(F.max("size")).alias("value_count"),
        *(
            F.max(when(col("below") < rank_fn(col("size")), col(value_col))).alias(name)
            for name, rank_fn in ranks.items()
        ),
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function mapping a value count to the percentile's rank (nearest-rank method)."""
    return lambda value_count: ceil(value_count * percent / 100)
