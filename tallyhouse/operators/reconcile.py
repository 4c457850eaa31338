"""Source-to-target reconciliation using control totals."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyhouse.functions.totals import compute_exact_totals, nan_as_null, row_count
from tallyhouse.operators.dedupe import compute_key_statistics
from tallyhouse.operators.frames import (
    ColumnNames,
    to_name_list,
    combine_metrics,
    union_all,
)

TOTAL_DECIMAL_PLACES = 2


def reconcile(
    source_df: DataFrame, stored_df: DataFrame, key: ColumnNames, amount_col: str
) -> DataFrame:
    """Return one row comparing row counts and totals, with the number of duplicate stored keys.

    Counts and totals need no row-level shuffle; only the stored key column is shuffled.
    """

    def compute_control_totals(side: str, df: DataFrame) -> DataFrame:
        amounts = {f"{side}_total": col(amount_col)}
        counts = {f"{side}_rows": row_count()}
        return compute_exact_totals(df, [], amounts, TOTAL_DECIMAL_PLACES, **counts)

    metrics_df = combine_metrics(
        compute_control_totals("source", source_df),
        compute_control_totals("stored", stored_df),
        compute_key_statistics(stored_df, key).select("duplicate_keys"),
    )
    return with_reconciliation_status(metrics_df)


def with_reconciliation_status(metrics_df: DataFrame) -> DataFrame:
    """Add ``status``: PASS if row counts and totals match and keys are unique, otherwise FAIL.

    A non-finite total always fails because it would mask any difference.
    """
    is_reconciled = (
        (col("source_rows") == col("stored_rows"))
        & (col("source_total") == col("stored_total"))
        & (F.abs("stored_total") < math.inf)
        & (col("duplicate_keys") == 0)
    )
    return metrics_df.withColumn(
        "status", when(is_reconciled, "PASS").otherwise("FAIL")
    )


def aggregate_by_key(
    sides: Mapping[str, DataFrame], key: ColumnNames, amount_col: str
) -> DataFrame:
    """Return one row per key, with ``<side>_rows`` and ``<side>_amount`` for each named side.

    The result supports any number of comparisons between the sides with a single shuffle.
    """
    key_cols = to_name_list(key)
    unioned_df = union_all(
        df.select(
            *key_cols,
            nan_as_null(col(amount_col)).alias(amount_col),
            lit(i).alias("side"),
        )
        for i, df in enumerate(sides.values())
    )
    measures = []
    for i, name in enumerate(sides):
        matches_side = col("side") == i
        measures.append(count_if(matches_side).alias(f"{name}_rows"))
        measures.append(
            F.sum(when(matches_side, col(amount_col))).alias(f"{name}_amount")
        )
    return unioned_df.groupBy(*key_cols).agg(*measures)
