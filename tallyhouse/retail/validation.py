"""Build the validation report, which reconciles stored facts with their source sales.

``FAIL`` is a reported status, not an error. Even a correct incremental load fails against the
whole fact table, which also holds earlier sales; :func:`validate_by_scope` separates these cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.totals import (
    add_sums,
    compute_exact_sums,
    merge_sums,
    row_count,
    sum_or_zero,
    sum_to_double,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.reconcile import (
    TOTAL_DECIMAL_PLACES,
    reconcile,
    aggregate_by_key,
    with_reconciliation_status,
)

_COUNTS = ("source_rows", "stored_rows", "duplicate_keys")
_TOTALS = ("source_total", "stored_total")
_REPORT_NAMES = {
    "source_rows": "source_valid_rows",
    "stored_rows": "warehouse_rows",
    "duplicate_keys": "duplicate_order_ids",
    "source_total": "source_total_sales",
    "stored_total": "warehouse_total_sales",
    "status": "status",
}


def format_report(results: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the reconciliation metrics, renamed for the report."""
    return results.select(*leading_cols, *_REPORT_NAMES).withColumnsRenamed(
        _REPORT_NAMES
    )


def validate(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile ``sales`` with the whole fact table and return a one-row report."""
    return format_report(reconcile(sales, facts, "order_id", "sales_amount"))


def validate_by_scope(
    sales: DataFrame, existing_facts: DataFrame, inserted_facts: DataFrame
) -> DataFrame:
    """Reconcile a load of ``sales`` that appended ``inserted_facts`` to ``existing_facts``.

    Each input is read and shuffled once. The report has one row per ``comparison``:

    - ``whole_table``: all stored facts; use for a full load.
    - ``batch_keys``: the stored facts for the incoming orders; fails if a correction was ignored.
    - ``new_keys``: only orders that were not already stored; use for an incremental load.
    - ``blind_append``: what appending without a key check would have stored.
    """
    sides = {"offered": sales, "before": existing_facts, "added": inserted_facts}
    # Group orders by their row count on each side, which determines the comparisons they fall in.
    order_groups = compute_exact_sums(
        aggregate_by_key(sides, "order_id", "sales_amount"),
        [f"{side}_rows" for side in sides],
        {f"{side}_total": col(f"{side}_amount") for side in sides},
        orders=row_count(),
    )
    after_load, after_blind_append = (
        (
            col("before_rows") + col(f"{side}_rows"),
            add_sums(col("before_total"), col(f"{side}_total")),
        )
        for side in ("added", "offered")
    )
    comparisons = array(
        _comparison_metrics("whole_table", lit(True), *after_load),
        _comparison_metrics("batch_keys", col("offered_rows") > 0, *after_load),
        _comparison_metrics("new_keys", col("before_rows") == 0, *after_load),
        _comparison_metrics("blind_append", lit(True), *after_blind_append),
    )
    # Add a row of nulls so that every comparison appears even when there are no orders.
    metrics = (
        union_all([order_groups, sales.sparkSession.range(0, 1, 1, 1)])
        .select(inline(comparisons))
        .groupBy("comparison")
        .agg(
            *(sum_or_zero(col(name)).alias(name) for name in _COUNTS),
            *(
                sum_to_double(merge_sums(col(name)), TOTAL_DECIMAL_PLACES).alias(name)
                for name in _TOTALS
            ),
        )
    )
    return format_report(with_reconciliation_status(metrics), "comparison")


def _comparison_metrics(
    name: str, in_scope: Column, stored_rows_per_order: Column, stored_total: Column
) -> Column:
    """Return an order group's contribution to a comparison; null metrics unless ``in_scope``."""
    order_count = when(in_scope, col("orders"))
    return struct(
        lit(name).alias("comparison"),
        (order_count * col("offered_rows")).alias("source_rows"),
        (order_count * stored_rows_per_order).alias("stored_rows"),
        when(stored_rows_per_order > 1, order_count).alias("duplicate_keys"),
        when(in_scope, col("offered_total")).alias("source_total"),
        when(in_scope, stored_total).alias("stored_total"),
    )
