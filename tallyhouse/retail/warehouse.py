"""Load the star schema, enforcing the key constraints that Parquet cannot.

Dimensions are upserted with the latest row. Facts are insert-only: a stored order never changes.
Nothing is ever deleted, and loads are idempotent.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit

from tallyhouse.functions.totals import nan_as_null, sum_or_zero
from tallyhouse.operators.changes import count_changes
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import union_with_label, combine_metrics
from tallyhouse.operators.merge import (
    is_large_target,
    deduplicate_new_rows,
    filter_new_rows,
    upsert,
)
from tallyhouse.operators.rules import all_not_null, first_failure
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.operators.sketches import bloom_prefilter
from tallyhouse.retail.schema import (
    AMOUNTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_FIELDS,
    FACT_SALES,
    ORDER_KEYS,
    STAR_SCHEMA,
    TABLE_KEYS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import temporary_tables
from tallyhouse.storage.table_store import Snapshot, TableStore, Transaction

INSERTED = "inserted"


def open_warehouse(
    spark: SparkSession, root: str, source_paths: Mapping[str, str] | None = None
) -> TableStore:
    """Open the warehouse at ``root``, creating any missing tables.

    A new table starts empty, or as a copy of the Parquet data at its entry in ``source_paths``.
    """
    warehouse = TableStore(spark, root)
    warehouse.create_tables(STAR_SCHEMA, source_paths)
    return warehouse


def register_warehouse(spark: SparkSession, root: str) -> list[str]:
    """Register the tables at ``root`` as temporary views and return their names.

    The views are a consistent snapshot of one commit. Call this again to see later loads.
    """
    return _create_views(TableStore(spark, root).snapshot())


def register_with_auto_refresh(warehouse: TableStore) -> list[str]:
    """Like :func:`register_warehouse`, but refresh views after each commit via ``warehouse``."""
    warehouse.after_commit(_create_views)
    return _create_views(warehouse.snapshot())


def _create_views(tables: Snapshot) -> list[str]:
    for table in tables.tables:
        tables.read(table).createOrReplaceTempView(table)
    return tables.tables


def upsert_dimension(txn: Transaction, table: str, rows: DataFrame) -> DataFrame:
    """Upsert the latest row per non-null id into a dimension and return the updated table."""
    key = TABLE_KEYS[table]
    incoming = _deduplicate_by_key(rows.dropna(subset=[key]), key, desc("seq"))
    return txn.replace(table, upsert(txn.read(table), incoming, key))


def insert_facts(
    txn: Transaction, sales: DataFrame, *, on_disk: bool = False
) -> DataFrame:
    """Append the first sale of each order that has all three ids and is not already stored.

    Returns the inserted rows. Ids are checked against stored facts of all dates; otherwise an
    order with a corrected date would be duplicated. ``sales`` is computed once, and a much larger
    fact table is scanned but not shuffled. With ``on_disk``, ``sales`` may be read several times,
    which avoids shuffling the rows of a large load.
    """
    complete = sales.filter(all_not_null(ORDER_KEYS))
    deduplicate = partial(_deduplicate_by_key, key="order_id", by_seq=asc("seq"))
    existing_ids = txn.read(FACT_SALES).select("order_id")
    with temporary_tables(txn.spark) as materialise_temp:
        if on_disk and not fits_broadcast(complete):
            new_sales = deduplicate_new_rows(
                complete, existing_ids, "order_id", deduplicate, materialise_temp
            )
            return txn.append(FACT_SALES, _nullify_nan_amounts(new_sales))
        incoming = _nullify_nan_amounts(deduplicate(complete))
        if is_large_target(existing_ids, incoming, "order_id"):
            incoming = materialise_temp(incoming)
            existing_ids = bloom_prefilter(existing_ids, incoming, "order_id")
        return txn.append(
            FACT_SALES, filter_new_rows(incoming, existing_ids, "order_id")
        )


def _deduplicate_by_key(rows: DataFrame, key: str, by_seq: Column) -> DataFrame:
    """Keep the first row per key, ordered by ``by_seq``, or by value if ``seq`` is absent."""
    return keep_first(
        rows, key, [by_seq] if "seq" in rows.columns else rows.drop(key).columns
    )


def _nullify_nan_amounts(sales: DataFrame) -> DataFrame:
    """Select the fact columns, replacing NaN amounts (which overflow can produce) with null."""
    amounts = {name: nan_as_null(col(name)) for name in AMOUNTS}
    return sales.select(*FACT_FIELDS).withColumns(amounts)


def with_stored_flag(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``is_stored``: whether the order is in ``facts``. Both must have one row per order."""
    stored = facts.select("order_id", lit(True).alias("is_stored"))
    return orders.join(stored, "order_id", "left").fillna({"is_stored": False})


def with_load_outcome(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``outcome``: how :func:`insert_facts` would handle each sale, given the stored facts."""
    rules = {
        "missing_required": all_not_null(ORDER_KEYS),
        "already_stored": ~col("is_stored"),
    }
    outcome = coalesce(first_failure(rules), lit(INSERTED))
    return (
        with_stored_flag(sales, facts).withColumn("outcome", outcome).drop("is_stored")
    )


def insert_prechecked_facts(txn: Transaction, sales: DataFrame) -> DataFrame:
    """Append sales that :func:`with_load_outcome` marked ``inserted``, without rechecking keys."""
    return txn.append(
        FACT_SALES, _nullify_nan_amounts(sales.filter(col("outcome") == INSERTED))
    )


def load(
    warehouse: TableStore,
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    *,
    on_disk: bool = False,
) -> DataFrame:
    """Upsert both dimensions, then insert new facts, in one commit; return the inserted facts.

    See :func:`insert_facts` for ``on_disk``.
    """
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_dimension(txn, DIM_CUSTOMER, customers),
            lambda: upsert_dimension(txn, DIM_PRODUCT, products),
        )
        return insert_facts(txn, sales, on_disk=on_disk)


def summarise_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count each table's rows in both snapshots, and the ids inserted or changed between them.

    The fact table's row also includes ``total_sales`` as of ``after``. Files shared by both
    snapshots cannot contain changes, so their rows are only counted.
    """

    def summarise_table(table: str, key: str) -> DataFrame:
        total = sum_or_zero(col("sales_amount")) if table == FACT_SALES else lit(None)
        return combine_metrics(
            before.read(table).agg(count("*").alias("rows_before")),
            after.read(table).agg(
                count("*").alias("rows_after"), total.alias("total_sales")
            ),
            count_changes(before.read(table), after.written_since(before, table), key),
        ).select(
            "rows_before", "rows_after", "inserted_rows", "changed_rows", "total_sales"
        )

    return union_with_label(
        "table_name",
        {table: summarise_table(table, key) for table, key in TABLE_KEYS.items()},
    )
