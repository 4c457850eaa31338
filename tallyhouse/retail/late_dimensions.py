"""Handle late-arriving dimensions: customers or products that arrive after their orders.

New orders are quarantined until both keys are known. For existing facts, a placeholder row is
inserted into the dimension and overwritten when the real record arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, struct, when

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import PER_DELIVERY, latest_customers, latest_products
from tallyhouse.retail.orders import Feeds, amounts, classify_feed_orders
from tallyhouse.retail.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    QUARANTINE,
    TABLE_KEYS,
)
from tallyhouse.retail.warehouse import insert_facts
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialise
from tallyhouse.storage.table_store import TableStore, Transaction

WAITING_ORDERS = "waiting_orders"

# Non-key column values for placeholder rows. These match the defaults applied during cleaning.
_PLACEHOLDER_VALUES = {
    DIM_CUSTOMER: {
        "name": None,
        "province": policy.UNKNOWN,
        "email": policy.UNKNOWN_EMAIL,
    },
    DIM_PRODUCT: {"product_name": None, "category": policy.UNKNOWN, "price": None},
}


def quarantine_orphans(feeds: Feeds, warehouse: TableStore) -> None:
    """Quarantine orders rejected only because their batch lacks their customer or product."""
    orphans = classify_feed_orders(feeds, PER_DELIVERY).filter(
        col("reject_reason").isin(policy.UNKNOWN_CUSTOMER, policy.UNKNOWN_PRODUCT)
    )
    warehouse.create_tables({WAITING_ORDERS: f"batch_date date, {QUARANTINE}"})
    with warehouse.transaction() as txn:
        quarantined = txn.read(WAITING_ORDERS)
        txn.append(
            WAITING_ORDERS,
            filter_new_rows(orphans, quarantined, ["batch_date", "order_id"]),
        )


def release_orphans(feeds: Feeds, warehouse: TableStore) -> DataFrame:
    """Atomically move quarantined orders whose keys are now known into the fact table.

    Returns all previously quarantined orders, with ``released_on`` and amounts set if released.
    An order quarantined by several batches is loaded once, from its earliest release.
    The late-arriving customers and products that released orders reference are also inserted.
    """
    with warehouse.transaction() as txn:
        quarantined = txn.read(WAITING_ORDERS)
        for table, key, feed_ids in (
            (DIM_CUSTOMER, "customer_id", feeds.customer_ids(PER_DELIVERY)),
            (DIM_PRODUCT, "product_id", feeds.product_ids(PER_DELIVERY)),
        ):
            quarantined = lookup(
                quarantined, _get_first_seen(txn.read(table), feed_ids, key, table), key
            )

        is_released = col(DIM_CUSTOMER).isNotNull() & col(DIM_PRODUCT).isNotNull()
        release_date = greatest(
            "batch_date", f"{DIM_CUSTOMER}.batch_date", f"{DIM_PRODUCT}.batch_date"
        )
        release_columns = {"released_on": release_date, **amounts()}
        outcomes = materialise(
            quarantined.withColumns(
                {
                    name: when(is_released, value)
                    for name, value in release_columns.items()
                }
            ).drop(DIM_CUSTOMER, DIM_PRODUCT)
        )
        released = outcomes.filter(col("released_on").isNotNull())
        sales = keep_first(released, "order_id", ["released_on", "batch_date"])
        run_concurrently(
            warehouse.spark,
            lambda: _insert_referenced_rows(
                txn, DIM_CUSTOMER, latest_customers(feeds.customers), released
            ),
            lambda: _insert_referenced_rows(
                txn, DIM_PRODUCT, latest_products(feeds.products), released
            ),
            lambda: insert_facts(txn, sales),
            lambda: txn.replace(
                WAITING_ORDERS, outcomes.filter(col("released_on").isNull())
            ),
        )
    return outcomes


def add_placeholders(warehouse: TableStore) -> DataFrame:
    """Insert placeholder dimension rows for unmatched fact keys so inner joins drop no facts.

    Returns the ``added_id`` of each new row, with its ``table_name`` and its ``fact_count``.
    """
    added_by_table = {}
    with warehouse.transaction() as txn:
        for table, values in _PLACEHOLDER_VALUES.items():
            key = TABLE_KEYS[table]
            fact_counts = (
                txn.read(FACT_SALES).groupBy(key).agg(count("*").alias("fact_count"))
            )
            missing_keys = materialise(
                filter_new_rows(fact_counts, txn.read(table), key)
            )
            defaults = {name: lit(value) for name, value in values.items()}
            txn.append(table, missing_keys.withColumns(defaults))
            added_by_table[table] = missing_keys.withColumnRenamed(key, "added_id")
    return union_with_label("table_name", added_by_table)


def _insert_referenced_rows(
    txn: Transaction, table: str, source: DataFrame, orders: DataFrame
) -> None:
    """Insert the ``source`` rows referenced by ``orders`` that are missing from the dimension."""
    key = TABLE_KEYS[table]
    missing_keys = filter_new_rows(orders.select(key).distinct(), txn.read(table), key)
    txn.append(table, source.join(missing_keys, key, "left_semi"))


def _get_first_seen(
    dimension: DataFrame, feed_ids: DataFrame, key: str, alias: str
) -> DataFrame:
    """Return a struct per key with its earliest ``batch_date``, null for keys in ``dimension``."""
    is_stored = bool_or(col("batch_date").isNull())
    first_seen = when(~is_stored, F.min("batch_date")).alias("batch_date")
    return (
        union_all([dimension.select(key), feed_ids])
        .groupBy(key)
        .agg(struct(first_seen).alias(alias))
    )
