"""Order jobs for a stream that arrives in ``seq`` order. Only each order's first row is kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup, flag_matched
from tallyhouse.operators.merge import merge_totals, get_candidate_keys
from tallyhouse.retail.cleaning import nullify_missing, standardise_orders
from tallyhouse.retail.orders import (
    amounts,
    fields_valid,
    is_paid,
    classify_orders,
    select_rejects,
    select_sales,
)
from tallyhouse.retail.schema import FACT_SALES, QUARANTINE, REJECT_FIELDS
from tallyhouse.retail.warehouse import insert_prechecked_facts, with_load_outcome
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import temporary_tables
from tallyhouse.storage.table_store import TableStore, Transaction
from tallyhouse.streaming.commits import commit_each_batch

FIRST_ORDER_ROWS = "first_order_rows"
ORDER_OUTCOMES = "order_outcomes"
REJECTED_ORDERS = "rejected_orders"
COUNTED_ORDERS = "counted_orders"
PROVINCE_SALES = "daily_province_sales"


def deduplicate_new_orders(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the first row of each order in the batch that is not in ``seen``.

    Streaming ``dropDuplicates`` is unsuitable because it keeps an arbitrary row within a batch.
    """
    # Previously seen ids have a null ``seq``, so they sort ahead of their duplicates in the batch.
    candidates = union_all([batch, get_candidate_keys(batch, seen, "order_id")])
    return keep_first(candidates, "order_id", [asc_nulls_first("seq")]).dropna(
        subset=["seq"]
    )


def dedupe_orders(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append the first raw row of every order that has an id to ``first_order_rows``."""
    store.create_tables({FIRST_ORDER_ROWS: orders.schema.toDDL()})

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            FIRST_ORDER_ROWS, deduplicate_new_orders(batch, txn.read(FIRST_ORDER_ROWS))
        )

    orders_with_id = nullify_missing(orders, ["order_id"]).dropna(subset=["order_id"])
    return commit_each_batch(orders_with_id, store, "dedupe_orders", process_batch)


def load_facts(
    orders: DataFrame, warehouse: TableStore, customers: DataFrame, products: DataFrame
) -> DataStreamWriter:
    """Append new sales to the fact table and rejects to ``rejected_orders``.

    ``order_outcomes`` records every order's outcome and is used to deduplicate across batches.
    """
    warehouse.create_tables(
        {ORDER_OUTCOMES: "order_id string, outcome string", REJECTED_ORDERS: QUARANTINE}
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        standardised = standardise_orders(batch)
        new_orders = deduplicate_new_orders(standardised, txn.read(ORDER_OUTCOMES))
        fact_keys = get_candidate_keys(standardised, txn.read(FACT_SALES), "order_id")
        classified = classify_orders(
            with_load_outcome(new_orders, fact_keys), customers, products
        )
        outcome = coalesce("reject_reason", "outcome").alias("outcome")
        with temporary_tables(txn.spark) as materialise:
            classified = materialise(classified.select(*REJECT_FIELDS, outcome))
            run_concurrently(
                txn.spark,
                lambda: txn.append(ORDER_OUTCOMES, classified),
                lambda: txn.append(REJECTED_ORDERS, select_rejects(classified)),
                lambda: insert_prechecked_facts(txn, select_sales(classified)),
            )

    return commit_each_batch(orders, warehouse, "load_facts", process_batch)


def total_province_sales(
    orders: DataFrame, store: TableStore, customers: DataFrame, products: DataFrame
) -> DataStreamWriter:
    """Maintain ``daily_province_sales``. A back-dated sale updates the total for its order date.

    ``counted_orders`` lists every order seen, with the amount it added, or null for a non-sale.
    """
    key_ddl = "order_date date, province string"
    store.create_tables(
        {
            COUNTED_ORDERS: f"order_id string, {key_ddl}, sales_amount double",
            PROVINCE_SALES: f"{key_ddl}, order_count bigint, net_sales double",
        }
    )
    provinces = customers.select(
        "customer_id", "province", lit(True).alias("customer_known")
    )
    is_sale = fields_valid() & is_paid() & col("customer_known") & col("product_known")
    amount = when(is_sale, amounts()["sales_amount"])

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        new_orders = deduplicate_new_orders(
            standardise_orders(batch), txn.read(COUNTED_ORDERS)
        )
        with_province = lookup(new_orders, provinces, "customer_id")
        enriched = flag_matched(with_province, products, "product_id", "product_known")
        counted = txn.append(
            COUNTED_ORDERS, enriched.withColumn("sales_amount", amount)
        )
        batch_totals = (
            counted.filter(col("sales_amount").isNotNull())
            .groupBy("order_date", "province")
            .agg(
                count("*").alias("order_count"),
                F.sum("sales_amount").alias("net_sales"),
            )
        )
        totals = merge_totals(
            txn.read(PROVINCE_SALES), batch_totals, ["order_date", "province"]
        )
        txn.replace(PROVINCE_SALES, totals)

    return commit_each_batch(orders, store, "total_province_sales", process_batch)
