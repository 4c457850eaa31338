"""An aggregate table of sales by day and product, updated incrementally with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from tallyhouse.functions.totals import sum_or_zero
from tallyhouse.operators.merge import merge_totals
from tallyhouse.retail.schema import FACT_SALES
from tallyhouse.retail.warehouse import insert_facts
from tallyhouse.storage.table_store import TableStore

DAILY_SALES = "daily_sales"
_SCHEMA = "order_date date, product_id string, order_count bigint, units double, net_sales double"
_KEY = ("order_date", "product_id")


def summarise_daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate order count, units and net sales by day and product, excluding null dates."""
    return (
        facts.filter(col("order_date").isNotNull())
        .groupBy(*_KEY)
        .agg(
            count("*").alias("order_count"),
            sum_or_zero(col("qty")).alias("units"),
            sum_or_zero(col("sales_amount")).alias("net_sales"),
        )
    )


def build_summary(warehouse: TableStore) -> None:
    """Build the summary from the full fact table, partitioned by ``order_date``."""
    warehouse.create_tables({DAILY_SALES: _SCHEMA})
    with warehouse.transaction() as txn:
        txn.replace_partitions(
            DAILY_SALES, summarise_daily_sales(txn.read(FACT_SALES)), "order_date"
        )


def load_and_refresh(warehouse: TableStore, sales: DataFrame) -> None:
    """Insert the new facts from ``sales`` and merge them into the affected summary partitions.

    Other partitions are neither read nor written. Facts and summary are committed atomically, so
    the refresh is idempotent: a rerun finds no new facts and does not double-count.
    """
    with warehouse.transaction() as txn:
        new_facts = insert_facts(txn, sales)
        affected_dates = new_facts.agg(collect_set("order_date")).first()[0]
        if affected_dates:
            merged = merge_totals(
                txn.read(DAILY_SALES, affected_dates),
                summarise_daily_sales(new_facts),
                _KEY,
            )
            txn.replace_partitions(DAILY_SALES, merged, "order_date")
