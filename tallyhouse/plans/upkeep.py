"""Warehouse operations: SQL queries, unique key enforcement and file compaction."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.frames import union_with_label
from tallyhouse.retail.backfill import load_sequentially
from tallyhouse.retail.cleaning import (
    standardise_customers,
    standardise_orders,
    standardise_products,
    deduplicate_customers,
    deduplicate_products,
)
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.orders import accepted_sales, classify_orders, select_sales
from tallyhouse.retail.schema import TABLE_KEYS
from tallyhouse.retail.warehouse import (
    register_with_auto_refresh,
    load,
    summarise_changes,
)
from tallyhouse.storage.housekeeping import Housekeeper, rows_in_files
from tallyhouse.storage.scratch import materialise

SALES_BY_PROVINCE_AND_CATEGORY = """
SELECT coalesce(c.province, 'Unknown') AS province,
       coalesce(p.category, 'Unknown') AS category,
       count(*) AS order_count,
       zeroifnull(sum(nanvl(f.sales_amount, NULL))) AS net_sales
FROM fact_sales f
LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_product p USING (product_id)
GROUP BY 1, 2
"""

# View names are session-scoped, so this lock serialises access across threads.
_VIEW_NAMES = threading.Lock()


def query_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query sales by province and category with the same SQL before and after a load."""
    data = RetailData(spark, data_dir)
    feeds = data.feeds()
    warehouse = data.copy_of_warehouse()
    customers = deduplicate_customers(feeds.customers)
    products = deduplicate_products(feeds.products)
    with _VIEW_NAMES:
        register_with_auto_refresh(warehouse)
        before = materialise(spark.sql(SALES_BY_PROVINCE_AND_CATEGORY))
        load(warehouse, customers, products, accepted_sales(feeds))
        after = spark.sql(SALES_BY_PROVINCE_AND_CATEGORY)
    return union_with_label("phase", {"before": before, "after": after})


def enforce_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data with duplicate keys and return the three resulting tables.

    Dimensions keep the last row per key; the fact table keeps the first.
    """
    data = RetailData(spark, data_dir)
    feeds = data.feeds()
    warehouse = data.copy_of_warehouse()
    classified = classify_orders(
        standardise_orders(feeds.orders), feeds.customer_ids(), feeds.product_ids()
    )
    dimensions = standardise_customers(feeds.customers), standardise_products(
        feeds.products
    )
    load(warehouse, *dimensions, select_sales(classified))
    tables = {
        table: warehouse.read(table).withColumnRenamed(key, "key_value")
        for table, key in TABLE_KEYS.items()
    }
    return union_with_label("table_name", tables).select(
        "table_name",
        "key_value",
        *("name", "province", "email"),
        *("product_name", "category", "price"),
        *("order_date", "qty", "status", "sales_amount"),
    )


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch separately, compact the tables and report their row and file counts."""
    data = RetailData(spark, data_dir)
    warehouse = data.copy_of_warehouse()
    initial_snapshot = warehouse.snapshot()
    housekeeper = Housekeeper(warehouse)
    load_sequentially(data.feeds(), warehouse)
    files_before = {
        table: len(rows_in_files(warehouse, table).inputFiles()) for table in TABLE_KEYS
    }
    housekeeper.tidy()

    def get_file_stats(table: str) -> DataFrame:
        physical_rows = rows_in_files(warehouse, table)
        return physical_rows.agg(
            count("*").alias("rows_in_files"),
            lit(files_before[table]).cast("long").alias("files_before"),
            lit(len(physical_rows.inputFiles())).cast("long").alias("files_after"),
        )

    table_stats = summarise_changes(initial_snapshot, warehouse.snapshot()).select(
        "table_name",
        col("rows_after").alias("row_count"),
        (col("inserted_rows") + col("changed_rows")).alias("differing_rows"),
        "total_sales",
    )
    file_stats = union_with_label(
        "table_name", {table: get_file_stats(table) for table in TABLE_KEYS}
    )
    return table_stats.join(file_stats, "table_name")
