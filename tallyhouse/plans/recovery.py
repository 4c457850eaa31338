"""Jobs that run the recovery drills in :mod:`tallyhouse.retail.drills` on a warehouse copy."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup
from tallyhouse.retail.cleaning import deduplicate_customers, deduplicate_products
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.drills import fail_and_retry, kill_and_resume
from tallyhouse.retail.orders import Feeds, accepted_sales
from tallyhouse.retail.schema import (
    CUSTOMER_FIELDS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_FIELDS,
    FACT_SALES,
    PRODUCT_FIELDS,
)
from tallyhouse.storage.scratch import materialise_all


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill a load mid-write and mid-commit, resume it, and return facts joined to dimensions."""
    data = RetailData(spark, data_dir)
    warehouse = kill_and_resume(
        spark, data.copy_of_warehouse().root.uri, _prepare_delivery(data.feeds())
    )
    facts_df = lookup(
        warehouse.read(FACT_SALES), warehouse.read(DIM_CUSTOMER), "customer_id"
    )
    return lookup(facts_df, warehouse.read(DIM_PRODUCT), "product_id").select(
        "order_id", "sales_amount", "province", "email", "category", "price"
    )


def roll_back_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a new reader sees before a load, after a failed fact write, and after a retry."""
    data = RetailData(spark, data_dir)
    return fail_and_retry(
        spark, data.copy_of_warehouse().root.uri, _prepare_delivery(data.feeds())
    )


def _prepare_delivery(feeds: Feeds) -> list[DataFrame]:
    """Materialise the cleaned customers, products and sales once for reuse across attempts."""
    return materialise_all(
        deduplicate_customers(feeds.customers).select(*CUSTOMER_FIELDS),
        deduplicate_products(feeds.products).select(*PRODUCT_FIELDS),
        accepted_sales(feeds).select(*FACT_FIELDS),
    )
