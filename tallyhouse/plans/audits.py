"""Sales anomaly and fact table audit jobs. See :mod:`tallyhouse.analysis.audits`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import audits
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.orders import accepted_sales


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above four times, or below a quarter of, their product's exact median."""
    return audits.find_price_outliers(
        accepted_sales(RetailData(spark, data_dir).feeds())
    )


def suspect_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales: sent within ten minutes and identical except for order id."""
    return audits.find_duplicate_sales(
        accepted_sales(RetailData(spark, data_dir).feeds())
    )


def diff_source_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are only in the feeds, only in the warehouse, or differ between the two."""
    data = RetailData(spark, data_dir)
    return audits.find_fact_mismatches(
        accepted_sales(data.feeds()), data.read("stored_sales")
    )


def audit_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all fact table violations of constraints that the warehouse does not enforce."""
    star_tables = RetailData(spark, data_dir).tables(
        "stored_sales", "stored_customers", "stored_products"
    )
    return audits.find_integrity_violations(*star_tables)
