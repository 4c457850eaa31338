"""Duplicate and orphan key checks. See :mod:`tallyhouse.analysis.keys`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import keys
from tallyhouse.retail.dataset import RetailData


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate business keys within each delivery of each feed."""
    return keys.count_duplicates_per_delivery(
        RetailData(spark, data_dir).feeds(for_parsing=False)
    )


def dropped_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows dropped by deduplication, classified as exact or conflicting duplicates."""
    return keys.find_dropped_duplicates(RetailData(spark, data_dir).read("raw_orders"))


def ignored_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find later payments, cancellations and corrections discarded by keep-first deduplication."""
    return keys.find_ignored_corrections(RetailData(spark, data_dir).feeds())


def flag_order_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which delivery, if any, contains each order row's customer and product."""
    return keys.classify_references(
        RetailData(spark, data_dir).feeds(for_parsing=False)
    )


def find_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order foreign keys missing from the feeds, suggesting fixes for case or padding."""
    return keys.orphan_keys(RetailData(spark, data_dir).feeds(for_parsing=False))
