"""Sketch-based approximate queries. See :mod:`tallyhouse.analysis.estimates`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import estimates
from tallyhouse.retail.dataset import RetailData
from tallyhouse.storage.scratch import materialise, scratch_path


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per delivery and overall from sketches."""
    sketches_df = estimates.build_delivery_sketches(
        RetailData(spark, data_dir).read("raw_orders")
    )
    return estimates.distinct_keys(
        materialise(sketches_df, scratch_path(spark, "key-sketches"))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, customer and product ids that appear in at least 0.1 percent of order rows."""
    return estimates.find_hot_keys(RetailData(spark, data_dir).read("raw_orders"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of order value for each category."""
    data = RetailData(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        data.read("stored_sales"), data.read("stored_products")
    )


def approx_stored_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming order ids against a stored Bloom filter; false means definitely new."""
    data = RetailData(spark, data_dir)
    bloom_df = estimates.build_order_bloom_filter(data.read("stored_sales"))
    stored_bloom_df = materialise(bloom_df, scratch_path(spark, "order-filter"))
    return estimates.probe_order_bloom_filter(data.read("raw_orders"), stored_bloom_df)
