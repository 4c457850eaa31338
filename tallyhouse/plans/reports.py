"""Sales reports on the warehouse tables. See :mod:`tallyhouse.analysis.reports`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import reports
from tallyhouse.retail.dataset import RetailData


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, distinct customers and amounts by month, province and category."""
    star_tables = RetailData(spark, data_dir).tables(
        "stored_sales", "stored_customers", "stored_products"
    )
    return reports.sales_cube(*star_tables)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per province, with rolling 7-day and month-to-date metrics."""
    data = RetailData(spark, data_dir)
    return reports.compute_daily_trend(
        data.read("stored_sales"), data.read("stored_customers")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    data = RetailData(spark, data_dir)
    return reports.rank_best_sellers(
        data.read("stored_sales"), data.read("stored_products")
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and spend (RFM) per customer, with a spend score from 1 to 5."""
    data = RetailData(spark, data_dir)
    return reports.compute_customer_rfm(
        data.read("stored_sales"), data.read("stored_customers")
    )


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue and discount amounts by category and discount band."""
    data = RetailData(spark, data_dir)
    return reports.summarise_discount_bands(
        data.read("stored_sales"), data.read("stored_products")
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ABC class to each product with sales, based on cumulative share of net sales."""
    return reports.classify_products_by_revenue(
        RetailData(spark, data_dir).read("stored_sales")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return reports.compute_cohort_retention(
        RetailData(spark, data_dir).read("stored_sales")
    )
