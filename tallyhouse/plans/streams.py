"""Streaming jobs that replay the stored feeds in micro-batches, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.retail.cleaning import deduplicate_customers
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.policy import REJECT_REASONS
from tallyhouse.retail.schema import DIM_CUSTOMER, FACT_SALES, ORDER_FIELDS
from tallyhouse.storage.scratch import materialise_all, scratch_path
from tallyhouse.storage.table_store import TableStore
from tallyhouse.streaming import customers, files, monitors, orders
from tallyhouse.streaming.replay import replay


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into the fact table and return each order's outcome and stored amount."""
    data = RetailData(spark, data_dir)
    feeds = data.feeds()
    warehouse = data.copy_of_warehouse()
    dimensions = materialise_all(feeds.customer_ids(), feeds.product_ids())
    feed = data.read("raw_orders").select("seq", *ORDER_FIELDS)
    replay(lambda stream: orders.load_facts(stream, warehouse, *dimensions), feed)

    amount = when(~col("outcome").isin(*REJECT_REASONS), col("sales_amount"))
    snapshot = warehouse.snapshot()
    outcomes = snapshot.read(orders.ORDER_OUTCOMES).join(
        snapshot.read(FACT_SALES), "order_id", "left"
    )
    return outcomes.select("order_id", "outcome", amount.alias("sales_amount"))


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per order in a stream where duplicates may arrive months later."""
    raw = RetailData(spark, data_dir).read("raw_orders")
    store = _new_store(spark)
    feed = raw.select("order_id", "seq", "customer_id", "status")
    replay(partial(orders.dedupe_orders, store=store), feed)
    return store.read(orders.FIRST_ORDER_ROWS)


def stream_daily_province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales by order date and province from the raw order stream."""
    data = RetailData(spark, data_dir)
    feeds, store = data.feeds(), _new_store(spark)
    provinces = deduplicate_customers(feeds.customers).select("customer_id", "province")
    dimensions = materialise_all(provinces, feeds.product_ids())
    feed = data.read("raw_orders").select("seq", *ORDER_FIELDS)
    replay(lambda stream: orders.total_province_sales(stream, store, *dimensions), feed)
    return store.read(orders.PROVINCE_SALES)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and unpaid order rows by the hour they were sent."""
    raw = RetailData(spark, data_dir).read("raw_orders")
    store = _new_store(spark)
    feed = raw.drop("batch_date")
    replay(partial(monitors.count_hourly_quality, store=store), feed)
    return store.read(monitors.HOURLY_QUALITY)


def stream_flag_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that arrived more than a day late, with their lag in seconds."""
    raw = RetailData(spark, data_dir).read("raw_orders")
    store = _new_store(spark)
    feed = raw.select("seq", "order_id", "sent_at")
    replay(partial(monitors.divert_late_rows, store=store), feed)
    return store.read(monitors.LATE_ROWS).select("seq", "order_id", "seconds_behind")


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that stayed pending for more than three days."""
    raw = RetailData(spark, data_dir).read("raw_orders")
    store = _new_store(spark)
    feed = raw.select("seq", "order_id", "status", "sent_at")
    replay(partial(monitors.alert_pending_orders, store=store), feed)
    return monitors.pending_alerts(store.snapshot())


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream into the customer dimension and return it with each row's ``source_seq``."""
    data = RetailData(spark, data_dir)
    warehouse = data.copy_of_warehouse()
    replay(
        partial(customers.upsert_customers, warehouse=warehouse),
        data.read("raw_customers"),
    )
    sources = warehouse.read(customers.CUSTOMER_SOURCES).select(
        "customer_id", "source_seq"
    )
    return warehouse.read(DIM_CUSTOMER).join(sources, "customer_id", "left")


def stream_orders_await_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order row's customer was known, arrived within seven days, or did not."""
    data = RetailData(spark, data_dir)
    store = _new_store(spark)
    raw = data.tables("raw_orders", "raw_customers")
    feeds = (df.select("seq", "customer_id", "sent_at") for df in raw)
    replay(partial(customers.await_customers, store=store), *feeds)
    return customers.customer_verdicts(store.snapshot())


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files and return each file's status and accepted and rejected record counts."""
    landed_files = RetailData(spark, data_dir).read("landed_files")
    store = _new_store(spark)
    replay(partial(files.ingest_files, store=store), landed_files, position="file_id")
    return store.read(files.FILE_LEDGER)


def _new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "stream"))
