"""Backfill multiple batches as if the job had run once per batch, oldest first.

Running the job in a loop would rewrite both dimensions and rescan the fact table for every
batch. Batches are validated independently, so all of them are classified in a single pass. The
final state is derived from the load rules, and each batch's report uses running totals.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, lit, when

from tallyhouse.functions.totals import (
    compute_exact_sums,
    merge_sums,
    row_count,
    sum_or_zero,
    sum_to_double,
)
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.reconcile import (
    TOTAL_DECIMAL_PLACES,
    with_reconciliation_status,
)
from tallyhouse.retail.cleaning import (
    PER_DELIVERY,
    latest_customers,
    latest_products,
    deduplicate_customers,
    deduplicate_products,
)
from tallyhouse.retail.job import REJECTS_FOLDER, REPORT_FOLDER
from tallyhouse.retail.orders import (
    Feeds,
    amount_if_accepted,
    amounts,
    classify_feed_orders,
    select_rejects,
    select_sales,
)
from tallyhouse.retail.schema import (
    CUSTOMER_FIELDS,
    FACT_SALES,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    REJECT_FIELDS,
)
from tallyhouse.retail.validation import format_report
from tallyhouse.retail.warehouse import load
from tallyhouse.session import run_concurrently
from tallyhouse.storage.exports import write_csv, write_csv_partitions, write_report
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import temporary_tables
from tallyhouse.storage.table_store import TableStore


def backfill(feeds: Feeds, warehouse: TableStore, output_dir: str) -> DataFrame:
    """Load every ``batch_date`` of the feeds and return one validation report for each.

    Rejects and reports are partitioned by ``batch_date``. A run overwrites only the partitions
    of the batches it loads.
    """
    facts_before = warehouse.read(FACT_SALES)
    with temporary_tables(warehouse.spark) as materialise_fn:
        classified = materialise_fn(
            classify_feed_orders(feeds, PER_DELIVERY).select(
                "batch_date", *REJECT_FIELDS
            )
        )
        sales = select_sales(classified)
        rejects_dir = f"{output_dir}/{REJECTS_FOLDER}"
        customers = latest_customers(feeds.customers)
        products = latest_products(feeds.products)
        earliest_sales = keep_first(sales, "order_id", ["batch_date"])
        run_concurrently(
            warehouse.spark,
            lambda: write_csv_partitions(
                select_rejects(classified), rejects_dir, "batch_date"
            ),
            lambda: load(warehouse, customers, products, earliest_sales),
        )
        metrics = [
            _delivery_dates(feeds),
            _aggregate_source_totals(classified),
            _stored(facts_before, warehouse.read(FACT_SALES), sales),
        ]
        reports = _build_cumulative_reports(union_all(metrics))
        reports = write_report(
            reports, f"{output_dir}/{REPORT_FOLDER}", by="batch_date"
        )
        _clear_stale_rejects(
            reports, classified.select(*REJECT_FIELDS).limit(0), rejects_dir
        )
    return reports


def load_sequentially(feeds: Feeds, warehouse: TableStore) -> None:
    """Produce the same tables as :func:`backfill`, but with one commit per batch.

    The feeds are still cleaned and classified in a single pass. They are materialised sorted by
    ``batch_date``, so each load can skip the row groups of other batches.
    """
    cleaned = (
        deduplicate_customers(feeds.customers, PER_DELIVERY).select(
            "batch_date", *CUSTOMER_FIELDS
        ),
        deduplicate_products(feeds.products, PER_DELIVERY).select(
            "batch_date", *PRODUCT_FIELDS
        ),
        select_sales(classify_feed_orders(feeds, PER_DELIVERY)).select(
            "batch_date", *ORDER_FIELDS
        ),
    )
    with temporary_tables(warehouse.spark) as materialise_fn:
        writes = (
            partial(materialise_fn, df.sortWithinPartitions("batch_date"))
            for df in cleaned
        )
        customers, products, orders = run_concurrently(warehouse.spark, *writes)
        tables = customers, products, orders.withColumns(amounts())
        for (batch_date,) in sorted(_delivery_dates(feeds).collect()):
            batch = (df.filter(col("batch_date") == batch_date) for df in tables)
            load(warehouse, *batch, on_disk=True)


def _clear_stale_rejects(
    reports: DataFrame, empty_rejects: DataFrame, rejects_dir: str
) -> None:
    """Clear rejects left by an earlier run for batches that now have none.

    Such a batch writes no new partition, so its old one is not overwritten.
    """
    rejects_folder = Folder(reports.sparkSession, rejects_dir)
    for (batch_date,) in (
        reports.filter(col("reject_rows") == 0).select("batch_date").collect()
    ):
        if rejects_folder.exists(partition := f"batch_date={batch_date}"):
            write_csv(empty_rejects, rejects_folder.path(partition))


def _delivery_dates(feeds: Feeds) -> DataFrame:
    all_feeds = (feeds.orders, feeds.customers, feeds.products)
    return union_all(feed.select("batch_date") for feed in all_feeds).distinct()


def _aggregate_source_totals(classified: DataFrame) -> DataFrame:
    is_rejected = col("reject_reason").isNotNull()
    return compute_exact_sums(
        classified,
        ["batch_date"],
        {"offered": amount_if_accepted()},
        reject_rows=row_count(is_rejected),
        source_rows=row_count(~is_rejected),
    )


def _stored(
    facts_before: DataFrame, facts_after: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate stored facts by the batch that inserted them.

    Pre-existing facts get a null ``batch_date``.
    """
    order_sources = [
        facts_before.select("order_id", lit(True).alias("is_older")),
        facts_after.select("order_id", lit(True).alias("is_stored"), "sales_amount"),
        sales.select("order_id", "batch_date"),
    ]
    orders = (
        union_all(order_sources)
        .groupBy("order_id")
        .agg(
            when(count("is_older") == 0, F.min("batch_date")).alias("batch_date"),
            count("is_stored").alias("copies"),
            F.sum("sales_amount").alias("amount"),
        )
    )
    return compute_exact_sums(
        orders,
        ["batch_date"],
        {"added": col("amount")},
        inserted_facts=(F.sum("copies"), F.sum),
        repeated=row_count(col("copies") > 1),
    )


def _build_cumulative_reports(metrics: DataFrame) -> DataFrame:
    count_columns = ("reject_rows", "source_rows", "inserted_facts", "repeated")
    batch_totals = metrics.groupBy("batch_date").agg(
        *(sum_or_zero(col(name)).alias(name) for name in count_columns),
        sum_to_double(merge_sums(col("offered")), TOTAL_DECIMAL_PLACES).alias(
            "source_total"
        ),
        merge_sums(col("added")).alias("added"),
    )
    # There is only one row per batch date, so an unpartitioned window is safe.
    window = Window.orderBy(asc_nulls_first("batch_date"))
    running_totals = batch_totals.withColumns(
        {
            "stored_rows": F.sum("inserted_facts").over(window),
            "duplicate_keys": F.sum("repeated").over(window),
            "stored_total": sum_to_double(
                merge_sums(col("added"), window), TOTAL_DECIMAL_PLACES
            ),
        }
    )
    reports = with_reconciliation_status(
        running_totals.filter(col("batch_date").isNotNull())
    )
    return format_report(reports, "batch_date", "reject_rows", "inserted_facts")
