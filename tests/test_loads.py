"""Tests for the tables and files that load jobs write, in addition to the rows they return."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.retail.backfill import backfill
from tallyhouse.retail.daily_summary import DAILY_SALES, build_summary, load_and_refresh
from tallyhouse.retail.dataset import STORED_TABLES, RetailData
from tallyhouse.retail.drills import kill_and_resume
from tallyhouse.retail.job import publish, transform
from tallyhouse.retail.late_dimensions import (
    WAITING_ORDERS,
    add_placeholders,
    quarantine_orphans,
    release_orphans,
)
from tallyhouse.retail.monthly_export import export_months
from tallyhouse.retail.orders import Feeds, accepted_sales
from tallyhouse.retail.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, STAR_SCHEMA
from tallyhouse.retail.warehouse import load, open_warehouse
from tests.support.compare import read_csv_folder, collect_sorted_rows
from tests.support.tables import customer, fact, order, product

FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (2, 3, 4))


def test_backfill_matches_sequential_batch_runs(spark, datasets, tmp_path):
    data = RetailData(spark, datasets["awkward"])
    feeds = data.feeds()
    backfilled = data.copy_of_warehouse()
    sequential = data.copy_of_warehouse()
    reports = collect_sorted_rows(backfill(feeds, backfilled, f"{tmp_path}/all"))
    assert len(reports) == 4

    for day, reject_rows, inserted_facts, *report in reports:
        feed_dfs = (feeds.orders, feeds.customers, feeds.products)
        batch = Feeds(*(feed.filter(col("batch_date") == day) for feed in feed_dfs))
        facts_before = sequential.read(FACT_SALES).count()
        expected = publish(transform(batch), sequential, f"{tmp_path}/one").first()
        assert (report, inserted_facts) == (
            list(expected),
            expected.warehouse_rows - facts_before,
        )

        rejects = read_csv_folder(tmp_path / f"all/rejects/batch_date={day}")
        assert len(rejects) == reject_rows
        assert sorted(map(str, rejects)) == sorted(
            map(str, read_csv_folder(tmp_path / "one/rejects"))
        )
    for table in STAR_SCHEMA:
        assert collect_sorted_rows(backfilled.read(table)) == collect_sorted_rows(
            sequential.read(table)
        )


def test_backfill_rerun_overwrites_only_its_own_batch_partitions(
    spark, tables, tmp_path
):
    warehouse = open_warehouse(spark, f"{tmp_path}/warehouse")
    original_dir = tables(raw_orders=[order("a"), order("b", batch_date=MARCH)])
    corrected_dir = tables(
        raw_orders=[order("a")], raw_customers=[customer()], raw_products=[product()]
    )
    reports = [
        backfill(RetailData(spark, data_dir).feeds(), warehouse, str(tmp_path))
        for data_dir in (original_dir, corrected_dir)
    ]
    rejects = (
        read_csv_folder(tmp_path / f"rejects/batch_date={day}")
        for day in (FEBRUARY, MARCH)
    )
    assert [[row["order_id"] for row in rows] for rows in rejects] == [[], ["b"]]
    saved_reports = spark.read.json(f"{tmp_path}/validation")
    assert collect_sorted_rows(saved_reports, "batch_date", "reject_rows") == [
        (FEBRUARY, 0),
        (MARCH, 1),
    ]
    assert collect_sorted_rows(reports[0], "batch_date", "reject_rows") == [
        (FEBRUARY, 1),
        (MARCH, 1),
    ]


def test_load_deduplicates_keys_within_batch(spark, tables, tmp_path):
    data_dir = tables(
        stored_customers=[{"customer_id": "C1", "name": name} for name in "ba"],
        stored_products=[{"product_id": "P1"}] * 2,
        stored_sales=[fact("a", qty=qty) for qty in (1.0, 3.0)],
    )
    customers, products, sales = RetailData(spark, data_dir).tables(*STORED_TABLES)
    warehouse = open_warehouse(spark, str(tmp_path))
    load(warehouse, customers, products, sales.withColumn("seq", -col("qty")))
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "name") == [("a",)]
    assert warehouse.read(DIM_PRODUCT).count() == 1
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "qty") == [(3,)]


def test_interrupted_loads_leave_uncommitted_files_invisible_to_readers(
    spark, tables, tmp_path
):
    data_dir = tables(
        stored_customers=[{"customer_id": f"C{i}"} for i in range(20)],
        stored_sales=[fact(f"O{i}") for i in range(20)],
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    snapshot = kill_and_resume(
        spark, str(tmp_path), RetailData(spark, data_dir).tables(*STORED_TABLES)
    )

    def count_uncommitted_rows(table: str) -> list[int]:
        folders = (path for path in warehouse.unused_folders() if f"/{table}/" in path)
        return sorted(spark.read.parquet(folder).count() for folder in folders)

    assert [0 < count < 20 for count in count_uncommitted_rows(DIM_CUSTOMER)] == [
        True,
        False,
        False,
    ]
    assert [0 < count < 20 for count in count_uncommitted_rows(FACT_SALES)] == [
        True,
        False,
    ]
    assert len(list(tmp_path.glob("_commits/_draft-*"))) == 1
    assert snapshot.version == 2
    assert (
        snapshot.read(DIM_CUSTOMER).count() == snapshot.read(FACT_SALES).count() == 20
    )


def test_released_orders_load_once_and_orphans_stay_quarantined(spark, tables):
    data_dir = tables(
        raw_orders=[
            order("late", batch_date=MARCH, qty="4"),
            order("late", batch_date=FEBRUARY),
            order("never", customer_id="C9"),
        ],
        raw_customers=[customer(batch_date=APRIL)],
        stored_products=[{"product_id": "P1"}],
    )
    data = RetailData(spark, data_dir)
    warehouse = data.copy_of_warehouse()
    for _ in range(2):
        quarantine_orphans(data.feeds(), warehouse)
        release_orphans(data.feeds(), warehouse)
        assert collect_sorted_rows(
            warehouse.read(FACT_SALES), "order_id", "sales_amount"
        ) == [("late", 90)]
        assert collect_sorted_rows(warehouse.read(WAITING_ORDERS), "order_id") == [
            ("never",)
        ]
        assert collect_sorted_rows(
            warehouse.read(DIM_CUSTOMER), "customer_id", "name"
        ) == [("C1", "Ada Test")]
        assert collect_sorted_rows(warehouse.read(DIM_PRODUCT)) == [
            ("P1", None, None, None)
        ]


def test_placeholders_are_added_once_and_replaced_by_late_arriving_rows(spark, tables):
    data_dir = tables(
        stored_sales=[fact("a"), fact("b"), fact("c", customer_id="C2")],
        stored_customers=[{"customer_id": "C2", "name": "Kept"}],
        raw_products=[product()],
    )
    data = RetailData(spark, data_dir)
    warehouse = data.copy_of_warehouse()
    placeholders = collect_sorted_rows(add_placeholders(warehouse))
    assert placeholders == [(DIM_CUSTOMER, "C1", 2), (DIM_PRODUCT, "P1", 3)]
    assert add_placeholders(warehouse).isEmpty()

    batch = transform(data.feeds())
    load(warehouse, batch.customers, batch.products, batch.sales)
    assert collect_sorted_rows(warehouse.read(DIM_PRODUCT)) == [
        ("P1", "Jam", "Pantry", 50)
    ]
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER)) == [
        ("C1", None, "Unknown", "unknown@example.com"),
        ("C2", "Kept", None, None),
    ]


def test_refresh_rewrites_only_affected_days_without_double_counting(spark, tables):
    unchanged_day = date(2024, 6, 1)
    updated_day = date(2024, 6, 2)
    data_dir = tables(
        stored_sales=[
            fact("a", order_date=unchanged_day),
            fact("b", order_date=updated_day),
        ],
        raw_orders=[
            order("a", order_date=str(unchanged_day)),
            order("c", order_date=str(updated_day)),
        ],
        raw_customers=[customer()],
        raw_products=[product()],
    )
    data = RetailData(spark, data_dir)
    warehouse = data.copy_of_warehouse()
    build_summary(warehouse)
    files_before = warehouse.snapshot().read(DAILY_SALES, [unchanged_day]).inputFiles()
    for _ in range(2):
        load_and_refresh(warehouse, accepted_sales(data.feeds()))
        summary = collect_sorted_rows(warehouse.read(DAILY_SALES))
        assert summary == [
            (unchanged_day, "P1", 1, 2, 90),
            (updated_day, "P1", 2, 4, 180),
        ]
    assert (
        warehouse.snapshot().read(DAILY_SALES, [unchanged_day]).inputFiles()
        == files_before
        != []
    )


@pytest.mark.parametrize("amount", [0.1 + 0.2, 1e-7, 1.5e22])
def test_reexporting_month_preserves_other_partitions(spark, tables, tmp_path, amount):
    rows = [
        fact("june", sales_amount=amount),
        fact("july", order_date=date(2024, 7, 1), qty=None),
    ]
    facts = RetailData(spark, tables(stored_sales=rows)).read("stored_sales")
    export_months(facts, str(tmp_path))
    june_dir = tmp_path / "order_month=2024-06"
    july_dir = tmp_path / "order_month=2024-07"
    june_files = set(june_dir.iterdir())
    july_files = set(july_dir.iterdir())

    export_months(facts.filter("order_id = 'july'"), str(tmp_path))
    assert (
        set(june_dir.iterdir()) == june_files
        and not set(july_dir.iterdir()) & july_files
    )
    assert [float(row["sales_amount"]) for row in read_csv_folder(june_dir)] == [amount]
    (exported,) = read_csv_folder(july_dir)
    assert (exported["order_date"], exported["qty"]) == ("2024-07-01", "")
