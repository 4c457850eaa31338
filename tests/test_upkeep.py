"""Tests for warehouse SQL views, key deduplication and compaction."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans.upkeep import (
    compact_warehouse,
    enforce_unique_keys,
    query_warehouse_sql,
)
from tallyhouse.retail.backfill import backfill, load_sequentially
from tallyhouse.retail.dataset import RetailData
from tallyhouse.retail.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, STAR_SCHEMA
from tallyhouse.retail.warehouse import (
    insert_facts,
    register_with_auto_refresh,
    open_warehouse,
)
from tallyhouse.storage.housekeeping import Housekeeper, rows_in_files
from tallyhouse.storage.table_store import TableStore
from tests.support.compare import collect_sorted_rows
from tests.support.tables import customer, fact, order, product

MARCH = date(2025, 3, 1)


def test_existing_facts_use_updated_dimension_attributes_after_load(spark, tables):
    data_dir = tables(
        stored_sales=[fact("a"), fact("b", customer_id="C9", sales_amount=None)],
        stored_customers=[{"customer_id": "C1", "province": "Phuket"}],
        raw_orders=[order("a", qty="8"), order("c")],
        raw_customers=[customer()],
        raw_products=[product()],
    )
    assert collect_sorted_rows(query_warehouse_sql(spark, data_dir)) == [
        ("after", "Bangkok", "Pantry", 2, 180),
        ("after", "Unknown", "Pantry", 1, 0),
        ("before", "Phuket", "Unknown", 1, 90),
        ("before", "Unknown", "Unknown", 1, 0),
    ]


def test_views_refresh_only_after_commit(spark, tables, tmp_path):
    sales_df = RetailData(spark, tables(stored_sales=[fact("a")])).read("stored_sales")
    warehouse = open_warehouse(spark, str(tmp_path))
    register_with_auto_refresh(warehouse)
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        insert_facts(txn, sales_df)
        raise InterruptedError
    with warehouse.transaction() as txn:
        insert_facts(txn, sales_df)
        assert spark.table(FACT_SALES).isEmpty()
    assert collect_sorted_rows(spark.table(FACT_SALES)) == collect_sorted_rows(sales_df)


def test_deduplication_keeps_last_dimension_row_and_first_valid_fact(spark, tables):
    data_dir = tables(
        stored_sales=[fact("a")],
        raw_orders=[
            order("a", qty="9"),
            *(order("b", qty=qty) for qty in ("0", "5", "3")),
        ],
        raw_customers=[
            customer(batch_date=MARCH),
            customer(name=None),
            customer("N/A"),
        ],
        raw_products=[product(price="70"), product(price="60"), product(None)],
    )
    stored_df = enforce_unique_keys(spark, data_dir)
    assert collect_sorted_rows(
        stored_df, "table_name", "key_value", "name", "price", "qty"
    ) == [
        (DIM_CUSTOMER, "C1", None, None, None),
        (DIM_PRODUCT, "P1", None, 60, None),
        (FACT_SALES, "a", None, None, 2),
        (FACT_SALES, "b", None, None, 5),
    ]


def test_compaction_leaves_one_file_of_current_rows_per_small_table(spark, tables):
    data_dir = tables(
        stored_sales=[fact("a")],
        stored_customers=[{"customer_id": "C1"}, {"customer_id": "C2"}],
        raw_orders=[
            order("b"),
            order("b", qty="4", batch_date=MARCH),
            order("c", batch_date=MARCH),
        ],
        raw_customers=[customer(), customer(batch_date=MARCH)],
        raw_products=[product(), product(batch_date=MARCH)],
    )
    input_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    report_df = compact_warehouse(spark, data_dir)
    assert collect_sorted_rows(
        report_df.filter("files_before > 1").drop("files_before")
    ) == [
        (DIM_CUSTOMER, 2, 1, None, 2, 1),
        (DIM_PRODUCT, 1, 1, None, 1, 1),
        (FACT_SALES, 3, 2, 270, 3, 1),
    ]
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == input_contents


def test_sequential_loads_with_compaction_match_backfill(spark, datasets, tmp_path):
    data = RetailData(spark, datasets["awkward"])
    backfill_store = data.copy_of_warehouse()
    sequential_store = data.copy_of_warehouse()
    backfill(data.feeds(), backfill_store, str(tmp_path))
    housekeeper = Housekeeper(sequential_store)
    load_sequentially(data.feeds(), sequential_store)
    assert sequential_store.snapshot().version == 5 and housekeeper.tidy() == []
    for table in STAR_SCHEMA:
        assert collect_sorted_rows(
            rows_in_files(sequential_store, table)
        ) == collect_sorted_rows(backfill_store.read(table))


@pytest.fixture
def numbers(spark, tmp_path) -> TableStore:
    """Return a store with one table initialized from six small Parquet files."""
    spark.range(6, numPartitions=6).write.parquet(f"{tmp_path}/original")
    store = TableStore(spark, f"{tmp_path}/store")
    store.create_tables({"numbers": "id bigint"}, {"numbers": f"{tmp_path}/original"})
    return store


def append(store: TableStore, number: int) -> None:
    with store.transaction() as txn:
        txn.append("numbers", store.spark.range(number, number + 1, numPartitions=1))


def test_preexisting_files_are_compacted_but_not_deleted(spark, numbers, tmp_path):
    append(numbers, 6)
    housekeeper = Housekeeper(numbers)
    append(numbers, 7)
    (preexisting_folder,) = housekeeper.tidy()
    assert collect_sorted_rows(spark.read.parquet(preexisting_folder)) == [(6,)]
    assert spark.read.parquet(f"{tmp_path}/original").count() == 6
    assert len(numbers.read("numbers").inputFiles()) == 1

    version = numbers.snapshot().version
    assert (
        housekeeper.tidy() == [preexisting_folder]
        and numbers.snapshot().version == version
    )
    append(numbers, 8)
    assert collect_sorted_rows(numbers.read("numbers")) == [
        (number,) for number in range(9)
    ]


def test_files_are_not_deleted_when_compaction_commit_fails(numbers, monkeypatch):
    def fail_rename(*names: str) -> None:
        raise InterruptedError

    housekeeper = Housekeeper(numbers)
    append(numbers, 6)
    monkeypatch.setattr(numbers.root, "rename", fail_rename)
    with pytest.raises(InterruptedError):
        housekeeper.tidy()
    assert collect_sorted_rows(numbers.read("numbers")) == [
        (number,) for number in range(7)
    ]
