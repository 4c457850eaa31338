"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_date, nullif, struct, when
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import get_candidate_keys, filter_new_rows
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.operators.sketches import bloom_prefilter
from tallyhouse.plans import keys
from tallyhouse.retail.backfill import load_sequentially
from tallyhouse.retail.dataset import STORED_TABLES, RetailData
from tallyhouse.retail.drills import kill_and_resume
from tallyhouse.retail.job import transform
from tallyhouse.retail.monthly_export import export_months
from tallyhouse.retail.orders import accepted_sales
from tallyhouse.retail.validation import validate_by_scope
from tallyhouse.retail.warehouse import insert_facts, open_warehouse
from tallyhouse.storage.scratch import materialise, shared_root, temporary_tables
from tallyhouse.storage.table_store import TableStore
from tests.support.compare import get_final_plan, collect_sorted_rows
from tests.support.tables import customer, fact, order, product


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_final_plan(df)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(0, 60_000, 1, 16).select("id", key.cast("string").alias("key"))


def test_unused_columns_are_pruned(spark, datasets):
    plan = get_executed_plan(keys.find_orphan_keys(spark, datasets["small"]))
    assert not re.search("qty|order_date|email|pricing", plan)


def test_duplicates_are_dropped_before_shuffle(skewed):
    plan = get_executed_plan(keep_first(skewed, "key", ["id"]))
    assert re.search("Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_filter_new_rows_runs_after_dedupe_and_reuses_its_partitioning(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = spark.range(0, 5000, 2).select(col("id").cast("string").alias("key"))
    plan = get_executed_plan(
        filter_new_rows(keep_first(skewed, "key", ["id"]), existing_df, "key")
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search("Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    skewed, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    dimension = skewed.groupBy("key").agg(count("*").alias("size")).filter("size > 0")
    totals = (
        lookup(skewed, dimension, "key", how).groupBy("key").agg(F.max(struct("*")))
    )
    assert "skew=true" in get_executed_plan(totals)


def test_running_totals_split_skewed_group_into_balanced_blocks(skewed):
    ranked_df = with_preceding_aggregates(skewed, "key", ["id"], sums={"ahead": lit(1)})
    blocks = (
        skewed.sparkSession.read.parquet(*ranked_df.inputFiles())
        .groupBy("_block")
        .count()
    )
    assert max(row["count"] for row in blocks.collect()) < 1.5 * 60_000 / 8


def test_small_batch_does_not_shuffle_existing_keys(spark, configure):
    existing_df = materialise(spark.range(500_000))
    batch_df = materialise(spark.range(-5, 5, 1, 1))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        filter_new_rows(batch_df, get_candidate_keys(batch_df, existing_df, "id"), "id")
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)


def test_bloom_prefilter_has_no_false_negatives_and_is_skipped_above_max_keys(spark):
    keys = spark.range(100_000).select(nullif("id", lit(0)).cast("string").alias("key"))
    lookup_keys = keys.filter("key IS NULL OR key LIKE '%00'")
    filtered_keys = bloom_prefilter(keys, lookup_keys, "key")
    assert (
        lookup_keys.subtract(filtered_keys).isEmpty() and filtered_keys.count() < 1100
    )
    assert bloom_prefilter(keys, lookup_keys, "key", max_keys=999) is keys


def test_incremental_load_scans_orders_once_and_does_not_shuffle_history(
    spark, tables, configure
):
    data_dir = tables(
        stored_sales=[fact(f"O{i}") for i in range(100_000)],
        raw_orders=[order(f"O{i}") for i in range(99_500, 100_500)],
        raw_customers=[customer()],
        raw_products=[product()],
    )
    plans = []

    class PlanCapturingStore(TableStore):
        def write_files(self, table, df, path, partition_by):
            plans.append(get_executed_plan(df))
            super().write_files(table, df, path, partition_by)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = RetailData(spark, data_dir)
    with PlanCapturingStore(
        spark, data.copy_of_warehouse().root.uri
    ).transaction() as txn:
        assert insert_facts(txn, accepted_sales(data.feeds())).count() == 500
    (plan,) = plans
    # Sales are read from a materialised copy, and the history scan feeds the semi join directly.
    assert "qty:string" not in plan
    assert re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi((?!Exchange)[\s\S])*<order_id:string>", plan
    )


def test_validate_by_scope_scans_history_once(spark, datasets):
    facts = RetailData(spark, datasets["small"]).read("stored_sales")
    sales = spark.range(3).selectExpr("string(id) AS order_id", "1D AS sales_amount")
    assert (
        get_executed_plan(validate_by_scope(sales, facts, sales)).count("FileScan") == 1
    )


def test_export_file_count_depends_on_month_size_not_task_count(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    month = when(col("id") % 100 == 0, col("id") % 3 + 2).otherwise(1).cast("int")
    facts = spark.range(0, 100_000, 1, 20).withColumn(
        "order_date", make_date(lit(2024), month, lit(1))
    )
    export_months(facts, str(tmp_path))
    large, *small = (
        len(list(path.glob("*.csv"))) for path in sorted(tmp_path.glob("order_*"))
    )
    assert large > 2 and small == [1, 1, 1]


def test_temporary_tables_use_shared_root_and_are_cleaned_up(spark):
    with temporary_tables(spark) as write_temp_table:
        (file,) = write_temp_table(spark.range(0, 3, 1, 1)).inputFiles()
        assert urlparse(shared_root(spark)).path in file
    assert not Path(urlparse(file).path).exists()


@pytest.fixture
def large_dimensions(spark, tables, configure) -> RetailData:
    """Return a dataset with one sale, four orphan orders and dimensions too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    data_dir = tables(
        raw_orders=[
            order("sale"),
            order("sale", customer_id="stranger"),
            order("no customer", customer_id="N/A"),
            order("no product", product_id=None),
            order("odd customer", customer_id="stranger"),
            order("odd customer"),
            order("odd product", product_id="novelty"),
        ],
        raw_customers=[customer(f"C{i}") for i in range(10_000)],
        raw_products=[product(f"P{i}") for i in range(10_000)],
    )
    return RetailData(spark, data_dir)


def test_large_dimension_lookups_do_not_shuffle_sales(large_dimensions):
    sales = accepted_sales(large_dimensions.feeds(for_parsing=False))
    assert get_executed_plan(sales).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(sales, "order_id") == [("sale",)]


def test_orphans_above_broadcast_threshold_are_still_rejected(
    large_dimensions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert collect_sorted_rows(
        accepted_sales(large_dimensions.feeds()), "order_id"
    ) == [("sale",)]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write of orders or sales during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if "qty" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_resumed_load_does_not_shuffle_sales_on_any_attempt(
    spark, tables, configure, tmp_path, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    data = RetailData(spark, tables(stored_sales=[fact(f"O{i}") for i in range(3000)]))
    open_warehouse(spark, str(tmp_path))
    snapshot = kill_and_resume(spark, str(tmp_path), data.tables(*STORED_TABLES))
    assert snapshot.read("fact_sales").count() == 3000
    assert ["Exchange hashpartitioning" in plan for plan in written_plans] == [
        False
    ] * 3


@pytest.mark.parametrize("stored_count", [3, 10_000, 19_997])
def test_insert_facts_on_disk_inserts_first_sale_per_new_order(
    spark, tables, configure, stored_count
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    history = [fact(f"O{i}") for i in range(stored_count)]
    data = RetailData(spark, tables(stored_sales=history * 2))
    sales = [fact(f"O{i}") for i in range(20_000)]
    sales += [fact("O0", qty=1.0), fact("O19999", qty=1.0), fact("O19998"), fact(None)]
    incoming_df = RetailData(spark, tables(stored_sales=sales)).read("stored_sales")
    with data.copy_of_warehouse().transaction() as txn:
        inserted_df = insert_facts(
            txn, incoming_df.withColumn("seq", col("qty")), on_disk=True
        )
    expected = [(f"O{i}", 1 if i == 19_999 else 2) for i in range(stored_count, 20_000)]
    assert sorted(inserted_df.select("order_id", "qty").collect()) == sorted(expected)


def test_sequential_loads_shuffle_orders_once(large_dimensions, written_plans):
    warehouse = large_dimensions.copy_of_warehouse()
    load_sequentially(large_dimensions.feeds(for_parsing=False), warehouse)
    assert collect_sorted_rows(
        warehouse.read("fact_sales"), "order_id", "sales_amount"
    ) == [("sale", 90)]
    assert written_plans[0].count("Exchange hashpartitioning") == 1
    assert "sent_at" not in written_plans[0]


def test_job_classifies_orders_with_one_shuffle(large_dimensions, written_plans):
    classified_df = transform(large_dimensions.feeds(for_parsing=False)).orders
    assert (
        "".join([*written_plans, get_executed_plan(classified_df)]).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    assert collect_sorted_rows(classified_df, "order_id", "reject_reason") == [
        ("no customer", "unknown_customer"),
        ("no product", "unknown_product"),
        ("odd customer", "unknown_customer"),
        ("odd product", "unknown_product"),
        ("sale", None),
    ]
