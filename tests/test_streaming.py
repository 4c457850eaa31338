"""Test that streaming jobs reach the same final state regardless of batch boundaries or crashes."""

import itertools
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.retail.cleaning import deduplicate_customers
from tallyhouse.retail.dataset import RetailData
from tallyhouse.storage.scratch import application_folder
from tallyhouse.storage.table_store import TableStore
from tallyhouse.streaming import commits, customers, files, monitors, orders
from tallyhouse.streaming.replay import replay
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.tables import customer, order


class CrashingStore(TableStore):
    """Store that, after `arm()`, fails each batch once before its commit and once after."""

    crashes = itertools.repeat(None)

    def arm(self) -> None:
        self.crashes = itertools.cycle(["before", "after", None])

    @contextmanager
    def transaction(self):
        crash_point = next(self.crashes)
        with super().transaction() as txn:
            yield txn
            if crash_point == "before":
                raise RuntimeError("staged crash")
        if crash_point == "after":
            raise RuntimeError("staged crash")


class Supervised:
    """Stream writer wrapper that restarts the query after each injected crash."""

    def __init__(self, writer):
        self._writer = writer

    def trigger(self, **kwargs) -> "Supervised":
        return Supervised(self._writer.trigger(**kwargs))

    def start(self):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="staged crash"):
                self._writer.start().awaitTermination()
        return self._writer.start()


def get_job_inputs(data: RetailData) -> dict:
    """Map each job to its streaming feeds and the static tables passed after the store."""
    feeds = data.feeds()
    dimensions = [deduplicate_customers(feeds.customers), feeds.product_ids()]
    return {
        orders.dedupe_orders: ([feeds.orders], []),
        orders.load_facts: ([feeds.orders], dimensions),
        orders.total_province_sales: ([feeds.orders], dimensions),
        monitors.count_hourly_quality: ([feeds.orders], []),
        monitors.divert_late_rows: ([feeds.orders], []),
        monitors.alert_pending_orders: ([feeds.orders], []),
        customers.upsert_customers: ([feeds.customers], []),
        customers.await_customers: ([feeds.orders, feeds.customers], []),
        files.ingest_files: ([data.read("landed_files")], []),
    }


@pytest.mark.parametrize(
    "job",
    [
        orders.dedupe_orders,
        orders.load_facts,
        orders.total_province_sales,
        monitors.count_hourly_quality,
        monitors.divert_late_rows,
        monitors.alert_pending_orders,
        customers.upsert_customers,
        customers.await_customers,
        files.ingest_files,
    ],
)
def test_two_batches_with_crashes_match_one_uninterrupted_batch(spark, datasets, job):
    data = RetailData(spark, datasets["awkward"])
    feeds, static_dfs = get_job_inputs(data)[job]
    position = feeds[0].columns[0]
    baseline_store = data.copy_of_warehouse()
    replay(
        lambda *streams: job(*streams, baseline_store, *static_dfs),
        *feeds,
        position=position,
        batches=1,
    )

    crashing_store = CrashingStore(spark, data.copy_of_warehouse().root.uri)

    def build_supervised_writer(*streams) -> Supervised:
        writer = job(*streams, crashing_store, *static_dfs)
        crashing_store.arm()
        return Supervised(writer)

    replay(build_supervised_writer, *feeds, position=position, batches=2)
    for table in baseline_store.snapshot().tables:
        assert_same_rows(
            crashing_store.read(table), baseline_store.read(table).collect()
        )


def test_every_row_is_routed_to_exactly_one_output(spark, datasets, tmp_path):
    raw_df = RetailData(spark, datasets["small"]).read("raw_orders")
    store = TableStore(spark, str(tmp_path))
    replay(partial(monitors.divert_late_rows, store=store), raw_df)
    late_df = store.read(monitors.LATE_ROWS)
    on_time_df = store.read(monitors.TIMELY_ROWS)
    assert 0 < late_df.count() < on_time_df.count()
    assert collect_sorted_rows(
        late_df.union(on_time_df), *raw_df.columns
    ) == collect_sorted_rows(raw_df)


class CountingStore(TableStore):
    """Store that records the row count of each write in its latest transaction."""

    def transaction(self):
        self.written = []
        return super().transaction()

    def write_files(self, table, df, path, partition_by):
        super().write_files(table, df, path, partition_by)
        self.written.append(self.spark.read.parquet(path).count())


def run_micro_batches(
    job, store: TableStore, input_dir: Path, *batches: list[DataFrame]
) -> None:
    """Run a job once per micro-batch. Each batch holds one DataFrame per input stream."""
    for feeds in batches:
        streams = []
        for i, feed in enumerate(feeds):
            feed.write.parquet(f"{input_dir}/{i}", mode="append")
            streams.append(
                store.spark.readStream.schema(feed.schema).parquet(f"{input_dir}/{i}")
            )
        job(*streams, store).trigger(availableNow=True).start().awaitTermination()


def at(hour: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hour)


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (monitors.alert_pending_orders, ["raw_orders"]),
        (monitors.divert_late_rows, ["raw_orders"]),
        (customers.upsert_customers, ["raw_customers"]),
        (customers.await_customers, ["raw_orders", "raw_customers"]),
    ],
)
def test_small_batch_does_not_rewrite_history(spark, tables, tmp_path, job, feeds):
    history_dir = tables(
        raw_orders=[
            order(f"O{i}", customer_id=f"X{i}", status="pending") for i in range(20_000)
        ],
        raw_customers=[customer(f"C{i}") for i in range(20_000)],
    )
    overrides = {"seq": 10**6, "batch_date": date(2025, 3, 1)}
    batch_dir = tables(
        raw_orders=[order("O1", **overrides)],
        raw_customers=[customer("X1", **overrides)],
    )
    store = CountingStore(
        spark, RetailData(spark, history_dir).copy_of_warehouse().root.uri
    )
    temp_tables_before = application_folder(spark).names("")
    batches = (
        RetailData(spark, data_dir).tables(*feeds)
        for data_dir in (history_dir, batch_dir)
    )
    run_micro_batches(job, store, tmp_path, *batches)
    assert 0 < sum(store.written) <= 4
    assert application_folder(spark).names("") == temp_tables_before


def test_alerts_fire_on_event_time_retract_on_late_rows_and_survive_compaction(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "COMPACT_EVERY", 2)
    store = CountingStore(spark, f"{tmp_path}/store")

    def run_and_get_alerts(*rows: tuple[str, str, float]) -> list[tuple]:
        feed = [
            order(order_id, status=status, sent_at=at(hour))
            for order_id, status, hour in rows
        ]
        feeds = RetailData(spark, tables(raw_orders=feed)).tables("raw_orders")
        run_micro_batches(monitors.alert_pending_orders, store, tmp_path, feeds)
        return collect_sorted_rows(monitors.pending_alerts(store.snapshot()))

    resends = [("hot", "paid", i / 200) for i in range(10_000)]
    assert (
        run_and_get_alerts(("slow", "pending", 0), ("hot", "pending", 20.001), *resends)
        == []
    )
    assert sum(store.written) < 10
    assert run_and_get_alerts(("other", "paid", 100)) == [("slow", at(0), None)]
    assert store.snapshot().patches(monitors.PENDING_ORDERS) == []
    assert run_and_get_alerts(("slow", "paid", 72), ("hot", "pending", -80)) == [
        ("hot", at(-80), at(0))
    ]
