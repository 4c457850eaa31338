"""Monitor the order stream for hourly data quality, late rows and overdue pending orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    hour,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.text import fold
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.merge import filter_by_batch_keys
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.retail import policy
from tallyhouse.retail.cleaning import nullify_missing, standardise_orders
from tallyhouse.retail.orders import fields_valid, is_paid
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import temporary_tables
from tallyhouse.storage.table_store import Snapshot, TableStore, Transaction
from tallyhouse.streaming.commits import commit_each_batch

HOURLY_QUALITY = "hourly_quality"
LATE_ROWS = "late_order_rows"
TIMELY_ROWS = "timely_order_rows"
PENDING_ORDERS = "pending_orders"

_ARRIVAL_WATERMARK = "arrival_clock"
_STATUS_WATERMARK = "status_clock"
_STATUS_PERIODS = "status_periods"
_WATERMARK_SCHEMA = "sent_at timestamp_ntz"


def count_hourly_quality(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``hourly_quality``. State is only one row per hour, so it is never evicted."""
    counts = (
        standardise_orders(orders)
        .groupBy(
            to_date("sent_at").alias("sent_day"), hour("sent_at").alias("sent_hour")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(~fields_valid()).alias("invalid_rows"),
            count_if(fields_valid() & ~is_paid()).alias("unpaid_rows"),
        )
    )
    store.create_tables({HOURLY_QUALITY: counts.schema.toNullable().toDDL()})

    def process_batch(hourly_counts: DataFrame, txn: Transaction) -> None:
        txn.replace(HOURLY_QUALITY, hourly_counts)

    return commit_each_batch(
        counts, store, "count_hourly_quality", process_batch
    ).outputMode("complete")


def divert_late_rows(
    orders: DataFrame, store: TableStore, allowed: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Route every row to either ``late_order_rows`` or ``timely_order_rows``.

    A row is late if any row before it, in ``seq`` order, was sent more than ``allowed`` after it.
    A Spark watermark would drop such rows, and would depend on micro-batch boundaries.
    """
    schema = f"{orders.schema.toDDL()}, seconds_behind double"
    store.create_tables(
        {LATE_ROWS: schema, TIMELY_ROWS: schema, _ARRIVAL_WATERMARK: _WATERMARK_SCHEMA}
    )
    is_late = (col("seconds_behind") > allowed.total_seconds()).eqNullSafe(True)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        watermark = greatest("front", txn.read(_ARRIVAL_WATERMARK).scalar())
        with temporary_tables(txn.spark) as materialise:
            df = with_preceding_aggregates(
                batch, [], ["seq"], maxima={"front": col("sent_at")}, keep=materialise
            )
            df = df.withColumn(
                "seconds_behind", seconds_between(col("sent_at"), watermark)
            )
            run_concurrently(
                txn.spark,
                lambda: txn.append(LATE_ROWS, df.filter(is_late)),
                lambda: txn.append(TIMELY_ROWS, df.filter(~is_late)),
                lambda: _advance_watermark(txn, _ARRIVAL_WATERMARK, batch),
            )

    return commit_each_batch(orders, store, "divert_late_rows", process_batch)


def alert_pending_orders(
    orders: DataFrame, store: TableStore, allowed: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Flag orders in ``pending_orders`` that were not settled within ``allowed`` of going pending.

    Deadlines are checked against the latest ``sent_at`` seen. A late row can move an order's
    ``pending_since`` back, making an earlier payment its settlement. Handling this needs only the
    order's first and last settlement in each period of length ``allowed``, however often it is
    resent. Each batch re-evaluates the orders that it contains or makes overdue. Read the result
    with :func:`pending_alerts`.
    """
    store.create_tables(
        {
            _STATUS_PERIODS: (
                "order_id string, period bigint, first_pending timestamp_ntz, "
                "first_settled timestamp_ntz, last_settled timestamp_ntz"
            ),
            _STATUS_WATERMARK: _WATERMARK_SCHEMA,
            PENDING_ORDERS: (
                "order_id string, pending_since timestamp_ntz, settled_at timestamp_ntz, "
                "deadline timestamp_ntz, is_alert boolean"
            ),
        }
    )
    deadline = col("pending_since") + expr(
        f"INTERVAL '{allowed.total_seconds():f}' SECOND"
    )
    is_on_time = (col("settled_at") <= deadline).eqNullSafe(True)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        already_expired = col("deadline") < txn.read(_STATUS_WATERMARK).scalar()
        with temporary_tables(txn.spark) as materialise:
            updates, watermark = run_concurrently(
                txn.spark,
                lambda: materialise(_merge_periods(_status_events(batch, allowed))),
                lambda: _advance_watermark(txn, _STATUS_WATERMARK, batch).scalar(),
            )
            expiring = txn.read_unmerged(PENDING_ORDERS).filter(
                ~already_expired & (col("deadline") < watermark)
            )
            affected_ids = materialise(
                updates.select("order_id").union(expiring.select("order_id"))
            )
            existing = txn.read_part(
                _STATUS_PERIODS,
                lambda df: filter_by_batch_keys(df, affected_ids, "order_id"),
            )
            periods = materialise(_merge_periods(union_all([existing, updates])))
            pending_orders = _pending_spans(periods).withColumns(
                {"deadline": deadline, "is_alert": ~is_on_time & (deadline < watermark)}
            )
            changed = periods.filter("is_news")
            run_concurrently(
                txn.spark,
                lambda: txn.patch(_STATUS_PERIODS, changed, ["order_id", "period"]),
                lambda: txn.patch(PENDING_ORDERS, pending_orders, "order_id"),
            )

    statuses = nullify_missing(orders, ["order_id"]).select(
        "order_id", fold(col("status")).alias("status"), "sent_at"
    )
    return commit_each_batch(statuses, store, "alert_pending_orders", process_batch)


def pending_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the orders flagged by :func:`alert_pending_orders`."""
    flagged = snapshot.read(PENDING_ORDERS).filter("is_alert")
    return flagged.select("order_id", "pending_since", "settled_at")


def _status_events(batch: DataFrame, period: timedelta) -> DataFrame:
    sent_at = col("sent_at")
    elapsed = seconds_between(lit("2000-01-01").cast("timestamp_ntz"), sent_at)
    settled_at = when(col("status").isin(*policy.SETTLED_STATUSES), sent_at)
    events = batch.dropna(subset=["order_id"]).select(
        "order_id",
        floor(elapsed / max(period, timedelta.resolution).total_seconds()).alias(
            "period"
        ),
        when(col("status") == policy.PENDING, sent_at).alias("first_pending"),
        settled_at.alias("first_settled"),
        settled_at.alias("last_settled"),
        lit(True).alias("is_news"),
    )
    return events.dropna("all", subset=["first_pending", "first_settled"])


def _merge_periods(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id", "period").agg(
        *(F.min(name).alias(name) for name in ("first_pending", "first_settled")),
        *(F.max(name).alias(name) for name in ("last_settled", "is_news")),
    )


def _pending_spans(periods: DataFrame) -> DataFrame:
    """Return when each order first went pending, if ever, and its next known settlement time."""
    pending_since = F.min("first_pending").over(Window.partitionBy("order_id"))
    settlement_times = (
        when(col(name) >= col("pending_since"), col(name))
        for name in ("first_settled", "last_settled")
    )
    return (
        periods.withColumn("pending_since", pending_since)
        .dropna(subset=["pending_since"])
        .groupBy("order_id", "pending_since")
        .agg(F.min(coalesce(*settlement_times)).alias("settled_at"))
    )


def _advance_watermark(txn: Transaction, table: str, batch: DataFrame) -> DataFrame:
    """Update and return the single-row table holding the latest ``sent_at`` seen so far."""
    timestamps = txn.read(table).union(batch.select("sent_at"))
    return txn.replace(table, timestamps.agg(F.max("sent_at").alias("sent_at")))
