"""Jobs on the customer stream. Their results do not depend on the order in which rows arrive."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merge import filter_by_batch_keys
from tallyhouse.retail.cleaning import latest_customers, nullify_missing
from tallyhouse.retail.schema import DIM_CUSTOMER
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import temporary_tables
from tallyhouse.storage.table_store import Snapshot, TableStore, Transaction
from tallyhouse.streaming.commits import commit_each_batch

CUSTOMER_SOURCES = "dim_customer_sources"

_FIRST_SEEN = "customer_first_seen"
_VERDICTS = "customer_verdicts"


def upsert_customers(customers: DataFrame, warehouse: TableStore) -> DataStreamWriter:
    """Upsert into ``dim_customer``, keeping each customer's first row of its latest ``batch_date``.

    ``dim_customer_sources`` tracks each customer's source row, so a stale row that arrives out of
    order is ignored.
    """
    warehouse.create_tables(
        {CUSTOMER_SOURCES: "customer_id string, source_date date, source_seq bigint"}
    )
    should_upsert = (
        col("source_seq").isNull()
        | (col("batch_date") > col("source_date"))
        | ((col("batch_date") == col("source_date")) & (col("seq") < col("source_seq")))
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        with temporary_tables(txn.spark) as materialise:
            incoming = materialise(
                latest_customers(batch).dropna(subset=["customer_id"])
            )
            sources = txn.read_part(CUSTOMER_SOURCES, _batch_customer_filter(incoming))
            updates = incoming.join(sources, "customer_id", "left").filter(
                should_upsert
            )
            new_sources = updates.select("customer_id", "batch_date", "seq").toDF(
                *sources.columns
            )
            changed = txn.patch(CUSTOMER_SOURCES, new_sources, "customer_id")
            txn.patch(
                DIM_CUSTOMER,
                incoming.join(changed, "customer_id", "semi"),
                "customer_id",
            )

    return commit_each_batch(customers, warehouse, "upsert_customers", process_batch)


def await_customers(
    orders: DataFrame,
    customers: DataFrame,
    store: TableStore,
    allowed: timedelta = timedelta(days=7),
) -> DataStreamWriter:
    """Classify each order row as ``known``, ``waited`` or ``unknown`` by its customer's arrival.

    A late customer row can only move ``first_seen`` earlier, so ``known`` is final. Each batch
    classifies its own orders and re-evaluates the unresolved orders of customers whose
    ``first_seen`` changed. Read the result with :func:`customer_verdicts`.
    """
    store.create_tables(
        {
            _FIRST_SEEN: "customer_id string, first_seen timestamp_ntz",
            _VERDICTS: (
                "seq bigint, customer_id string, sent_at timestamp_ntz, "
                "outcome string, wait_seconds double"
            ),
        }
    )
    order_columns = ["seq", "customer_id", "sent_at"]
    delay = seconds_between(col("sent_at"), col("first_seen"))
    is_on_time = delay <= allowed.total_seconds()
    outcome_columns = {
        "outcome": when(delay <= 0, "known")
        .when(is_on_time, "waited")
        .otherwise("unknown"),
        "wait_seconds": when(is_on_time, greatest(delay, lit(0.0))),
    }

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        with temporary_tables(txn.spark) as materialise:
            batch_customers = materialise(
                batch.dropna(subset=["customer_id"])
                .groupBy("customer_id")
                .agg(F.min("first_seen").alias("listed_at"))
            )
            earliest = least("first_seen", "listed_at")
            existing = txn.read_part(
                _FIRST_SEEN, _batch_customer_filter(batch_customers)
            )
            first_seen = materialise(
                batch_customers.join(existing, "customer_id", "left").select(
                    "customer_id",
                    earliest.alias("first_seen"),
                    (~earliest.eqNullSafe(col("first_seen"))).alias("has_moved"),
                )
            )
            changed = first_seen.filter("has_moved")
            unresolved = txn.read_unmerged(_VERDICTS).filter(col("outcome") != "known")
            affected = (
                _batch_customer_filter(changed)(unresolved)
                .select(*order_columns)
                .distinct()
            )
            to_classify = affected.union(
                batch.dropna(subset=["seq"]).select(*order_columns)
            )
            outcomes = lookup(to_classify, first_seen, "customer_id").withColumns(
                outcome_columns
            )
            run_concurrently(
                txn.spark,
                lambda: txn.patch(_FIRST_SEEN, changed, "customer_id"),
                lambda: txn.patch(_VERDICTS, outcomes, "seq"),
            )

    events = union_all(
        [
            orders.select(*order_columns),
            customers.select("customer_id", col("sent_at").alias("first_seen")),
        ]
    )
    return commit_each_batch(
        nullify_missing(events, ["customer_id"]),
        store,
        "await_customers",
        process_batch,
    )


def customer_verdicts(snapshot: Snapshot) -> DataFrame:
    """Return the current :func:`await_customers` outcome for every order row."""
    return snapshot.read(_VERDICTS).select("seq", "outcome", "wait_seconds")


def _batch_customer_filter(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return lambda df: filter_by_batch_keys(df, batch, "customer_id")
