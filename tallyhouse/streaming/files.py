"""Ingest uploaded files as they arrive, each exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.frames import union_all
from tallyhouse.retail.landed import (
    CSV_FEEDS,
    bad_files,
    is_malformed,
    malformed_records,
    read_records,
)
from tallyhouse.retail.schema import (
    CUSTOMER_FEED,
    LANDED_FILES,
    ORDER_FEED,
    PRODUCT_FEED,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.table_store import TableStore, Transaction
from tallyhouse.streaming.commits import commit_each_batch

FILE_LEDGER = "file_ledger"
BAD_FILES = "bad_files"
MALFORMED_RECORDS = "malformed_records"

_RECORD_ID_SCHEMA = "file_id bigint, record_no bigint"
_FEED_COLUMNS = {
    "orders": ORDER_FEED,
    "customers": CUSTOMER_FEED,
    "products": PRODUCT_FEED,
}


def staging_table(feed: str) -> str:
    return f"staged_{feed}"


def ingest_files(files: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append valid records to their feed's staging table, and quarantine bad files and records.

    ``file_ledger`` gets one row per file, with its validation result and stored record counts.
    """
    store.create_tables(
        {
            **{
                staging_table(feed): f"{_RECORD_ID_SCHEMA}, {ddl}"
                for feed, ddl in _FEED_COLUMNS.items()
            },
            BAD_FILES: f"{LANDED_FILES}, verdict string, missing_columns string",
            MALFORMED_RECORDS: f"{_RECORD_ID_SCHEMA}, feed string, file_name string, record string",
            FILE_LEDGER: (
                "file_id bigint, feed string, verdict string, "
                "good_records bigint, malformed_records bigint"
            ),
        }
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        records = {feed: read_records(batch, feed) for feed in _FEED_COLUMNS}
        outputs = {
            BAD_FILES: bad_files(batch),
            MALFORMED_RECORDS: malformed_records(
                *(records[feed] for feed in CSV_FEEDS)
            ),
            **{
                staging_table(feed): df.filter(~is_malformed())
                for feed, df in records.items()
            },
        }
        rejected_files, malformed, *staged = run_concurrently(
            txn.spark, *(partial(txn.append, *output) for output in outputs.items())
        )
        txn.append(
            FILE_LEDGER,
            _build_ledger(batch, rejected_files, malformed, union_all(staged)),
        )

    return commit_each_batch(files, store, "ingest_files", process_batch)


def _build_ledger(
    files: DataFrame, rejected_files: DataFrame, malformed: DataFrame, staged: DataFrame
) -> DataFrame:
    """Build one ledger row per file, counting the records that were actually stored."""
    entries = union_all(
        [
            files.select("file_id", "feed"),
            rejected_files.select("file_id", "verdict"),
            staged.select("file_id", lit(True).alias("is_good")),
            malformed.select("file_id", lit(False).alias("is_good")),
        ]
    )
    return entries.groupBy("file_id").agg(
        F.max("feed").alias("feed"),
        coalesce(F.max("verdict"), lit("ok")).alias("verdict"),
        count_if("is_good").alias("good_records"),
        count_if(~col("is_good")).alias("malformed_records"),
    )
