"""Exactly-once output for streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.storage.table_store import TableStore, Transaction

# Number of micro-batches between small-file compactions.
COMPACT_EVERY = 16


def commit_each_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Process each micro-batch in a single transaction that also records its batch id.

    After a crash Spark replays the unfinished batch. If the recorded id shows that it was already
    committed, the batch is skipped. The query's checkpoint is located inside the store, so that
    the two are always kept, copied or dropped together.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.last_batch(name):
                process_batch(batch, txn)
                if (batch_id + 1) % COMPACT_EVERY == 0:
                    for table in txn.tables:
                        txn.compact(table)
                txn.mark_batch(name, batch_id)
            else:
                # A stateful query saves its state only if the batch is actually computed.
                batch.write.format("noop").mode("append").save()

    checkpoint = store.root.path(f"_streams/{name}")
    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )
