"""Compact small files and reclaim space in a table store without changing table contents."""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.session import run_concurrently
from tallyhouse.storage.folder import OwnedFolder
from tallyhouse.storage.table_store import TableStore


class Housekeeper:
    """Compacts a store and vacuums superseded folders written since this instance was created.

    Create one before a series of loads. Intermediate versions are no longer readable after
    cleanup. It never deletes folders from earlier runs or files shared with a table copy.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._written: list[OwnedFolder] = []
        store.after_commit(lambda txn: self._written.extend(txn.written))

    def tidy(self) -> list[str]:
        """Compact small files in one commit, then vacuum; return the remaining unused folders."""
        with self._store.transaction() as txn:
            if compactions := [partial(txn.compact, table) for table in txn.tables]:
                run_concurrently(txn.spark, *compactions)
        unused = set(self._store.unused_folders())
        for folder in self._written:
            if folder.uri in unused:
                folder.remove()
        self._written = [folder for folder in self._written if folder.uri not in unused]
        return self._store.unused_folders()


def rows_in_files(store: TableStore, table: str) -> DataFrame:
    """Read the rows in all of a table's retained files, both current and superseded."""
    current = store.snapshot().read_unmerged(table)
    if unused := store.unused_folders(table):
        superseded = store.spark.read.schema(current.schema).parquet(
            *unused, recursiveFileLookup=True
        )
        return current.unionByName(superseded)
    return current
