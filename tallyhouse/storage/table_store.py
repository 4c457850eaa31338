"""Parquet tables with atomic multi-table transactions.

Spark writes every change to a new folder. A small commit file then lists the folders that make
up each table, and readers follow the latest commit::

    <root>/_commits/000000000002.json
    <root>/dim_customer/load-5f1c.../part-00000.parquet
    <root>/fact_sales/load-90ab.../part-00000.parquet

Nothing is overwritten, so a load that fails at any point leaves the previous state intact and
can simply be retried. Only one writer at a time is supported.

A stream that changes a few rows of a large table writes only those, as a *patch*. Patches are
merged on read, keeping the latest row per key, until compaction merges them into the base table.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from itertools import takewhile
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.frames import ColumnNames, union_with_label, to_name_list
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.sizing import task_count
from tallyhouse.storage.folder import Folder, OwnedFolder

_COMMITS = "_commits"
_PARTITION = "part"
_CODEC = "zstd"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed while this transaction was open."""


class Snapshot:
    """All tables of a store as of one commit. Later commits do not affect it."""

    def __init__(self, store: "TableStore", version: int, state: dict):
        self.version = version
        self._store = store
        self._state = state

    @property
    def spark(self) -> SparkSession:
        return self._store.spark

    @property
    def tables(self) -> list[str]:
        return list(self._state["schemas"])

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._state["schemas"][table])

    def folders(self, table: str) -> list[str]:
        """Return a table's folders, relative to the store root or as URIs for a shallow copy."""
        return self._state["folders"][table]

    def patches(self, table: str) -> list[str]:
        """Return a table's patch folders, oldest first."""
        return self._state["patches"].get(table, {}).get("folders", [])

    def last_batch(self, stream: str) -> int:
        """Return the id of the latest micro-batch committed by ``stream``, or -1 if none."""
        return self._state["batches"].get(stream, -1)

    def read(
        self, table: str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions of one written by ``replace_partitions``."""
        folders = self.folders(table)
        if partitions is not None:
            partition_names = {f"{_PARTITION}={value}" for value in partitions}
            folders = [
                folder for folder in folders if _basename(folder) in partition_names
            ]
        df = self._read_folders(table, folders)
        if patches := self.patches(table):
            updates = self._newest(table, [], patches)
            return upsert(df, updates, self._key(table)).select(df.columns)
        return df

    def read_part(
        self, table: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``key_filter(read(table))``, filtering on the key before patches are merged."""
        if not self.patches(table):
            return key_filter(self.read(table))
        return self._newest(table, self.folders(table), self.patches(table), key_filter)

    def read_unmerged(self, table: str) -> DataFrame:
        """Scan a table and its patches without merging them, so superseded rows are included."""
        return self._read_folders(table, self.folders(table) + self.patches(table))

    def written_since(self, previous: "Snapshot", table: str) -> DataFrame:
        """Read the files added since ``previous``. Only these can hold new or changed rows.

        Falls back to the full table if it has patches in either snapshot.
        """
        if self.patches(table) or previous.patches(table):
            return self.read(table)
        previous_folders = set(previous.folders(table))
        folders = [
            folder for folder in self.folders(table) if folder not in previous_folders
        ]
        return self._read_folders(table, folders)

    def _key(self, table: str) -> list[str]:
        return self._state["patches"][table]["key"]

    def _newest(
        self,
        table: str,
        folders: list[str],
        patches: list[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        layers = (
            self._read_folders(table, paths)
            for paths in (folders, *([p] for p in patches))
        )
        df = key_filter(union_with_label("_layer", dict(enumerate(layers))))
        return keep_first(df, self._key(table), [desc("_layer")]).drop("_layer")

    def _uris(self, folders: list[str]) -> list[str]:
        return [
            path if urlparse(path).scheme else self._store.root.path(path)
            for path in folders
        ]

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = self.schema(table)
        if not folders:
            columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*columns).limit(0)
        return self.spark.read.schema(schema).parquet(*self._uris(folders))


class Transaction(Snapshot):
    """A transaction that reads its own writes. Other readers see them only after the commit.

    Different tables may be written from different threads.
    """

    def __init__(self, store: "TableStore", version: int, state: dict):
        super().__init__(store, version, state)
        self.written: list[OwnedFolder] = []

    def create(
        self, table: str, schema: StructType, copy_of: str | None = None
    ) -> None:
        """Create a table unless it exists, empty or as a copy of the Parquet data at ``copy_of``.

        The copy is shallow: it references the source files, which the store never modifies.
        """
        if table not in self.tables:
            self._state["schemas"][table] = schema.jsonValue()
            self._state["folders"][table] = (
                [Folder(self.spark, copy_of).uri] if copy_of else []
            )
        elif self.schema(table) != schema:
            raise ValueError(f"{table} exists as {self.schema(table).simpleString()}")

    def copy(self, table: str, source: Snapshot) -> None:
        """Shallow-copy a table from another store, sharing its files without modifying them."""
        self._state["schemas"][table] = source.schema(table).jsonValue()
        self._state["folders"][table] = source._uris(source.folders(table))
        self._state["patches"].pop(table, None)
        if patches := source.patches(table):
            self._set_patches(table, source._key(table), source._uris(patches))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        folder = self._write(table, df)
        self._state["folders"][table] = [*self.folders(table), folder]
        return self._read_folders(table, [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it. ``df`` may be derived from the table's current rows."""
        self._state["folders"][table] = [self._write(table, df)]
        self._state["patches"].pop(table, None)
        return self.read(table)

    def patch(self, table: str, df: DataFrame, key: ColumnNames) -> DataFrame:
        """Upsert ``df`` as a patch and return its rows. ``key`` must be unique and non-null."""
        folder = self._write(table, df)
        self._set_patches(table, to_name_list(key), [*self.patches(table), folder])
        return self._read_folders(table, [folder])

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df``, by a date or integer column."""
        # Range partitioning gives each task few partitions and splits a huge one across tasks.
        repartitioned = df.repartitionByRange(
            task_count(df), partition_by, xxhash64(*df.columns)
        )
        folder = self._write(table, repartitioned, partition_by)
        replaced = set(self._store.root.names(folder))
        retained = [
            path for path in self.folders(table) if _basename(path) not in replaced
        ]
        self._state["folders"][table] = retained + [
            f"{folder}/{name}" for name in sorted(replaced)
        ]

    def compact(self, table: str, small_bytes: int = 128 * 2**20) -> None:
        """Compact the small files left by frequent appends into files of about ``small_bytes``.

        The data is unchanged. Partitions are skipped, as is a folder of at least that size whose
        files average at least a quarter of it. Small patches are merged with each other. All
        patches are merged into the base table once they total half its size, which keeps the cost
        proportional to the changes.
        """
        if self.patches(table):
            self._compact_patches(table, small_bytes)
        candidates, total_bytes, total_files = [], 0, 0
        for folder, uri in zip(self.folders(table), self._uris(self.folders(table))):
            if _basename(folder).startswith(f"{_PARTITION}="):
                continue
            size, num_files = Folder(self.spark, uri).usage()
            if size < small_bytes * max(1, num_files / 4):
                candidates.append(folder)
                total_bytes = total_bytes + size
                total_files = total_files + num_files
        if total_files > (target_files := max(1, math.ceil(total_bytes / small_bytes))):
            merged = self._write(
                table, self._read_folders(table, candidates).coalesce(target_files)
            )
            retained = [
                folder for folder in self.folders(table) if folder not in candidates
            ]
            self._state["folders"][table] = [*retained, merged]

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Record that this commit holds the output of a stream's micro-batch."""
        self._state["batches"][stream] = batch_id

    def _compact_patches(self, table: str, small_bytes: int) -> None:
        def get_size(*folders: str) -> int:
            return sum(
                Folder(self.spark, uri).usage().size for uri in self._uris(folders)
            )

        patches = self.patches(table)
        recent = list(
            takewhile(lambda path: get_size(path) < small_bytes, reversed(patches))
        )[::-1]
        if 2 * get_size(*patches) >= get_size(*self.folders(table)):
            self.replace(table, self.read(table))
        elif len(recent) > 1:
            merged = self._write(table, self._newest(table, [], recent))
            self._set_patches(
                table, self._key(table), [*patches[: -len(recent)], merged]
            )

    def _set_patches(self, table: str, key: list[str], folders: list[str]) -> None:
        self._state["patches"][table] = {"key": key, "folders": folders}

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = OwnedFolder(self.spark, self._store.root.path(table), "load")
        self.written.append(folder)
        schema = self.schema(table)
        conformed = df.select(*schema.names).to(schema)
        self._store.write_files(table, conformed, folder.uri, partition_by)
        return f"{table}/{folder.name}"


class TableStore:
    """A transactional store for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._known_version = 0
        self._followers: list[Callable[[Transaction], None]] = []

    def create_tables(
        self, schemas: Mapping[str, str], copy_of: Mapping[str, str] | None = None
    ) -> None:
        """Create any missing tables from DDL schemas. Existing tables keep their rows."""
        with self.transaction() as txn:
            for table, ddl in schemas.items():
                txn.create(table, StructType.fromDDL(ddl), (copy_of or {}).get(table))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self._newest_version() if version is None else version
        return Snapshot(self, version, self._read_state(version))

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on exit, or roll them back if it raises."""
        version = self._newest_version()
        state = self._read_state(version)
        initial_json = json.dumps(state)
        txn = Transaction(self, version, state)
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                folder.remove()
            raise
        if json.dumps(state) != initial_json:
            self._commit(version + 1, state)
            for callback in self._followers:
                callback(txn)

    def after_commit(self, callback: Callable[[Transaction], None]) -> None:
        """Register ``callback`` to receive each transaction this instance commits from now on."""
        self._followers.append(callback)

    def write_files(
        self, table: str, df: DataFrame, path: str, partition_by: str | None
    ) -> None:
        """Write one new folder of ``table``. Override this to change how files are laid out."""
        if partition_by is None:
            df.write.parquet(path, compression=_CODEC)
        else:
            df.withColumn(_PARTITION, col(partition_by)).write.parquet(
                path, partitionBy=_PARTITION, compression=_CODEC
            )

    def unused_folders(self, *tables: str) -> list[str]:
        """List folders of ``tables`` (default: all) that the latest commit does not reference."""
        latest = self.snapshot()
        unused = []
        for table in tables or latest.tables:
            referenced = latest.folders(table) + latest.patches(table)
            used = {"/".join(folder.split("/")[:2]) for folder in referenced}
            unused += {f"{table}/{name}" for name in self.root.names(table)} - used
        return sorted(map(self.root.path, unused))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """
        stride = 1
        while stride:
            if self.root.exists(_commit_file(self._known_version + stride)):
                self._known_version += stride
                stride *= 2
            else:
                stride //= 2
        return self._known_version

    def _read_state(self, version: int) -> dict:
        empty = {"schemas": {}, "folders": {}, "patches": {}, "batches": {}}
        return (
            empty | json.loads(self.root.read_text(_commit_file(version)))
            if version
            else empty
        )

    def _commit(self, version: int, state: dict) -> None:
        temp_path = f"{_COMMITS}/_draft-{uuid.uuid4().hex}"
        self.root.write_text(temp_path, json.dumps(state, indent=1))
        try:
            self.root.rename(temp_path, _commit_file(version))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root.uri} already has version {version}"
            ) from exc


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:012d}.json"


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
