"""Materialise intermediate results in the cluster's shared folder so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import cache_per_application, run_concurrently
from tallyhouse.storage.folder import OwnedFolder

# These tables are read only a few times, so dictionary encoding costs more than it saves. Small
# row groups allow parallel reads even when only a few tasks wrote the table.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
}


def shared_root(spark: SparkSession) -> str:
    """Return the shared root, ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _local_root().name
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback shared root for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for output that must outlive the application."""
    return f"{shared_root(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame, path: str | None = None, codec: str | None = None
) -> DataFrame:
    """Compute ``rows`` once, write them as Parquet to a new folder and read them back.

    This truncates lineage, enables column pruning for each consumer, and gives the optimiser
    accurate size statistics for join planning. Without a ``path``, the table is deleted when
    the application exits.
    """
    spark = rows.sparkSession
    path = path or application_folder(spark).path(uuid.uuid4().hex)
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialise` on several DataFrames concurrently."""
    actions = (functools.partial(materialise, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *actions)


def application_folder(spark: SparkSession) -> OwnedFolder:
    """Return a folder under the shared root that is deleted when the application exits."""
    return _application_folder(shared_root(spark))


@cache_per_application
def _application_folder(root: str) -> OwnedFolder:
    folder = OwnedFolder(SparkSession.active(), f"{root}/tallyhouse", "intermediate")
    folder.remove_at_exit()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[OwnedFolder]:
    """Yield a new folder under the shared root and delete it on context exit."""
    folder = OwnedFolder(spark, f"{shared_root(spark)}/tallyhouse", "temporary")
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialise` whose tables are zstd-compressed and deleted on context exit."""
    with temporary_folder(spark) as folder:
        yield lambda rows: materialise(rows, folder.path(uuid.uuid4().hex), "zstd")
