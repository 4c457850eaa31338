"""DataFrame size estimation and partition tuning. These affect performance only, not results."""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from tallyhouse.session import override_setting, shuffle_partitions

_MIN_BYTES_PER_TASK = 2**20
_MAX_TASKS_PER_SPLIT = 32
_SMALL_TASK_BYTES = 8 * 2**20
# Size estimates can be far too high, and even an empty shuffle partition adds overhead.
_MAX_SMALL_TASKS = 2**15
# Spark settings are session-wide, so only one thread may override them at a time.
_TASK_SETTINGS_LOCK = threading.RLock()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, as shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's initial plan would broadcast ``rows`` and avoid a shuffle join."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(rows: DataFrame) -> int:
    """Return a size-based task count: one per core or more, capped at the shuffle partitions."""
    spark = rows.sparkSession
    tasks_by_size = estimated_bytes(rows) // _MIN_BYTES_PER_TASK
    return min(
        shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, tasks_by_size),
    )


@contextmanager
def limit_task_size(
    rows: DataFrame, task_bytes: int = _SMALL_TASK_BYTES
) -> Iterator[None]:
    """Temporarily target ``task_bytes`` per task, so the task count scales with ``rows``.

    Use this when grouping by short, high-cardinality values, which take tens of times more space
    in a hash table than in the compressed files and shuffle data Spark uses to size tasks. Unlike
    ``repartition``, it preserves map-side aggregation of frequent values.
    """
    spark = rows.sparkSession
    tasks_by_size = estimated_bytes(rows) // task_bytes if rows.inputFiles() else 0
    num_partitions = max(
        shuffle_partitions(spark), min(tasks_by_size, _MAX_SMALL_TASKS)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    with _TASK_SETTINGS_LOCK, ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(override_setting(spark, key, str(value)))
        yield


def repartition_if_needed(df: DataFrame, by: str) -> DataFrame:
    """Repartition a scan by the unique column ``by`` if it would otherwise leave most cores idle.

    Cleaning costs several times more than reading, so a feed delivered as one or two files is
    worth shuffling first. A scan with enough input splits is returned unchanged.
    """
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < num_splits <= num_cores / 4:
        return df.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT), by)
    return df
