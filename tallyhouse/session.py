"""Spark session setup, with configuration, caching and concurrency helpers."""

import functools
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# These can only be set before the session starts.
_START_SETTINGS = {
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
# These defaults apply unless explicitly overridden.
_SQL_DEFAULTS = {
    # Use a shuffled hash join, avoiding a sort, when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With isolation, a streaming query recompiles all its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``.

    Results do not depend on any setting. Keep adaptive query execution enabled: it handles skewed
    join keys and broadcasts dimensions that turn out to be small at runtime.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    spark = builder.config(map={**_START_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original)


def cache_per_application(build: Callable) -> Callable:
    """Cache JVM-backed results, such as column expressions, per ``SparkContext``."""
    cached = functools.cache(lambda context, *args: build(*args))
    lock = threading.RLock()

    @functools.wraps(build)
    def wrapper(*args):
        with lock:
            return cached(SparkContext.getOrCreate(), *args)

    return wrapper


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any error is raised, so the caller can clean up safely.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
