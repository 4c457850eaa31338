"""Replay stored feeds through a streaming job, to backfill it or to test restarts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialise, temporary_folder

DEFAULT_BATCHES = 3


def replay(
    job: Callable[..., DataStreamWriter],
    *feeds: DataFrame,
    position: str = "seq",
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay each feed in ``batches`` batches, ordered by ``position``, and wait for the job.

    ``job`` receives one file stream per feed. Its query stops after every batch and restarts
    from its checkpoint, like a scheduled ``availableNow`` query.
    """
    spark = feeds[0].sparkSession
    batches_by_feed = run_concurrently(
        spark,
        *(partial(_split_into_batches, feed, position, batches) for feed in feeds),
    )
    with temporary_folder(spark) as folder:
        write_tasks = (
            partial(materialise, batch, folder.path(f"waiting/{feed_no}/{batch_no}"))
            for feed_no, feed_batches in enumerate(batches_by_feed)
            for batch_no, batch in enumerate(feed_batches)
        )
        run_concurrently(spark, *write_tasks)
        streams = (
            _read_file_stream(folder.create(f"inbox/{i}"), feed)
            for i, feed in enumerate(feeds)
        )
        writer = job(*streams).trigger(availableNow=True)
        for batch_no in range(batches):
            for feed_no in range(len(feeds)):
                folder.rename(
                    f"waiting/{feed_no}/{batch_no}", f"inbox/{feed_no}/{batch_no}"
                )
            writer.start().awaitTermination()


def _read_file_stream(input_dir: str, template_df: DataFrame) -> DataFrame:
    reader = template_df.sparkSession.readStream.schema(template_df.schema)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def _split_into_batches(
    feed: DataFrame, position: str, batches: int
) -> list[DataFrame]:
    """Split the whole feed into consecutive ``position`` ranges with roughly equal row counts."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = feed.agg(
        percentile_approx(position, quantiles, 100 * batches)
    ).first()[0]
    splits, remaining = [], feed
    for upper_bound in (upper_bounds or [0] * batches)[:-1]:
        splits.append(remaining.filter(col(position) <= upper_bound))
        remaining = feed.filter(col(position) > upper_bound)
    return [*splits, remaining]
