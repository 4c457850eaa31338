"""Merge strategies for keys that exist in both the source and the target.

Both sides have one row per key, so there is no key skew. Plain joins are used so that they can
reuse the partitioning of the preceding deduplication.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyhouse.operators.frames import ColumnNames, union_with_label, to_name_list
from tallyhouse.operators.joins import filter_matched
from tallyhouse.operators.sizing import estimated_bytes, fits_broadcast
from tallyhouse.operators.sketches import bloom_prefilter

# Prefilter the target keys before a join when the target-to-source size ratio exceeds this.
_LARGE_TARGET_RATIO = 20


def upsert(target: DataFrame, source: DataFrame, key: ColumnNames) -> DataFrame:
    """Insert source rows, fully replacing target rows with the same key and keeping the rest."""
    return filter_new_rows(target, source, key).unionByName(
        source.select(*target.columns)
    )


def filter_new_rows(
    source: DataFrame, target: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return source rows whose key is not in ``target``, so existing rows take precedence."""
    keys = to_name_list(key)
    return source.join(target.select(*keys), keys, "left_anti")


def deduplicate_new_rows(
    source: DataFrame,
    target: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``filter_new_rows(deduplicate(source), target, key)`` for cheaply rescanned inputs.

    Keys may be duplicated on either side but must not be null. Only the keys are shuffled to
    classify them as new, duplicate or existing. If nearly all are new, or nearly all exist, the
    rest are broadcast to avoid shuffling full rows. ``checkpoint`` materialises the key sets.
    """
    # Compare row counts, because size estimates are unreliable after a join.
    if target.count() > _LARGE_TARGET_RATIO * source.count():
        target = bloom_prefilter(target, source, key)
    sides = {"incoming": source.select(key), "stored": target.select(key)}
    count_aggs = (count_if(col("_side") == side).alias(f"_{side}") for side in sides)
    source_count = col("_incoming")
    is_new = col("_stored") == 0
    key_counts = checkpoint(
        union_with_label("_side", sides)
        .groupBy(key)
        .agg(*count_aggs)
        .filter(source_count > 0)
    )
    is_conflict = ~is_new | (source_count > 1)
    is_duplicate = is_new & (source_count > 1)
    conditions = is_new, is_conflict, is_duplicate
    num_new, num_conflicts, num_duplicates = key_counts.agg(
        *map(count_if, conditions)
    ).first()

    filter_keys = checkpoint(
        key_counts.filter(is_new if num_new < num_conflicts else is_conflict).select(
            key
        )
    )
    if not fits_broadcast(filter_keys):
        return filter_new_rows(deduplicate(source), key_counts.filter(~is_new), key)
    if num_new < num_conflicts:
        return deduplicate(filter_matched(source, filter_keys, key))
    unique_new_rows = filter_new_rows(source, filter_keys, key)
    if not num_duplicates:
        return unique_new_rows
    duplicate_keys = checkpoint(key_counts.filter(is_duplicate).select(key))
    return unique_new_rows.unionByName(
        deduplicate(filter_matched(source, duplicate_keys, key))
    )


def is_large_target(target: DataFrame, batch: DataFrame, key: str) -> bool:
    """Return whether the target keys are too large, relative to the batch, to justify a shuffle."""
    return estimated_bytes(target.select(key)) > _LARGE_TARGET_RATIO * estimated_bytes(
        batch.select(key)
    )


def get_candidate_keys(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return a superset of the target keys that also appear in ``batch``, including null.

    Spark can broadcast only the right side of an anti join, so joining a small batch directly to
    a large target would shuffle every target key each time. Instead, a large target is only
    scanned and prefiltered with a Bloom filter of the batch keys. The batch should be cheap to
    rescan.
    """
    return _prefilter_stored(target.select(key), batch, key)


def filter_by_batch_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return target rows with a key in ``batch``, prefiltered as in :func:`get_candidate_keys`."""
    return filter_matched(
        _prefilter_stored(target, batch, key), batch.select(key).distinct(), key
    )


def _prefilter_stored(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    return (
        bloom_prefilter(target, batch, key)
        if is_large_target(target, batch, key)
        else target
    )


def merge_totals(target: DataFrame, source: DataFrame, key: ColumnNames) -> DataFrame:
    """Merge two aggregate tables by summing every non-key column."""
    keys = to_name_list(key)
    sum_aggs = (F.sum(name).alias(name) for name in target.columns if name not in keys)
    return target.unionByName(source).groupBy(*keys).agg(*sum_aggs)
