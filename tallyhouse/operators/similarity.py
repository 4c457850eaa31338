"""An exact similarity self-join for strings within an edit distance of 1.

Two strings differ by one substitution if deleting the same position from both makes them equal,
and by one insertion if deleting a position from the longer gives the shorter. Joining on hashes
of these deletion variants therefore finds every pair without comparing dissimilar strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.functions.text import edit_distance
from tallyhouse.operators.frames import (
    ColumnNames,
    filter_without_pushdown,
    to_name_list,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.scratch import materialise

_CHUNK_LENGTH = 64
_ROWS_PER_TILE = 500


def find_one_edit_pairs(
    df: DataFrame, key: str, text_col: str, by: ColumnNames = ()
) -> DataFrame:
    """Return pairs ``key_a``, ``key_b`` in the same group with an edit distance of exactly 1.

    ``df`` must have one row per group and non-null string, and is read several times.
    """
    group_cols = to_name_list(by)
    signatures_df = _deletion_signatures(df, key, text_col, group_cols)
    left_df = signatures_df.toDF("signature", "key_a", "deleted_a")
    right_df = signatures_df.toDF("signature", "key_b", "deleted_b")
    is_substitution = (col("deleted_a") == col("deleted_b")) & (
        col("key_a") < col("key_b")
    )
    is_one_edit = when(col("deleted_a") == 0, col("deleted_b") > 0).otherwise(
        is_substitution
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to avoid a broadcast.
    candidates_df = (
        left_df.join(right_df.hint("merge"), "signature")
        .filter(is_one_edit)
        .select("key_a", "key_b")
        .distinct()
    )

    # Hashes can collide, so verify each candidate pair against the original strings.
    for side in "ab":
        details_df = df.select(
            col(key).alias(f"key_{side}"), struct(text_col, *group_cols).alias(side)
        )
        candidates_df = lookup(candidates_df, details_df, f"key_{side}", "inner")
    is_match = edit_distance(col("a")[text_col], col("b")[text_col], 1) == 1
    for name in group_cols:
        is_match &= col("a")[name].eqNullSafe(col("b")[name])
    return filter_without_pushdown(candidates_df, is_match).select("key_a", "key_b")


def _deletion_signatures(
    df: DataFrame, key: str, text_col: str, group_cols: list[str]
) -> DataFrame:
    """Hash each string once per deleted position, and once per chunk with no deletion (position 0).

    The prefix and suffix around a chunk are hashed once and reused for all its positions, which
    limits the cost of very long strings.
    """
    text = col(text_col)
    start = col("start")
    deleted_pos = col("deleted")
    chunks_df = df.withColumn(
        "start", explode(sequence(lit(0), length(text), lit(_CHUNK_LENGTH)))
    ).select(
        key,
        xxhash64(*group_cols, left(text, start)).alias("head"),
        substr(text, start + 1, lit(_CHUNK_LENGTH)).alias("chunk"),
        xxhash64(substr(text, start + _CHUNK_LENGTH)).alias("intact_tail"),
        xxhash64(substr(text, start + _CHUNK_LENGTH + 1)).alias("tail"),
    )
    intact_hash = xxhash64("head", left("chunk", lit(_CHUNK_LENGTH - 1)), "intact_tail")
    deletion_hash = xxhash64("head", overlay("chunk", lit(""), deleted_pos, 1), "tail")
    positions_df = chunks_df.withColumn(
        "deleted", explode(sequence(lit(0), length("chunk")))
    )
    return positions_df.select(
        when(deleted_pos == 0, intact_hash).otherwise(deletion_hash), key, deleted_pos
    )


def pairs_within_one_edit(
    df: DataFrame, key: str, text_col: str, by: ColumnNames = ()
) -> DataFrame:
    """Return pairs ``key_a`` < ``key_b`` in the same group with an edit ``distance`` of 0 or 1.

    The search runs on distinct strings, so duplicates do not add to its cost. Matches are then
    expanded to row pairs with a join salted by ``tile``, spreading frequent strings across tasks.
    """
    match_cols = [*to_name_list(by), text_col]
    df = materialise(df.select(key, *match_cols).filter(col(text_col).isNotNull()))
    distinct_df = materialise(
        df.groupBy(*match_cols).agg(
            F.min(key).alias("leader"), count("*").alias("copies")
        )
    )
    exact_matches_df = distinct_df.filter("copies > 1").select(
        "leader", "leader", lit(0)
    )
    matches_df = find_one_edit_pairs(distinct_df, "leader", text_col, by).withColumn(
        "distance", lit(1)
    )
    matches_df = matches_df.union(exact_matches_df).toDF(
        "leader_a", "leader_b", "distance"
    )

    salt_count = ceil(col("copies") / _ROWS_PER_TILE)
    members_df = lookup(df, distinct_df, match_cols, "inner", null_safe=True).select(
        "leader", pmod(xxhash64(key), salt_count).alias("tile"), key
    )
    salts_df = distinct_df.select(
        col("leader").alias("leader_b"),
        explode(sequence(lit(0), salt_count - 1)).alias("tile"),
    )
    left_df = lookup(
        members_df.drop("tile").toDF("leader_a", "a"), matches_df, "leader_a", "inner"
    )
    pairs_df = (
        lookup(left_df, salts_df, "leader_b", "inner")
        .repartition(shuffle_partitions(df.sparkSession), "leader_b", "tile")
        .join(
            members_df.toDF("leader_b", "tile", "b").hint("merge"), ["leader_b", "tile"]
        )
    )
    return pairs_df.filter((col("distance") == 1) | (col("a") < col("b"))).select(
        least("a", "b").alias("key_a"), greatest("a", "b").alias("key_b"), "distance"
    )
