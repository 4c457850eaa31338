"""Probabilistic sketches for key cardinality, frequency and membership without shuffling keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.frames import ColumnNames, aggregate_per_label, to_name_list
from tallyhouse.operators.joins import lookup

# 2^14 HyperLogLog registers: about 8 KB per sketch and a standard error of 0.8 percent.
_REGISTER_BITS = 14

# Four keys per 64-bit word, five bits each: about 0.6 percent false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
# Cap a broadcast filter at 64 MB of words. At eight keys per word, the false positive rate is
# 3 percent.
_MAX_PREFILTER_WORDS = 2**23
MAX_PREFILTER_KEYS = 8 * _MAX_PREFILTER_WORDS


def build_distinct_sketches(
    df: DataFrame, key_cols: Sequence[str], by: ColumnNames
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each key column's non-null values per group."""
    sketches = (hll_sketch_agg(key, _REGISTER_BITS).alias(key) for key in key_cols)
    return df.groupBy(*to_name_list(by)).agg(*sketches)


def estimate_distinct(
    sketches_df: DataFrame, key_cols: Sequence[str], by: ColumnNames = ()
) -> DataFrame:
    """Merge sketches into a distinct count ``estimate`` per group and ``key_name``."""
    group_cols = to_name_list(by)
    estimates = (hll_sketch_estimate(hll_union_agg(key)).alias(key) for key in key_cols)
    merged_df = sketches_df.groupBy(*group_cols).agg(*estimates)
    return merged_df.unpivot(group_cols, list(key_cols), "key_name", "estimate")


def frequent_values(df: DataFrame, key_cols: Sequence[str], one_in_n: int) -> DataFrame:
    """Return each key column's non-null values with a frequency of at least ``1 / one_in_n``.

    A frequent-items sketch never underestimates. With ten counters for each value that could
    qualify, it overestimates by at most 0.35 of the threshold.
    """
    top_k = lit(2 * one_in_n)
    max_items_tracked = lit(10 * one_in_n)
    measures = {
        key: {
            "row_count": count("*"),
            "top": call_function("approx_top_k", col(key), top_k, max_items_tracked),
        }
        for key in key_cols
    }
    candidates_df = aggregate_per_label(df, "key_name", measures).select(
        "key_name", "row_count", inline("top").alias("key_value", "estimate")
    )
    is_frequent = col("estimate") * one_in_n >= col("row_count")
    return candidates_df.filter(is_frequent & col("key_value").isNotNull()).drop(
        "row_count"
    )


def build_bloom_table(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter as a table of 64-bit words, using about two bytes per key.

    All bits for a key map to one word, so the filter can be built with an aggregation and probed
    with a join, and never has to fit on one machine.
    """
    word_count = max(1, math.ceil(df.count() / _KEYS_PER_WORD))
    return _bloom_words(df, key, word_count).withColumn("word_count", lit(word_count))


def probe_bloom_table(
    df: DataFrame, bloom_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: false if the key is definitely not in the filter, true if it may be."""
    first_row = bloom_df.select("word_count").first()
    indexed_df = df.withColumn(
        "word_no", _word_index(key, first_row.word_count if first_row else 1)
    )
    bitmask = _key_bitmask(key)
    return lookup(indexed_df, bloom_df, "word_no").select(
        *df.columns, col("word").bitwiseAND(bitmask).eqNullSafe(bitmask).alias(flag_col)
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_PREFILTER_KEYS
) -> DataFrame:
    """Keep rows whose key (including null) is in ``keys_df``, plus a few false positives.

    Broadcasts a Bloom filter of ``keys_df``, which is read twice, so ``df`` is not shuffled. If
    ``keys_df`` has more than ``max_keys`` rows, ``df`` is returned unfiltered.
    """
    key_count = keys_df.count()
    if key_count > max_keys:
        return df
    # Empty words are not stored, so use a sparse filter to minimise false positives on small sets.
    word_count = min(8 * key_count + 1, _MAX_PREFILTER_WORDS)
    bloom_df = broadcast(
        _bloom_words(keys_df, key, word_count).toDF("_word_no", "_word")
    )
    might_contain = col("_word").bitwiseAND(_key_bitmask(key)) == _key_bitmask(key)
    return df.join(
        bloom_df,
        [col("_word_no") == _word_index(key, word_count), might_contain],
        "semi",
    )


def _bloom_words(df: DataFrame, key: str, word_count: int) -> DataFrame:
    grouped = df.groupBy(_word_index(key, word_count).alias("word_no"))
    return grouped.agg(bit_or(_key_bitmask(key)).alias("word"))


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _key_bitmask(key: str) -> Column:
    digest = xxhash64(lit("bits"), key)
    positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
