"""Build a suffix array with longest common prefixes (LCP) over id sequences using DataFrames.

Ranks are refined by prefix doubling (Manber and Myers, 1993). A sequence is excluded from further
iterations once its suffixes are fully ranked, so later passes are small. Only distinct rank pairs
are sorted, and the largest group that any task processes is one document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_previous_row

POSITION_COLUMNS = ("doc_id", "position")


def rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Rank the suffix at each ``doc_id`` and ``position`` in a table of ``symbol`` ids (longs).

    A suffix ends at the next gap in its document's positions. Each row gets a ``length`` and a
    ``ranks`` array, whose element k orders the suffixes by their first 2^k symbols. The array ends
    with the first rank that covers the whole suffix, so sorting by ``ranks`` sorts the suffixes.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    sequence_window = Window.partitionBy("doc_id", "sequence")
    active = stored(
        symbols.withColumn(
            "sequence", col("position") - row_number().over(doc_window)
        ).select(
            *symbols.drop("symbol").columns,
            (F.max("position").over(sequence_window) - col("position") + 1).alias(
                "length"
            ),
            count("*").over(sequence_window).alias("sequence_length"),
            col("symbol").alias("rank"),
            array("symbol").alias("ranks"),
        )
    )
    max_length = active.agg(F.max("length")).first()[0] or 0
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        finished.append(active.filter(col("sequence_length") <= prefix_length))
        active = stored(
            _double_prefix_length(
                active.filter(col("sequence_length") > prefix_length), prefix_length
            )
        )
        prefix_length *= 2
    return stored(union_all([*finished, active]).drop("rank", "sequence_length"))


def _double_prefix_length(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Refine ranks based on the first ``prefix_length`` symbols to cover twice as many."""
    exceeds_prefix = col("length") > prefix_length
    rank_ahead = lead("rank", prefix_length).over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    pair_columns = ["rank", "rank_ahead"]
    paired = suffixes.withColumn(
        "rank_ahead", when(exceeds_prefix, rank_ahead).otherwise(-1)
    )
    # The rows are distinct and sorted, so the increasing ids are stable across task retries.
    pair_ranks = (
        paired.select(*pair_columns)
        .distinct()
        .orderBy(*pair_columns)
        .withColumn("name", monotonically_increasing_id())
    )
    ranks = when(exceeds_prefix, array_append("ranks", col("name"))).otherwise(
        col("ranks")
    )
    return (
        lookup(paired, pair_ranks, pair_columns, "inner")
        .withColumns({"rank": col("name"), "ranks": ranks})
        .drop("rank_ahead", "name")
    )


def build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return one entry per distinct suffix in the output of :func:`rank_suffixes`.

    Sorting the entries by ``ranks`` gives the suffix array. Each has the ``doc_id`` and
    ``position`` of the suffix's first occurrence, and ``lcp``, the length of its longest common
    prefix with the previous entry.
    """
    other_columns = [
        name for name in suffixes.columns if name not in (*POSITION_COLUMNS, "ranks")
    ]
    entries = (
        suffixes.groupBy("ranks")
        .agg(F.min(struct(*POSITION_COLUMNS, *other_columns)).alias("earliest"))
        .select("ranks", "earliest.*")
    )
    equal_ranks = zip_with(
        "ranks", "previous.ranks", lambda rank, prev_rank: rank == prev_rank
    )
    levels = zeroifnull(array_size(F.filter(equal_ranks, lambda is_equal: is_equal)))
    neighbours = with_previous_row(entries, [], ["ranks"], POSITION_COLUMNS).withColumn(
        "levels", levels
    )
    return stored(_with_lcp(neighbours, suffixes).select(*entries.columns, "lcp"))


def _with_lcp(neighbours: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add ``lcp`` to entries, given their ``previous`` entry and count of equal ranks, ``levels``.

    Adjacent suffixes that are still adjacent one symbol later have their first mismatch at the
    same position, so only the last pair in such a chain is compared. This takes O(n log n)
    comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    reverse_window = Window.partitionBy("doc_id").orderBy(desc("position"))
    position = col("position")
    previous = col("previous")
    levels = col("levels")

    def shift_pair(shift: int) -> Column:
        return array(position + shift, previous["doc_id"], previous["position"] + shift)

    is_chained = lag(shift_pair(0)).over(reverse_window).eqNullSafe(shift_pair(1))
    # Two distinct suffixes with k equal ranks have an LCP in the range [2^(k-1), 2^k).
    min_lcp = F.pow(2, levels - 1).cast("int")
    probes = (
        neighbours.select(
            *POSITION_COLUMNS, "previous", "levels", is_chained.alias("is_chained")
        )
        .filter((levels > 1) & ~col("is_chained"))
        .withColumn("offset", explode(sequence(min_lcp, 2 * min_lcp - 1)))
    )
    join_keys = ["at_doc_id", "at_position"]
    symbols = suffixes.select(*POSITION_COLUMNS, col("ranks")[0])
    for name, start in (("ours", struct(*POSITION_COLUMNS)), ("theirs", previous)):
        key_columns = dict(
            zip(join_keys, (start["doc_id"], start["position"] + col("offset")))
        )
        probes = lookup(
            probes.withColumns(key_columns), symbols.toDF(*join_keys, name), join_keys
        )
    mismatches = (
        probes.filter(coalesce(col("ours") != col("theirs"), lit(True)))
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("offset").alias("measured"))
    )
    known_lcp = when(levels < 2, levels).otherwise(col("measured"))
    mismatch_position = last(position + known_lcp, ignorenulls=True).over(
        reverse_window
    )
    return neighbours.join(mismatches, list(POSITION_COLUMNS), "left").withColumn(
        "lcp", mismatch_position - position
    )
