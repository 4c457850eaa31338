"""Deleting the later copies of repeated runs of lines, with built-in functions only.

Lines become ids, :mod:`~tallyhouse.llm.prefix_doubling` builds the suffix array of the documents'
id sequences, and each interval of it with a long enough common prefix is one repeated run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sha1,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.corpus import (
    has_word,
    join_by_id,
    deduplicate_by_id,
    stored,
    select_texts,
    replace_texts,
)
from tallyhouse.llm.prefix_doubling import (
    POSITION_COLUMNS,
    rank_suffixes,
    build_suffix_array,
)
from tallyhouse.operators.dedupe import find_duplicate_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """The maximal stretches of lines to delete: ``doc_id``, ``first_line`` and ``last_line``.

    Lines end at ``\\n``, compare exactly and are numbered from 0. Every line that also occurs
    earlier is deleted, however short. Earlier means in a smaller ``doc_id``, or before in the same
    text. Blank lines neither count nor break a run; they go only from between deleted lines.

    To spare chance repeats, raise ``min_lines``: a line of under ``min_chars`` characters then goes
    only if it lies in a run of that many lines that also starts earlier.

    Null and empty texts have no lines. Rows without an id are left out, and rows that share one
    are one document. Other columns are ignored.
    """
    return _compute_repeated_runs(
        select_texts(deduplicate_by_id(docs)), min_lines, min_chars
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """The documents, with all their columns, without the lines of :func:`find_repeated_runs`.

    ``n_chars`` follows the text if there is such a column. A document that loses all its lines
    goes; one that had no text to begin with stays as it is.
    """
    docs = deduplicate_by_id(docs)
    packed = docs.select("doc_id", struct("*").alias("row"))
    rows = _with_runs(
        packed,
        _compute_repeated_runs(select_texts(docs), min_lines, min_chars),
        "row.text",
    )
    return replace_texts(rows, _build_deduplicated_text())


def deduplicate_lines_with_stats(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Every document's ``text`` after :func:`find_repeated_runs`, also where nothing is left.

    With it come ``n_lines`` before, ``n_removed_lines`` and ``n_runs``, the deleted stretches.
    """
    texts = select_texts(deduplicate_by_id(docs))
    rows = _with_runs(
        texts, _compute_repeated_runs(texts, min_lines, min_chars), "text"
    )
    removed = aggregate(
        "runs",
        lit(0),
        lambda total, run: total + run["last_line"] - run["first_line"] + 1,
    )
    return rows.select(
        "doc_id",
        when(col("text") == "", 0)
        .otherwise(size("lines"))
        .cast("long")
        .alias("n_lines"),
        zeroifnull(removed).cast("long").alias("n_removed_lines"),
        zeroifnull(array_size("runs")).cast("long").alias("n_runs"),
        coalesce(_build_deduplicated_text(), "text").alias("text"),
    )


def _compute_repeated_runs(
    texts: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    suffixes = rank_suffixes(_assign_duplicate_line_ids(texts))
    repeats = _find_repeated_prefixes(
        build_suffix_array(suffixes), min_lines, min_chars
    )

    # Suffixes are grouped only by document from here on, however many copies a run has.
    is_later = struct(*POSITION_COLUMNS) != col("original")
    so_far = Window.partitionBy("doc_id").orderBy("position")
    reach = F.max(when(is_later, col("position") + col("run_lines"))).over(so_far)
    return (
        lookup(suffixes, repeats, "ranks")
        .select(*POSITION_COLUMNS, "line", reach.alias("reach"))
        .filter(col("position") < col("reach"))
        .withColumn("stretch", col("position") - dense_rank().over(so_far))
        .groupBy("doc_id", "stretch")
        .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
        .drop("stretch")
    )


def _assign_duplicate_line_ids(texts: DataFrame) -> DataFrame:
    """The lines that occur twice or more, with their ``position`` among the lines with a word.

    A line that occurs once ends every repeat, just as the gap that it leaves does.
    """
    content = col("content")
    lines = stored(
        texts.select(
            "doc_id", posexplode_outer(split("text", "\n")).alias("line", "content")
        )
        .filter(has_word(content))
        .select(
            "doc_id",
            "line",
            length(content).alias("chars"),
            unhex(sha1(content)).alias("digest"),
        )
        .withColumn(
            "position", row_number().over(Window.partitionBy("doc_id").orderBy("line"))
        )
    )
    ids = (
        find_duplicate_keys(lines, "digest")
        .sortWithinPartitions("digest")
        .select("digest", monotonically_increasing_id().alias("symbol"))
    )
    return lookup(lines, ids, "digest", "inner").drop("digest")


def _find_repeated_prefixes(
    entries: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """For each entry of the suffix array, the runs that it starts with and where each comes first.

    Neighbours that share at least ``depth`` lines form an interval. Its run is as long as the
    prefix that all of its entries share, and cannot be extended without losing a copy.
    """
    depths = array(lit(min_lines), when(col("chars") >= min_chars, 1))
    members = entries.withColumn("depth", explode(array_distinct(depths))).filter(
        col("depth") <= col("length")
    )
    opens = col("lcp") < col("depth")
    opener = when(opens, col("ranks"))
    members = with_preceding_aggregates(
        members, "depth", ["ranks"], maxima={"opener": opener}
    ).withColumn("opener", coalesce(opener, "opener"))
    intervals = members.groupBy("depth", "opener").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("original"),
        F.min(when(opens, col("length")).otherwise(col("lcp"))).alias("run_lines"),
    )
    return lookup(members, intervals, ["depth", "opener"]).select(
        "ranks", "original", "run_lines"
    )


def _with_runs(rows: DataFrame, runs: DataFrame, text: str) -> DataFrame:
    """Add each document's ``lines`` and its ``runs`` in order, which are null if it has none."""
    in_order = array_sort(collect_list(struct("first_line", "last_line")))
    per_document = stored(runs.groupBy("doc_id").agg(in_order.alias("runs")))
    return join_by_id(rows, per_document).withColumn("lines", split(text, "\n"))


def _build_deduplicated_text() -> Column:
    starts = array_prepend(transform("runs.last_line", lambda last: last + 1), 0)
    ends = array_append("runs.first_line", size("lines"))
    kept = zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return array_join(flatten(kept), "\n")
