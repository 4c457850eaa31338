"""Exact passage deduplication using suffix arrays built one bucket at a time.

A *window* is the ``min_bytes`` bytes starting at a given position in a document. Its *anchor* (or
minimizer) is the substring of a fixed, shorter length with the lowest hash. Equal windows have
equal anchors, so the corpus's suffixes can be sharded by anchor and each shard sorted separately:

1. Consecutive windows usually share an anchor and are grouped into one *segment*. A window with a
   unique anchor cannot be a repeat, so its bytes are never shuffled. To identify those windows, a
   first pass shuffles only long anchors, packing many into each row.
2. The remaining *candidate* windows are split into segments by short anchors, deduplicated to the
   earliest occurrence, and partitioned into shards. A skewed anchor, one with too many distinct
   segments, is replaced by progressively longer ones, up to the whole window.
3. Within each shard, :mod:`~tallyhouse.llm.suffix_sort` groups equal windows. The first occurrence
   in each group is the original, and all other occurrences are repeats.

Hashes are used only for partitioning. Removal is decided by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_shards,
    map_slices,
    concat_ranges,
)
from tallyhouse.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    stored,
    select_texts,
    replace_texts,
)
from tallyhouse.llm.suffix_sort import WORD_BYTES, SuffixSorter
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import filter_matched, filter_unmatched

_SCAN_WINDOWS = 2**15
_BUCKET_SUFFIXES = 2**16
_MAX_TEXT_OFFSET = 2**31 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A segment's anchor and location, without its content.
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_PACKED_OCCURRENCES_SCHEMA = "shard int, sightings binary"
# Each slice emits one row per shard, so larger slices produce fewer rows.
_OCCURRENCE_SLICE_BYTES = 2**24
# Sentinel for an anchor known to repeat. A collision with a real anchor only adds candidates.
_RECURRING = 0


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**23
) -> DataFrame:
    """Find each document's bytes covered by a ``min_bytes`` substring that also occurs earlier.

    Texts are compared as UTF-8. An earlier occurrence has a smaller ``doc_id`` or starts earlier
    in the same text. Matches may overlap but never cross document boundaries. The result has
    ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end`` of each maximal covered range)
    and ``kept`` (the remaining bytes). ``shard_bytes`` sets how much text one task sorts and does
    not affect the result.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is kept in full. Rows
    with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """
    texts = select_texts(deduplicate_by_id(docs))
    deduped = _find_and_remove_repeats(
        texts, col("doc_id"), min_bytes, shard_bytes, whole_characters=False
    )
    return deduped.withColumnRenamed("row", "doc_id")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 2**23
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    Partially covered characters are kept, so texts remain valid UTF-8. ``n_chars`` is updated if
    the column exists. A document reduced to nothing but whitespace is dropped; one that had no
    text to begin with is left unchanged.
    """
    deduped = _find_and_remove_repeats(
        deduplicate_by_id(docs),
        struct("*"),
        min_bytes,
        shard_bytes,
        whole_characters=True,
    )
    return replace_texts(deduped, when(size("spans") > 0, col("kept").cast("string")))


def _find_and_remove_repeats(
    docs: DataFrame, row: Column, window: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if window < WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {WORD_BYTES}")
    content = coalesce("text", lit("")).cast("binary").alias("content")
    texts = select_texts(docs).select("doc_id", lit(0).alias("start"), content)
    candidates = stored(_find_candidate_ranges(texts, window, shard_bytes))
    segments = _build_bounded_segments(
        join_by_id(texts, candidates, "inner"), window, shard_bytes
    )
    first_occurrences = stored(_find_first_occurrences(segments, window, shard_bytes))

    doc_rows = docs.select("doc_id", row.alias("row"), content)
    joined = join_by_id(join_by_id(doc_rows, candidates), first_occurrences).select(
        "row", "content", "suspects", "originals"
    )
    result_ddl = "n_bytes long, spans array<struct<start:long, end:long>>, kept binary"
    schema = StructType([joined.schema["row"], *StructType.fromDDL(result_ddl)])
    return map_slices(
        joined, partial(_remove_repeated_spans, window, whole_characters), schema
    )


def _anchor_lengths(window: int) -> tuple[int, ...]:
    return window // 3, window * 5 // 6, window


def _candidate_anchor_length(window: int) -> int:
    """Return the anchor length used to find candidates.

    Shorter anchors repeat by chance in a large corpus, while longer ones produce more segments.
    """
    return window * 2 // 3


def _find_candidate_ranges(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the ranges of windows with a repeated anchor, for each document that has any."""
    text_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    anchor_length = _candidate_anchor_length(window)
    windows_per_segment = (window - anchor_length) // 2 + 1
    shard_count = (
        text_bytes // windows_per_segment * _OCCURRENCE_DTYPE.itemsize // shard_bytes
        + 1
    )
    emit_anchors = partial(_emit_anchor_occurrences, window, anchor_length, shard_count)
    by_anchor = map_slices(
        texts, emit_anchors, _PACKED_OCCURRENCES_SCHEMA, _OCCURRENCE_SLICE_BYTES
    )
    by_document = map_shards(
        by_anchor,
        partial(_filter_repeated_anchors, shard_count),
        _PACKED_OCCURRENCES_SCHEMA,
        shard_count,
    )
    schema = "doc_id long, suspects array<struct<start:int, end:int>>"
    return map_shards(by_document, _collect_shard_candidates, schema)


def _emit_anchor_occurrences(
    window: int, anchor_length: int, shard_count: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield a slice's anchor occurrences, partitioned by anchor.

    Two occurrences are enough to show that an anchor repeats. To avoid skew, any others are marked
    as recurring and partitioned by document instead.
    """
    parts = list(_split_into_segments(batch, window, anchor_length, with_content=False))
    if not parts:
        return
    occurrences = np.empty(
        sum(len(part["anchor"]) for part in parts), _OCCURRENCE_DTYPE
    )
    for name in _OCCURRENCE_DTYPE.names:
        occurrences[name] = np.concatenate([part.pop(name) for part in parts])
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    is_extra = np.zeros(len(occurrences), bool)
    is_extra[2:] = occurrences["anchor"][2:] == occurrences["anchor"][:-2]
    first_two = occurrences.compress(~is_extra)
    extras = _merge_adjacent_occurrences(occurrences.compress(is_extra))
    extras["anchor"] = _RECURRING
    keys = np.concatenate((first_two["anchor"], extras["doc_id"]))
    yield _partition_occurrences(np.concatenate((first_two, extras)), keys, shard_count)


def _filter_repeated_anchors(shard_count: int, shard: pa.RecordBatch) -> Columns:
    """Keep a shard's occurrences of repeated anchors and repartition them by document."""
    occurrences = _unpack_occurrences(shard)
    order = np.argsort(occurrences["anchor"])
    anchors = occurrences["anchor"][order]
    is_repeated = anchors == _RECURRING
    equals_next = anchors[1:] == anchors[:-1]
    is_repeated[1:] |= equals_next
    is_repeated[:-1] |= equals_next
    candidates = occurrences.take(order[is_repeated])
    return _partition_occurrences(candidates, candidates["doc_id"], shard_count)


def _collect_shard_candidates(shard: pa.RecordBatch) -> Columns:
    candidates = _merge_adjacent_occurrences(_unpack_occurrences(shard))
    doc_ids, counts = np.unique(candidates["doc_id"], return_counts=True)
    spans = pa.StructArray.from_arrays(
        [candidates["start"], candidates["end"]], ["start", "end"]
    )
    return {
        "doc_id": doc_ids,
        "suspects": pa.ListArray.from_arrays(lengths_to_offsets(counts), spans),
    }


def _partition_occurrences(
    occurrences: np.ndarray, keys: np.ndarray, shard_count: int
) -> Columns:
    """Hash-partition occurrences by ``keys`` and pack them into one row per non-empty shard."""
    shards = (keys.astype(np.uint64) * _HASH_MULTIPLIER >> 32) % shard_count
    unique_shards, counts = np.unique(shards, return_counts=True)
    packed = to_binary_array(
        occurrences.take(np.argsort(shards)), lengths_to_offsets(counts)
    )
    return {"shard": unique_shards, "sightings": packed}


def _unpack_occurrences(shard: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(shard["sightings"])[0].view(_OCCURRENCE_DTYPE)


def _merge_adjacent_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Sort occurrences by document and start position, and merge adjacent ranges."""
    ordered = occurrences.take(
        np.lexsort((occurrences["start"], occurrences["doc_id"]))
    )
    prev = ordered[:-1]
    curr = ordered[1:]
    is_run_start = np.ones(len(ordered), bool)
    is_run_start[1:] = (prev["doc_id"] != curr["doc_id"]) | (
        prev["end"] != curr["start"]
    )
    merged = ordered.compress(is_run_start)
    merged["end"] = ordered["end"][np.roll(is_run_start, -1)]
    return merged


def _extract_candidate_segments(
    window: int, anchor_length: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the segments, with their content, for each candidate range in the ``suspects`` column.

    Spark's ``substring`` would copy the whole text for every range, which is quadratic.
    """
    contents = batch["content"].to_pylist()
    rows = batch["suspects"].value_parent_indices()
    starts, ends = (
        bounds.to_numpy() for bounds in batch["suspects"].flatten().flatten()
    )
    spans = zip(rows.to_numpy().tolist(), starts.tolist(), (ends + window - 1).tolist())
    regions = {
        "doc_id": batch["doc_id"].take(rows),
        "start": batch["start"].take(rows).to_numpy() + starts,
        "content": pa.array(
            [contents[row][start:end] for row, start, end in spans], pa.binary()
        ),
    }
    return _split_into_segments(
        pa.record_batch(regions), window, anchor_length, with_content=True
    )


def _build_bounded_segments(
    regions: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each segment's first occurrence, limiting every anchor to a quarter of a shard."""
    bounded_dfs = []
    all_windows = struct(
        lit(0).alias("start"), (col("n_bytes") - window + 1).alias("end")
    )
    for anchor_length in _anchor_lengths(window):
        extract_segments = partial(_extract_candidate_segments, window, anchor_length)
        raw_segments = map_slices(
            regions,
            extract_segments,
            "anchor long, doc_id long, start int, content binary",
        )
        # Encode (doc_id, start) as one number, because the minimum of a struct would need a sort.
        sort_key = col("doc_id").cast("decimal(19,0)") * 2**31 + col("start")
        start = pmod("place", lit(2**31))
        segments = stored(
            raw_segments.groupBy("anchor", "content")
            .agg(F.min(sort_key).alias("place"))
            .select(
                "anchor",
                ((col("place") - start) / 2**31).cast("long").alias("doc_id"),
                start.cast("int").alias("start"),
                F.length("content").alias("n_bytes"),
                "content",
            )
        )
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("n_bytes").alias("n_bytes"))
        skewed_anchors = stored(anchor_sizes.filter(col("n_bytes") > shard_bytes // 4))
        if anchor_length == window or skewed_anchors.isEmpty():
            break
        bounded_dfs.append(filter_unmatched(segments, skewed_anchors, "anchor"))
        regions = filter_matched(segments, skewed_anchors, "anchor")
        regions = regions.withColumn("suspects", array(all_windows))
    return union_all([*bounded_dfs, segments])


def _split_into_segments(
    batch: pa.RecordBatch, window: int, anchor_length: int, with_content: bool
) -> Iterator[Columns]:
    """Split each ``content`` into runs of consecutive windows that share an anchor position."""
    data, row_offsets = flatten_bytes(batch["content"])
    doc_ids = batch["doc_id"].to_numpy()
    shifts = batch["start"].to_numpy() - row_offsets[:-1]
    limits = np.maximum(row_offsets[1:] - window + 1, row_offsets[:-1])
    boundaries = np.union1d(row_offsets, limits)
    for offset in range(0, len(data) - window + 1, _SCAN_WINDOWS):
        chunk = data[offset : offset + _SCAN_WINDOWS + window - 1]
        hashes = _hash_substrings(chunk, anchor_length)
        anchor_positions = _sliding_argmin(hashes, window - anchor_length + 1)
        is_segment_start = np.concatenate(
            ([True], anchor_positions[1:] != anchor_positions[:-1])
        )
        low, high = np.searchsorted(
            boundaries, (offset, offset + len(anchor_positions))
        )
        is_segment_start[boundaries[low:high] - offset] = True
        starts = np.flatnonzero(is_segment_start) + offset
        ends = np.append(starts[1:], offset + len(anchor_positions))
        rows = np.searchsorted(row_offsets, starts, "right") - 1
        within_row = starts < limits[rows]
        starts = starts[within_row]
        ends = ends[within_row]
        rows = rows[within_row]
        segments = {
            "anchor": hashes[anchor_positions[starts - offset]].view(np.int64),
            "doc_id": doc_ids[rows],
            "start": starts + shifts[rows],
            "end": ends + shifts[rows],
        }
        if with_content:
            lengths = ends - starts + window - 1
            segments["content"] = to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        yield segments


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by combining hashes of two overlapping halves."""
    covered = WORD_BYTES if length >= WORD_BYTES else 1
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=1
    ).astype(np.uint64)
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties go to the lowest index.
    """
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _find_first_occurrences(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ranges of candidate windows that have no earlier occurrence."""
    shard_count = (segments.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1
    shard = pmod(F.hash("anchor"), lit(shard_count)).alias("shard")
    ranges = map_shards(
        segments.select(shard, "doc_id", "start", "content"),
        partial(_find_shard_first_occurrences, window),
        "doc_id long, start int, end int",
        shard_count,
    )
    return ranges.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("originals")
    )


def _find_shard_first_occurrences(window: int, shard: pa.RecordBatch) -> Columns:
    # Sort so that a smaller position in the shard means an earlier position in the corpus.
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = flatten_bytes(shard["content"])
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    sorter = SuffixSorter(data)
    is_first = np.zeros(len(data), bool)
    for suffixes in sorter.sorted_buckets(window_starts, _BUCKET_SUFFIXES):
        matches_previous = sorter.share_prefix(suffixes[:-1], suffixes[1:], window)
        group_starts = np.flatnonzero(np.concatenate(([True], ~matches_previous)))
        is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    shifts = shard["start"].to_numpy()[rows] - offsets[rows]
    return {
        "doc_id": shard["doc_id"].take(rows),
        "start": starts + shifts,
        "end": ends + shifts,
    }


def _remove_repeated_spans(
    window: int, whole_characters: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    contents = batch["content"].to_pylist()
    spans = [[] for _ in contents]
    for row, run_start, run_end in _find_repeated_windows(
        batch["suspects"], batch["originals"]
    ):
        end = min(run_end + window - 1, len(contents[row]))
        if end - run_start < window:
            continue
        start = (
            spans[row].pop()[0]
            if spans[row] and spans[row][-1][1] >= run_start
            else run_start
        )
        spans[row].append((start, end))
    if whole_characters:
        spans = [
            [_align_to_char_boundaries(content, *span) for span in doc_spans]
            for content, doc_spans in zip(contents, spans)
        ]
    yield {
        "row": batch["row"],
        "n_bytes": list(map(len, contents)),
        "spans": spans,
        "kept": list(map(_delete_byte_spans, contents, spans)),
    }


def _find_repeated_windows(
    candidates: pa.ListArray, first_occurrences: pa.ListArray
) -> Iterator[list[int]]:
    """Subtract first occurrences from the candidates and return sorted [row, start, end] ranges.

    First occurrences lie within candidate ranges, so every boundary of either kind toggles between
    repeated and non-repeated windows.
    """
    boundaries = np.sort(
        np.concatenate(
            [
                ranges.value_parent_indices().to_numpy() << 32 | bounds.to_numpy()
                for ranges in (candidates, first_occurrences)
                for bounds in ranges.flatten().flatten()
            ]
        )
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    repeats = np.column_stack(
        (starts >> 32, starts & _MAX_TEXT_OFFSET, ends & _MAX_TEXT_OFFSET)
    )
    return iter(repeats[starts < ends].tolist())


def _align_to_char_boundaries(content: bytes, start: int, end: int) -> tuple[int, int]:
    def is_continuation_byte(offset: int) -> bool:
        return offset < len(content) and content[offset] & 0xC0 == 0x80

    while start < end and is_continuation_byte(start):
        start += 1
    while start < end and is_continuation_byte(end):
        end -= 1
    return start, end


def _delete_byte_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(bound for span in spans for bound in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
