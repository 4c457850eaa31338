"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle.

Each fingerprint is split into a ring of m bit segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, "Pigeonring", 2018). Blocking keys are derived from the
prefix of each chain. Candidate pairs that share a key are filtered on progressively longer chains,
and the full Hamming distance is computed only for pairs that stay within every threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
    split_words,
)
from tallyhouse.llm.corpus import (
    deduplicate_by_id,
    stored,
    select_texts,
    exclude_documents,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import find_duplicate_keys
from tallyhouse.operators.joins import lookup

FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**14


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id`` (its component's smallest ID).

    Two documents match if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits. All matches are found and grouped into connected components.
    ``tile_rows`` limits how many fingerprints with the same blocking key a task compares, and does
    not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Rows with a
    null ID are dropped, and the rest are deduplicated by ID. Other columns are ignored.
    """
    return _find_components(
        deduplicate_by_id(docs), shingle_words, max_distance, tile_rows
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the lowest-ID document of each :func:`find_near_duplicates` component, unchanged."""
    docs = deduplicate_by_id(docs)
    components = _find_components(docs, shingle_words, max_distance, tile_rows)
    return exclude_documents(
        docs, stored(components.filter(col("doc_id") != col("component_id")))
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` consecutive words (or all words
    of a shorter text) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it
    is set in more than half of the hashes.
    """
    process_batch = partial(_fingerprint_slice, shingle_words)
    return map_slices(
        select_texts(docs), process_batch, "doc_id long, fingerprint long"
    )


def _fingerprint_slice(shingle_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words, doc_indices = split_words(pc.ascii_lower(batch["text"]))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    content = joined[0].as_buffer().to_pybytes()
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    word_counts = np.bincount(doc_indices, minlength=batch.num_rows)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    bit_counts = np.zeros((batch.num_rows, FINGERPRINT_BITS), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        first = shingle_starts[offset : offset + _SHINGLES_PER_BATCH]
        starts, ends = (
            word_offsets[first],
            word_offsets[first + widths[doc_indices[first]]] - 1,
        )
        shingles = [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        _count_bits(bit_counts, doc_indices[first], hashes)
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    yield {"doc_id": batch["doc_id"], "fingerprint": majority.view("<i8").ravel()}


def _count_bits(
    bit_counts: np.ndarray, doc_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Accumulate per-document bit counts in place, packing eight one-byte counters per uint64."""
    is_run_start = np.diff(doc_indices, prepend=-1) > 0
    is_run_start[::255] = True
    run_starts = np.flatnonzero(is_run_start)
    counters = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64)
    np.add.at(
        bit_counts,
        doc_indices[run_starts],
        np.add.reduceat(counters.reshape(-1, 8), run_starts).view(np.uint8),
    )


@dataclass(frozen=True)
class Ring:
    """Segment masks and chain thresholds for a maximum Hamming distance d. With 2d + 2 segments,
    a valid chain starts with two equal segments, followed by a few of which at most one differs.
    """

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def size(self) -> int:
        return 2 * self.max_distance + 2

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // self.size

    def segment(self, index: int) -> int:
        index %= self.size
        return (1 << (index + 1) * FINGERPRINT_BITS // self.size) - (
            1 << index * FINGERPRINT_BITS // self.size
        )

    def chain(self, start: int, length: int) -> int:
        return sum(self.segment(start + step) for step in range(length))

    def key_masks(self) -> list[tuple[int, int]]:
        """Return (chain start, mask) pairs. Near-duplicates are equal under at least one mask."""
        prefix_steps = [step for step in range(self.size) if self.budget(step + 1) <= 1]
        wildcard_steps = [step for step in prefix_steps if self.budget(step + 1) == 1]
        return [
            (start, self.chain(start, len(prefix_steps)) - wildcard_mask)
            for start in range(self.size)
            for wildcard_mask in [self.segment(start + step) for step in wildcard_steps]
            or [0]
        ]


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    ring = Ring(max_distance)
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    # Deduplicate fingerprints, using the smallest document ID as the representative node.
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = map_slices(
        _build_tiles(nodes, ring, tile_rows),
        partial(_find_spanning_edges, ring),
        "node long, other long",
    )
    roots = connected_components(stored(edges), "node", "other")
    components = lookup(nodes, roots, "node").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup(fingerprints, components, "fingerprint")


def _build_tiles(nodes: DataFrame, ring: Ring, tile_rows: int) -> DataFrame:
    """Group fingerprints into tiles by blocking key, each with the ``start`` of its key's chain.

    Large buckets are hash-partitioned into slices, and each pair of slices forms a tile. This
    bounds the tile size while ensuring that every candidate pair appears in at least one tile.
    """
    blocking_keys = (
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(mask_index), col("fingerprint").bitwiseAND(_to_signed_long(mask))
            ).alias("key"),
        )
        for mask_index, (start, mask) in enumerate(ring.key_masks())
    )
    keyed_nodes = nodes.repartition("node").select("*", inline(array(*blocking_keys)))
    num_slices = ceil(col("row_count") / tile_rows)
    slice_id = pmod(xxhash64("node"), num_slices)
    other_slice_id = col("other")
    return (
        lookup(keyed_nodes, find_duplicate_keys(keyed_nodes, "key"), "key", "inner")
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .filter((other_slice_id != slice_id) | (num_slices == 1))
        .groupBy(
            "start",
            "key",
            least(slice_id, other_slice_id),
            greatest(slice_id, other_slice_id),
        )
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .select("start", "members")
    )


def _to_signed_long(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def _find_spanning_edges(ring: Ring, tiles: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a spanning forest of the near-duplicate pairs, at most one edge per fingerprint."""
    ids, fingerprints = (
        field.to_numpy() for field in tiles["members"].flatten().flatten()
    )
    fingerprints = fingerprints.view(np.uint64)
    sizes = tiles["members"].value_lengths().to_numpy()
    chain_starts = np.repeat(tiles["start"].to_numpy(), sizes)
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    chain_masks = np.array(
        [
            [ring.chain(start, n) for start in range(ring.size)]
            for n in range(ring.size + 1)
        ],
        np.uint64,
    )
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(ids))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < tile_ends[rows]]
        left = rows[roots[node_indices[rows]] != roots[node_indices[rows + offset]]]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        # The last chain covers the whole ring, so it checks the full Hamming distance.
        for length in range(1, ring.size + 1):
            distances = np.bitwise_count(
                diff_bits & chain_masks[length, chain_starts[left]]
            )
            within_threshold = distances <= ring.budget(length)
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        roots = _merge_components(
            roots, node_indices[left], node_indices[left + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    yield {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
