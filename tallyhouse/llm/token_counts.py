"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. A leaf covers a run of whole pre-tokens, and every node stores
the character and token counts of its subtree. The leaves affected by an edit are located by
character count. Only those are re-encoded, and the new counts are propagated to the root.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tallyhouse.llm.batches import Columns, map_slices
from tallyhouse.llm.byte_bpe import (
    ByteBpe,
    split_at_token_boundaries,
    broadcast_tokenizer,
)
from tallyhouse.llm.corpus import select_texts

LEAF_CHARS = 256
_INDEX_SCHEMA = "doc_id long, text string, tree struct<chars:array<int>, tokens:array<int>>, n_tokens long"

Leaf = tuple[int, int]
_EMPTY_LEAF = (0, 0)


@dataclass
class SegmentTree:
    """Character and token sums in heap order: the root is node 1, and leaves fill the last half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> "SegmentTree":
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = [_EMPTY_LEAF] * width + leaves + [_EMPTY_LEAF] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in range(width - 1, 0, -1):
            tree._add_children(node)
        return tree

    @property
    def leaf_nodes(self) -> range:
        return range(len(self.chars) // 2, len(self.chars))

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clamped to the text) and its start offset."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def set_leaf(self, node: int, leaf: Leaf) -> None:
        self.chars[node], self.tokens[node] = leaf
        while node := node // 2:
            self._add_children(node)

    def widened(self, insertions: Mapping[int, list[Leaf]]) -> "SegmentTree":
        """Return a new tree with leaves inserted after the given nodes, without re-encoding."""
        leaves = []
        for node in self.leaf_nodes:
            leaves += [(self.chars[node], self.tokens[node]), *insertions.get(node, ())]
        return SegmentTree.of([leaf for leaf in leaves if leaf != _EMPTY_LEAF])

    def _add_children(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


@dataclass
class _Region:
    """A contiguous range of leaves affected by edits, and the character span it covers."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def measure_leaves(bpe: ByteBpe, text: str, leaf_chars: int) -> list[Leaf]:
    return [
        (len(chunk), len(bpe.encode_chunk(chunk)))
        for chunk in split_at_token_boundaries(text, leaf_chars)
    ]


def resolve_overlapping_edits(
    requests: Iterable[Mapping | None], text_length: int
) -> list[Edit]:
    """Sort edits by start offset, clamp them to the text and trim overlaps with earlier edits."""
    edits, end = [], 0
    valid_requests = (edit for edit in requests if edit and edit["start"] is not None)
    for request in sorted(valid_requests, key=lambda edit: edit["start"]):
        start = min(max(request["start"], end), text_length)
        end = min(max(request["start"] + (request["length"] or 0), start), text_length)
        edits.append(Edit(start, end, request["replacement"] or ""))
    return edits


def splice(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with the edits applied. All edits must lie within that range."""
    parts = []
    for edit in edits:
        parts += (text[start : edit.start], edit.replacement)
        start = edit.end
    return "".join(parts) + text[start:end]


def recount_tokens(
    bpe: ByteBpe, tree: SegmentTree, text: str, edits: list[Edit], leaf_chars: int
) -> tuple[SegmentTree, int]:
    """Update the tree for the edits and return it with the number of characters re-encoded."""
    insertions, encoded_chars = {}, 0
    for region in _find_affected_regions(tree, edits):
        edited_text = splice(text, region.edits, region.start, region.end)
        encoded_chars += len(edited_text)
        # Let a leaf double in size before splitting, so most edits do not rebuild the tree.
        leaves = iter(measure_leaves(bpe, edited_text, 2 * leaf_chars))
        for node in range(region.first, region.last + 1):
            tree.set_leaf(node, next(leaves, _EMPTY_LEAF))
        if extra_leaves := list(leaves):
            insertions[region.last] = extra_leaves
    return tree.widened(insertions) if insertions else tree, encoded_chars


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[_Region]:
    """Group edits into the ranges of leaves that need re-encoding.

    The character on each side of an edit is included, because the edit may invalidate an adjacent
    token boundary.
    """
    regions = []
    for edit in edits:
        first_leaf, start = tree.locate(edit.start - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_Region(first_leaf, start))
        region = regions[-1]
        region.last, last_start = tree.locate(edit.end)
        region.end = last_start + tree.chars[region.last]
        region.edits.append(edit)
    return regions


def index_documents(
    docs: DataFrame, rank_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode each text once to build an index of ``doc_id``, ``text``, ``tree`` and ``n_tokens``.

    Persist the result to update counts incrementally after later edits. Null text is treated as
    empty and has no tokens. Each input row produces one output row, including duplicates and rows
    with a null ID. Other columns are ignored.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, rank_file)

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        bpe = get_tokenizer()
        texts = batch["text"].to_pylist()
        trees = [
            SegmentTree.of(measure_leaves(bpe, text, leaf_chars)) for text in texts
        ]
        yield {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            **_trees_to_columns(trees),
        }

    return map_slices(select_texts(docs), process_batch, _INDEX_SCHEMA)


def apply_edits(
    index: DataFrame, edits: Column, rank_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's ``edits``, an array of (``start``, ``length``, ``replacement``) structs.

    Offsets are zero-based code point positions in the indexed text. Edits with the same start are
    applied in the order given. Any part of an edit that overlaps an earlier edit or lies outside
    the text is skipped. A null array, edit or start is a no-op. A null length is treated as 0, and
    a null replacement as an empty string.

    Returns the updated index with the additional columns ``tokens_before``, ``n_edits`` and
    ``encoded_chars`` (the number of characters re-encoded). No shuffle is required.
    """
    get_tokenizer = broadcast_tokenizer(index.sparkSession, rank_file)

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        bpe, results = get_tokenizer(), []
        for row in batch.select(["text", "tree", "edits"]).to_pylist():
            text = row["text"]
            tree = SegmentTree(**row["tree"])
            row_edits = resolve_overlapping_edits(row["edits"] or (), len(text))
            tree, row_encoded_chars = recount_tokens(
                bpe, tree, text, row_edits, leaf_chars
            )
            results.append(
                (splice(text, row_edits), tree, len(row_edits), row_encoded_chars)
            )
        texts, trees, edit_counts, encoded_chars = zip(*results)
        yield {
            "doc_id": batch["doc_id"],
            "text": texts,
            **_trees_to_columns(trees),
            "tokens_before": batch["n_tokens"],
            "n_edits": edit_counts,
            "encoded_chars": encoded_chars,
        }

    index_with_edits = index.select(
        "doc_id", "text", "tree", "n_tokens", edits.alias("edits")
    )
    return map_slices(
        index_with_edits,
        process_batch,
        f"{_INDEX_SCHEMA}, tokens_before long, n_edits long, encoded_chars long",
    )


def apply_edit_table(
    index: DataFrame, edits: DataFrame, rank_file: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply a table of edits to the index using :func:`apply_edits`.

    ``edits`` has the columns ``doc_id``, ``start``, ``length`` and ``replacement``. It is
    deduplicated on (``doc_id``, ``start``), keeping the longest edit and breaking ties by the
    replacement that sorts last, so at most one edit per offset is collected for each document.
    Edits for documents that are not in the index are ignored.
    """
    longest_edit = F.max(struct("length", "replacement")).alias("change")
    edit_struct = struct("start", "change.length", "change.replacement")
    edits_by_doc = (
        edits.groupBy("doc_id", "start")
        .agg(longest_edit)
        .groupBy("doc_id")
        .agg(collect_list(edit_struct).alias("edits"))
    )
    index_with_edits = index.drop("edits").join(edits_by_doc, "doc_id", "left")
    return apply_edits(index_with_edits, col("edits"), rank_file, leaf_chars)


def _trees_to_columns(trees: Iterable[SegmentTree]) -> Columns:
    return {
        "tree": list(map(vars, trees)),
        "n_tokens": [tree.tokens[1] for tree in trees],
    }
