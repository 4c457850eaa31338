"""Exact nearest neighbours with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are stored in pages. Each page quantises every dimension into cells using its own quantiles
and stores a one-byte cell index per component. A search scans the cells to compute lower and upper
distance bounds, then reads exact vectors in ascending lower-bound order until the top k are final.
Query blocks are joined to pages in a grid of tasks, so neither side is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.llm.batches import Columns, map_shards, map_slices
from tallyhouse.llm.corpus import stored
from tallyhouse.operators.dedupe import top_n_per_group, keep_first

_CELLS = 64
_BOUNDS_PER_BATCH = 2**20
_LONG = np.iinfo(np.int64)


class InnerProduct:
    """Inner product metric. Higher is better, so the negated product is used as the distance."""

    sign = -1

    def __init__(self, centres: np.ndarray, radii: np.ndarray):
        self._centres, self._radii = centres, radii

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        estimate = -queries @ self._centres.T
        margin = np.abs(queries) @ self._radii.T
        return estimate - margin, estimate + margin

    @staticmethod
    def distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return -(vectors * query).sum(axis=1)


class SquaredEuclidean:
    """Squared L2 metric. Bounds use the distance to a cell's centre +/- half its diagonal."""

    sign = 1

    def __init__(self, centres: np.ndarray, radii: np.ndarray):
        self._centres = centres
        self._norms = np.square(centres).sum(axis=1)
        self._reach = np.linalg.norm(radii, axis=1)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.square(queries).sum(axis=1)[:, None] + self._norms
        sq_dist = norms - 2 * queries @ self._centres.T
        tolerance = 1e-9 * norms
        min_dist = np.sqrt(np.maximum(sq_dist - tolerance, 0)) - self._reach
        return (
            np.maximum(min_dist, 0) ** 2,
            (np.sqrt(sq_dist + tolerance) + self._reach) ** 2,
        )

    @staticmethod
    def distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - query) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[SquaredEuclidean]


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: Metric = InnerProduct,
    *,
    skip_own_id: bool = False,
    page_components: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` vectors: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an array ``embedding``; other columns are ignored. Ties go to
    the smaller ``vec_id``. If both hold integers, scores are exact longs that saturate at that
    type's limits; otherwise they are doubles. ``page_components`` sets the size of each page and
    query block, and does not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. If there are
    fewer than ``k`` vectors, all of them are returned for each query.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    pages, page_count = _build_approximation_pages(vectors, dtype, page_components)
    blocks, block_count = _build_approximation_pages(queries, dtype, page_components)
    tiles = pages.select(
        struct("*").alias("page"), *_build_grid_join_keys("page", "block", block_count)
    ).join(
        blocks.select(
            struct("ids", "exact").alias("block"),
            *_build_grid_join_keys("block", "page", page_count),
        ).hint("merge"),
        ["page_number", "block_number"],
    )
    searcher = _PageSearcher(k, metric, skip_own_id, np.dtype(dtype))
    candidates = map_slices(
        tiles.select("page", "block"),
        searcher,
        f"query_id long, vec_id long, score {dtype}",
    )
    score_order = asc("score") if metric.sign > 0 else desc("score")
    ranked = top_n_per_group(candidates, "query_id", [score_order, "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def is_finite(embedding: Column | str) -> Column:
    return forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))


def _build_approximation_pages(
    rows: DataFrame, dtype: str, page_components: int
) -> tuple[DataFrame, int]:
    """Return the approximation file for the valid rows (one row per page) and the page count."""
    valid_df = rows.filter(col("vec_id").isNotNull() & is_finite("embedding")).select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{dtype}>")
    )
    row_count, width = valid_df.agg(count("*"), F.max(size("embedding"))).first()
    page_count = row_count * (width or 1) // page_components + 1
    sharded_df = keep_first(valid_df, "vec_id", ["embedding"]).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(page_count)).cast("int")
    )
    schema = "number int, ids binary, exact binary, marks binary, cells binary"
    return stored(map_shards(sharded_df, _build_page, schema, page_count)), page_count


def _build_grid_join_keys(
    side: str, other_side: str, other_count: int
) -> tuple[Column, Column]:
    other_numbers = explode(sequence(lit(0), lit(other_count - 1)))
    return col("number").alias(f"{side}_number"), other_numbers.alias(
        f"{other_side}_number"
    )


def _build_page(rows: pa.RecordBatch) -> Columns:
    lengths = rows["embedding"].value_lengths().to_numpy()
    components = rows["embedding"].flatten().to_numpy()
    vectors = np.zeros((rows.num_rows, max(1, lengths.max())), components.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components

    dimensions = vectors.T.astype(np.float64)
    boundaries = np.quantile(
        dimensions, np.linspace(0, 1, _CELLS + 1), axis=1, method="nearest"
    ).T
    cells = np.column_stack(list(map(np.searchsorted, boundaries[:, 1:-1], dimensions)))
    return {
        "number": rows["shard"][:1],
        "ids": [rows["vec_id"].to_numpy().tobytes()],
        "exact": [vectors.tobytes()],
        "marks": [boundaries.tobytes()],
        "cells": [cells.astype(np.uint8).tobytes()],
    }


@dataclass(frozen=True)
class _PageSearcher:
    """Finds the top ``k`` vectors in a page for every query in a block."""

    k: int
    metric: Metric
    skip_own_id: bool
    component: np.dtype

    def __call__(self, tiles: pa.RecordBatch) -> Iterator[Columns]:
        for page, block in zip(tiles["page"], tiles["block"]):
            (ids, vectors), (query_ids, queries) = self._unpack(page), self._unpack(
                block
            )
            width = max(vectors.shape[1], queries.shape[1])
            metric = self.metric(
                *(
                    _pad_to_width(matrix, width)
                    for matrix in _compute_cell_boxes(page, len(ids))
                )
            )
            vectors = _pad_to_width(vectors, width)
            queries = _pad_to_width(queries, width)
            if self.component.kind == "i" and _may_overflow(vectors, queries):
                vectors = vectors.astype(object)
            batch_size = max(1, _BOUNDS_PER_BATCH // len(ids))
            for start in range(0, len(queries), batch_size):
                batch = slice(start, start + batch_size)
                yield self._answer(
                    metric, query_ids[batch], queries[batch], ids, vectors
                )

    def _unpack(self, page: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(page["ids"].as_buffer(), np.int64)
        return ids, np.frombuffer(page["exact"].as_buffer(), self.component).reshape(
            len(ids), -1
        )

    def _answer(self, metric, query_ids, queries, ids, vectors) -> Columns:
        bounds = metric.bounds(queries.astype(np.float64))
        if vectors.dtype == object:
            bounds = np.clip(bounds, -(2.0**63), 2.0**63)
        results = []
        for query_id, query, lower, upper in zip(query_ids, queries, *bounds):
            mask = (ids != query_id) | (not self.skip_own_id)
            results.append(
                self._refine(query, self._shortlist(lower, upper, mask), ids, vectors)
            )
        indices, distances = map(np.concatenate, zip(*results))
        return {
            "query_id": np.repeat(
                query_ids, [len(neighbours) for neighbours, _ in results]
            ),
            "vec_id": ids[indices],
            "score": self.metric.sign * distances,
        }

    def _shortlist(self, lower, upper, mask) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and lower bounds of top-``k`` candidates, by ascending lower bound."""
        upper_bounds = upper[mask]
        if len(upper_bounds) > self.k:
            mask = mask & (lower <= np.partition(upper_bounds, self.k - 1)[self.k - 1])
        indices = np.flatnonzero(mask)
        indices = indices[np.argsort(lower[indices])]
        return indices, lower[indices]

    def _refine(self, query, shortlist, ids, vectors) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact distances in doubling batches until no candidate can enter the top k."""
        candidates, lower = shortlist
        indices = candidates[:0]
        distances = np.empty(0, self.component)
        offset = 0
        while offset < len(candidates) and (
            not offset or lower[offset] <= distances[-1]
        ):
            batch = candidates[offset : max(self.k, 2 * offset)]
            batch_distances = self.metric.distances(query, vectors[batch])
            if batch_distances.dtype == object:
                batch_distances = np.clip(
                    batch_distances, -_LONG.max, _LONG.max
                ).astype(np.int64)
            indices = np.append(indices, batch)
            distances = np.append(distances, batch_distances)
            top_k = np.lexsort((ids[indices], distances))[: self.k]
            indices = indices[top_k]
            distances = distances[top_k]
            offset = offset + len(batch)
        return indices, distances


def _compute_cell_boxes(
    page: pa.StructScalar, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and half-width of each component's cell, widened for rounding error."""
    cells = np.frombuffer(page["cells"].as_buffer(), np.uint8).reshape(row_count, -1)
    boundaries = np.frombuffer(page["marks"].as_buffer()).reshape(-1, _CELLS + 1)
    centres = boundaries[:, 1:] / 2 + boundaries[:, :-1] / 2
    radii = (boundaries[:, 1:] - centres) * (1 + 1e-9) + 1e-9 * np.abs(centres)
    dimensions = np.arange(cells.shape[1])
    return centres[dimensions, cells], radii[dimensions, cells]


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _may_overflow(*matrices: np.ndarray) -> bool:
    max_abs_sum = sum(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    return max_abs_sum**2 * matrices[0].shape[1] > _LONG.max
