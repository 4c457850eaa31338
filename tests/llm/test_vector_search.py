import random
from itertools import zip_longest

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, vector_search
from tallyhouse.llm.vector_search import (
    InnerProduct,
    SquaredEuclidean,
    find_nearest_neighbours,
)
from tests.support.compare import assert_same_rows

TERMS = {InnerProduct: lambda a, b: a * b, SquaredEuclidean: lambda a, b: (a - b) ** 2}


def make_vectors_df(spark, rows, element_type):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return df.selectExpr(
        "*", "'x' AS score", "'x' AS rank", "NULL AS shard", "1 AS query_id"
    )


def brute_force(query_rows, rows, k, metric):
    for query_id, query in query_rows:
        candidates = [
            (
                vec_id,
                sum(
                    TERMS[metric](*pair)
                    for pair in zip_longest(query, vector, fillvalue=0)
                ),
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        candidates.sort(
            key=lambda candidate: (metric.sign * candidate[1], candidate[0])
        )
        yield from (
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(candidates[:k], 1)
        )


@pytest.mark.parametrize(
    "metric, kind", [(InnerProduct, "int"), (SquaredEuclidean, "double")]
)
def test_multi_page_search_with_ties_and_duplicate_vectors_matches_brute_force(
    spark, metric, kind
):
    rng = random.Random(1)
    scale = 1 if kind == "int" else 0.25
    dims = enumerate(rng.choices([0, 3, 6, 6], k=600))
    rows = [(n, [scale * rng.randint(-4, 4) for _ in range(dim)]) for n, dim in dims]
    rows += [(n, [4 * scale] * 6) for n in range(600, 900)]
    queries_df = make_vectors_df(spark, rows[::3], kind)
    vectors_df = make_vectors_df(spark, rows, kind)
    result = find_nearest_neighbours(
        queries_df, vectors_df, 5, metric, skip_own_id=True, page_components=1500
    )
    assert_same_rows(result, brute_force(rows[::3], rows, 5, metric))


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [0.0, 0.0])]
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [9.0, 9.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = make_vectors_df(spark, rows, "float")
    result = find_nearest_neighbours(vectors_df, vectors_df, skip_own_id=True)
    assert_same_rows(result, brute_force(valid_rows, valid_rows, 10, InnerProduct))


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    result = find_nearest_neighbours(
        make_vectors_df(spark, rows[:1], "long"), make_vectors_df(spark, rows, "long")
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, 1 - 2**63)]
    assert_same_rows(
        result, [(1, rank, *neighbour) for rank, neighbour in enumerate(expected, 1)]
    )


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [], "int")
    single_df = make_vectors_df(spark, [(1, [1])], "int")
    for queries_df, vectors_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(
            queries_df, vectors_df, skip_own_id=True
        ).isEmpty()


def test_bounds_prune_most_exact_distance_computations():
    exact_counts = []

    class CountingInnerProduct(InnerProduct):
        @staticmethod
        def distances(query, exact):
            exact_counts.append(len(exact))
            return InnerProduct.distances(query, exact)

    def make_page(matrix):
        ids = np.arange(len(matrix))
        batch = pa.record_batch(
            {"vec_id": ids, "embedding": list(matrix), "shard": ids}
        )
        return pa.record_batch(vector_search._build_page(batch)).to_struct_array()

    matrix = np.random.default_rng(0).normal(size=(5000, 32))
    tile = pa.record_batch({"page": make_page(matrix), "block": make_page(matrix[:20])})
    list(
        vector_search._PageSearcher(10, CountingInnerProduct, True, matrix.dtype)(tile)
    )
    assert sum(exact_counts) < 0.03 * 20 * 5000


def test_query_matches_reference_sql(spark, large_corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    result = queries.top_inner_products(spark, large_corpus_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result, expected)
