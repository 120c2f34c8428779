"""Tests that the pivot index matches brute-force k-NN search and prunes the search space."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.llm import pivot_search
from staywise.llm.pivot_search import PivotIndex, quantize, run_nearest_vectors
from staywise.operators.rows import literal_table
from tests.llm.support import expected, with_colliding_columns
from tests.support import assert_rows_equal, assert_tables_equal

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbors = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector, strict=False))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return neighbors


@pytest.mark.parametrize("scale", [3, 10**9])
def test_top_k_handles_ties_skew_and_scores_beyond_double_precision(strained, scale):
    matrix = np.random.default_rng(1).integers(-scale, scale, (600, 4))
    matrix[::3], matrix[20] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = literal_table(strained, vectors.items(), SCHEMA)
    index = PivotIndex(vectors_df, pivots=6, sample_rows=200, cell_rows=30)
    assert_rows_equal(
        index.top_k(vectors_df.filter("vec_id % 20 = 0"), 7),
        brute_force_knn(vectors, range(0, 600, 20), 7),
    )


def test_prunes_distant_clusters(spark):
    rng = np.random.default_rng(1)
    centroids = np.tile(1_000 * np.eye(8, dtype=int), (101, 1))
    vectors = dict(
        enumerate((centroids + rng.integers(0, 30, centroids.shape)).tolist())
    )
    vectors_df = literal_table(spark, vectors.items(), SCHEMA)
    with patch.object(
        pivot_search, "_search", wraps=pivot_search._search
    ) as search_spy:
        neighbors_df = PivotIndex(vectors_df, pivots=24).top_k(
            vectors_df.filter("vec_id < 16"), 5
        )
    assert_rows_equal(neighbors_df, brute_force_knn(vectors, range(16), 5))
    assert (
        sum(call.args[1].count() for call in search_spy.call_args_list)
        < 0.3 * 16 * 24 * 4
    )


def test_handles_edge_cases_and_column_collisions(spark):
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [float("nan")]),
        (10, [float("-inf")]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, -0.01]),
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (2, [0.75]),
        (3, []),
        (4, [0.25] * 3_000),
        *invalid_rows,
    ]
    vectors_df = with_colliding_columns(
        literal_table(spark, rows, "vec_id bigint, raw array<double>"),
        "score",
        "annulus",
    )
    vectors_df = vectors_df.withColumn("vector", quantize(F.col("raw"), 4))
    vectors = {1: [4, -1], 2: [2], 3: [], 4: [1] * 3_000}
    index = PivotIndex(vectors_df)
    assert_rows_equal(
        index.top_k(vectors_df, 20), brute_force_knn(vectors, vectors, 20)
    )
    assert_rows_equal(index.top_k(vectors_df.limit(0), 20), [])
    assert_rows_equal(PivotIndex(vectors_df.limit(0)).top_k(vectors_df, 20), [])


def test_matches_reference_sql_on_sample_data(spark, data_root):
    assert_tables_equal(
        run_nearest_vectors(spark, f"{data_root}/sf0.1"),
        expected(f"{data_root}/sf0.1", "nearest_vectors"),
    )
