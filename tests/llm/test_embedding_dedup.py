"""Tests for embedding deduplication, checking the subspace join against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rateloom.llm import plans
from rateloom.llm.embedding_dedup import find_embedding_near_duplicates
from rateloom.llm.plans_sql import EMBEDDING_DUPLICATES
from tests.llm.sql import assert_matches_corpus_sql
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table))


@pytest.mark.parametrize(
    "shape", [{}, {"block_dims": 3, "cell_rows": 40, "tile_rows": 120}]
)
def test_counts_each_similar_pair_once_without_false_positives(spark, shape):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((60, 20))
    cluster_ids = np.concatenate([np.zeros(300, int), rng.integers(0, 60, 600)])
    matrix = (
        centroids[cluster_ids] + 0.24 * rng.standard_normal((900, 20))
    ) * rng.uniform(0.1, 9, (900, 1))
    matrix = np.vstack([matrix, matrix[rng.integers(0, 900, 100)]])
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.95
    component_ids = find_connected_components(
        range(1000), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            row,
            int(adjacency[row].sum()) - 1,
            component_ids[row],
            component_ids[row] == row,
        )
        for row in range(1000)
    ]
    assert 100 < len(set(component_ids.values())) < 700
    assert_same_rows(
        find_embedding_near_duplicates(
            make_vectors_df(spark, enumerate(matrix.tolist())), **shape
        ),
        expected,
    )


def test_edge_case_vectors(spark):
    # The cosine similarity of the first two vectors is exactly 19 / 20.
    valid_rows = [
        (1, [1, 0, 0, 0, 0]),
        (2, [19, 6, 1, 1, 1]),
        (3, [1e300, 1e300]),
        (4, [1e-320, 1e-320]),
    ]
    duplicate_rows = [(5, [-1.0]), (5, [-1.0]), (6, [-2.0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [-0.0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, math.inf],
    ]
    rows = [
        *valid_rows,
        *duplicate_rows,
        (None, [1, 1]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (None, 0, None, True),
    ]
    expected += [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (6, 2, 5, False),
        *((row, 0, row, True) for row in range(10, 18)),
    ]
    assert_same_rows(
        find_embedding_near_duplicates(make_vectors_df(spark, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_near_duplicates(make_vectors_df(spark, [])).collect() == []


def test_plan_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        plans.embedding_duplicates(spark, sample_dir), sample_dir, EMBEDDING_DUPLICATES
    )
