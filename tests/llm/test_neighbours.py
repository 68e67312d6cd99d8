import math

import numpy as np
import pytest

from fleetgauge.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from fleetgauge.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).coalesce(2)


def compute_recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Return recall@k against brute force, using every 20th row as a query. Also assert that scores are exact."""
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:k]
    }
    rows = collect_sorted_tuples(neighbours_df, "query_id", "vec_id", "score")
    assert len(rows) == len(ground_truth)
    assert [score for *_, score in rows] == pytest.approx(
        [scores[query_id, vec_id] for query_id, vec_id, _ in rows], rel=1e-12
    )
    return len(ground_truth & {row[:2] for row in rows}) / len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_vector_probes_its_own_bucket_regardless_of_norm():
    hasher = CrossPolytopeHash(16, tables=3, depth=2)
    vectors = np.random.default_rng(0).normal(size=(50, 16))
    for indexed_buckets, probed_buckets in zip(
        hasher.cells(vectors), hasher.cells(vectors * 4, probes=5)
    ):
        assert (
            set(indexed_buckets) <= set(probed_buckets)
            and len(set(probed_buckets)) == 15
        )


def test_recall_on_random_vectors_with_varying_norms_and_oversized_buckets(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1_200, 24)) * rng.uniform(0.5, 2, (1_200, 1))).astype(
        np.float32
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(sample_queries=30, tile_rows=16)
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10, settings
    )
    assert result.probes < result.hashing.axes / 4
    assert compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_clustered_vectors_use_finer_buckets(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(61, 16))[np.arange(1_220) % 61]
        + rng.normal(0, 0.1, (1_220, 16))
    ).astype(np.float32)
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        5,
        SearchSettings(least_cell_rows=1),
    )
    assert result.hashing.depth == 2
    assert compute_recall(result.neighbours, vectors, 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        (7, [3.0]),
        (8, [-1.0, -2.0, 5.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(
            spark, [*rows, (None, [1.0, 2.0]), *enumerate(invalid_vectors, 20)]
        )
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 20
    ).neighbours
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_tuples(neighbours_df) == [
        (0, 1, 4, 3.0),
        (0, 2, 7, 3.0),
        (0, 3, 9, 3.0),
        (0, 4, 8, -5.0),
    ]


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            make_embeddings(spark, []), make_embeddings(spark, []), 3
        ).neighbours.count()
        == 0
    )
