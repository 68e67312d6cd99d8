"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is indexed in one cell per hash table, and each query probes its nearest cells. Spark cogroups vectors and
queries into tiles of bounded size, each of which scores its candidates exactly and emits only the top k per query.

The number of probes needed depends on the data, so it is calibrated: a sample of the queries is answered by brute
force, and the cheapest setting that reaches the target recall on that sample is used for all queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.cross_polytope import CrossPolytopeHash
from fleetgauge.llm.steps import materialise, materialise_with_metrics
from fleetgauge.llm.words import to_list_array, positions_within_runs
from fleetgauge.operators.skew import salted_join

log = logging.getLogger(__name__)

# Approximate limit on the number of elements in a task's intermediate arrays.
_MAX_ARRAY_CELLS = 1 << 20
_SCORED_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for calibration and search.

    Only the ``sample_queries`` and their true neighbours are collected to the driver. The index covers every row.
    """

    target_recall: float = 0.96
    sample_queries: int = 200
    tables: int = 10
    least_cell_rows: int = 64
    tile_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The neighbours, the calibrated settings, and their recall on the sample."""

    neighbours: DataFrame
    hashing: CrossPolytopeHash
    probes: int
    sample_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find each query's approximate top ``k`` neighbours: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the inner product of the original vectors,
    summed in order in double precision. Ties go to the smaller id, and a query never matches its own id. A query whose
    cells hold fewer than ``k`` candidates falls back to brute-force search.

    A row is ignored if its id is null, or its vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts last. Empty input returns no
    neighbours.
    """
    vectors, num_vectors, max_vector_length = _filter_valid_vectors(vectors)
    queries, _, max_query_length = _filter_valid_vectors(queries)
    dimension = 1 << (max(max_vector_length, max_query_length) - 1).bit_length()

    def search(
        query_df: DataFrame, vector_cells: Column, query_cells: Column
    ) -> DataFrame:
        hashed_vectors = vectors.withColumn("cells", vector_cells)
        hashed_queries = query_df.withColumn("cells", query_cells)
        return materialise(
            _search_cells(
                hashed_vectors, hashed_queries, k, dimension, settings.tile_rows
            )
        )

    single_cell = F.array(F.lit(0))
    sample = materialise(
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.sample_queries)
    )
    ground_truth = search(sample, single_cell, single_cell)
    hasher, probes, recall = _calibrate(
        sample, ground_truth.join(vectors, "vec_id"), num_vectors, dimension, settings
    )
    log.info(
        "probing %d cells of %s finds %.3f of the sample's neighbours",
        probes,
        hasher,
        recall,
    )

    neighbours = search(
        queries, _cell_ids_column(hasher, 1), _cell_ids_column(hasher, probes)
    )
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    incomplete_queries, metrics = materialise_with_metrics(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"),
        count=F.count("*"),
    )
    if metrics["count"]:
        neighbours = neighbours.join(complete_ids, "query_id", "left_semi").union(
            search(incomplete_queries, single_cell, single_cell)
        )
    return SearchResult(neighbours, hasher, probes, recall)


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by id, their count and their maximum embedding length."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    materialised, metrics = materialise_with_metrics(
        deduplicated, count=F.count("*"), length=F.max(F.size("embedding"))
    )
    return materialised, metrics["count"], metrics["length"] or 1


def _calibrate(
    sample: DataFrame,
    ground_truth: DataFrame,
    num_vectors: int,
    dimension: int,
    settings: SearchSettings,
) -> tuple[CrossPolytopeHash, int, float]:
    """Choose the greatest hash depth, and then the fewest probes, that reach the target recall.

    Probing all cells at depth 1 always reaches the target.
    """
    query_table = sample.toArrow()
    truth_table = ground_truth.toArrow()
    if not len(truth_table):
        return CrossPolytopeHash(dimension, settings.tables, 1, settings.seed), 1, 1.0
    query_indices = pc.index_in(
        truth_table["query_id"], query_table["vec_id"].combine_chunks()
    ).to_numpy()
    query_vectors, neighbour_vectors = (
        _to_matrix(table["embedding"].combine_chunks(), dimension)
        for table in (query_table, truth_table)
    )

    def iter_trials() -> Iterator[tuple[CrossPolytopeHash, int, float]]:
        max_depth = max(
            1,
            math.floor(math.log(num_vectors / settings.least_cell_rows, 2 * dimension)),
        )
        for depth in range(max_depth, 0, -1):
            hasher = CrossPolytopeHash(dimension, settings.tables, depth, settings.seed)
            neighbour_cells, probes = hasher.cells(neighbour_vectors).tolist(), 0
            while probes < hasher.axes:
                probes = min(hasher.axes, math.floor(probes * 1.2) + 1)
                probed_cells = [
                    set(cells)
                    for cells in _hash_to_cells(
                        query_vectors, hasher, probes
                    ).to_pylist()
                ]
                num_missed = sum(
                    probed_cells[query_index].isdisjoint(cells)
                    for query_index, cells in zip(query_indices, neighbour_cells)
                )
                yield hasher, probes, 1 - num_missed / len(neighbour_cells)

    return next(
        trial for trial in iter_trials() if trial[2] >= min(settings.target_recall, 1)
    )


def _cell_ids_column(hasher: CrossPolytopeHash, probes: int) -> Column:
    def hash_batch(embeddings: pa.Array) -> pa.Array:
        return _hash_to_cells(_to_matrix(embeddings, hasher.dimension), hasher, probes)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for an inferred filter.
    return F.arrow_udf(hash_batch, "array<long>").asNondeterministic()("embedding")


def _search_cells(
    hashed_vectors: DataFrame,
    hashed_queries: DataFrame,
    k: int,
    dimension: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` vectors among those that share one of its ``cells``.

    To handle skew, a large cell's vectors and queries are both split into blocks, and each pair of blocks is a tile.
    """
    sides = [
        df.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        for df in (hashed_vectors, hashed_queries)
    ]
    block_columns = ["vector_block", "query_block"]
    num_blocks = F.ceil(F.count("*") / tile_rows)
    side_counts = [
        df.groupBy("cell").agg(num_blocks.alias(name))
        for df, name in zip(sides, block_columns)
    ]
    block_counts = materialise(side_counts[0].join(side_counts[1], "cell"))

    def group_by_tile(df: DataFrame, block_column: str, other_block_column: str):
        with_block = salted_join(
            df, block_counts, ["cell"], spread_by=["vec_id"]
        ).withColumn(block_column, F.pmod(F.xxhash64("vec_id"), block_column))
        return with_block.withColumn(
            other_block_column,
            F.explode(F.sequence(F.lit(0), F.col(other_block_column) - 1)),
        ).groupBy("cell", *block_columns)

    tiles = group_by_tile(sides[0], *block_columns).cogroup(
        group_by_tile(sides[1], *reversed(block_columns))
    )
    scored = tiles.applyInArrow(
        lambda vectors, queries: _top_k_in_tile(vectors, queries, k, dimension),
        _SCORED_SCHEMA,
    )
    # dense_rank gives a neighbour found in several tables one rank, and Spark also applies the limit before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        scored.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _hash_to_cells(
    vectors: np.ndarray, hasher: CrossPolytopeHash, probes: int
) -> pa.Array:
    batch_size = max(
        1, _MAX_ARRAY_CELLS // (hasher.axes * (probes if hasher.depth > 1 else 1))
    )
    cells = np.vstack(
        [
            hasher.cells(vectors[start:][:batch_size], probes)
            for start in range(0, len(vectors), batch_size)
        ]
    )
    return to_list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))


def _top_k_in_tile(
    vectors: pa.Table, queries: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return the top ``k`` vectors for each query in a tile.

    A matrix product selects candidates, which are rescored in a fixed summation order so that equal vectors tie exactly.
    """
    vec_ids, query_ids = (table["vec_id"].to_numpy() for table in (vectors, queries))
    vector_matrix, query_matrix = (
        _to_matrix(table["embedding"].combine_chunks(), dimension)
        for table in (vectors, queries)
    )
    approx_scores = query_matrix @ vector_matrix.T
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        kth_score = np.partition(
            np.where(is_candidate, approx_scores, -np.inf), -k, axis=1
        )[:, -k]
        tolerance = (
            4
            * dimension
            * np.finfo(float).eps
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max()
        )
        is_candidate &= approx_scores >= (kth_score - tolerance)[:, None]

    query_indices, vector_indices = np.nonzero(is_candidate)
    scores = np.zeros(len(query_indices))
    batch_size = max(1, _MAX_ARRAY_CELLS // dimension)
    for start in range(0, len(query_indices), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] += np.cumsum(
            query_matrix[query_indices[batch]] * vector_matrix[vector_indices[batch]],
            axis=1,
        )[:, -1]
    top_k = np.lexsort((vec_ids[vector_indices], -scores, query_indices))[
        positions_within_runs(is_candidate.sum(axis=1)) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": vec_ids[vector_indices[top_k]],
            "score": scores[top_k],
        }
    )
