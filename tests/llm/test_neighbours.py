import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from latecast.llm import jobs
from latecast.llm.multi_index import Codebooks
from latecast.llm.neighbours import (
    build_index,
    calibrate_search_depth,
    find_nearest_neighbours,
    filter_valid_vectors,
)
from latecast.session import create_local_df
from tests.llm.helpers import run_corpus_sql

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_id: int, k: int) -> list:
    scores = {
        vec_id: math.fsum(np.multiply(vector, vectors[query_id]))
        for vec_id, vector in vectors.items()
    }
    return sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]


def collect_neighbours(result_df, vectors: dict) -> dict:
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id])
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    return neighbours


def recall(neighbours: dict, vectors: dict, k: int) -> float:
    hits = [
        len({*vec_ids} & {*brute_force_top_k(vectors, query_id, k)})
        for query_id, vec_ids in neighbours.items()
    ]
    return np.mean(hits) / k


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(3)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9, seed=1)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.nearest_cells(query)) == np.argsort(cell_distances).tolist()


def test_nearest_embeddings_job_meets_recall_target(spark, medium_dir):
    rows = run_corpus_sql("FROM embeddings", medium_dir).to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    neighbours = collect_neighbours(
        jobs.find_nearest_embeddings(spark, medium_dir), vectors
    )
    assert {query_id: len(vec_ids) for query_id, vec_ids in neighbours.items()} == {
        vec_id: 20 for vec_id in vectors if vec_id % 20 == 0
    }
    assert recall(neighbours, vectors, 20) >= 0.95


def test_clustered_vectors_reach_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8, 16))[rng.integers(8, size=3000)]
    vectors = dict(enumerate(points + rng.normal(0, 0.1, points.shape)))
    index = build_index(
        filter_valid_vectors(create_local_df(spark, vectors.items(), SCHEMA)), 500
    )
    queries_df = index.entries.filter("id < 20")
    depth = calibrate_search_depth(index, queries_df, k=5, recall=0.96)
    assert index.cell_sizes.sum() == 3000 and depth < 750
    neighbours = collect_neighbours(
        find_nearest_neighbours(index, queries_df, 5, depth=depth, shard_vectors=200),
        vectors,
    )
    assert len(neighbours) == 20 and recall(neighbours, vectors, 5) >= 0.95


def test_exhaustive_search_is_exact_with_ties_and_invalid_rows(spark):
    points = np.random.default_rng(5).normal(size=(90, 5))
    points[30:60], points[7, -1] = points[0], 0
    vectors = dict(enumerate(points, start=-10))
    rows = [
        (vec_id, np.trim_zeros(vector).tolist()) for vec_id, vector in vectors.items()
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [None, 9.0],
        [math.nan, 9.0],
        [math.inf, 9.0],
    ]
    rows += [*enumerate(invalid_vectors, start=200), rows[0], (None, [9.0] * 5)]
    index = build_index(
        filter_valid_vectors(
            create_local_df(spark, rows, SCHEMA).withColumn("id", lit(0))
        )
    )
    result_df = find_nearest_neighbours(
        index, index.entries, 8, depth=90, shard_vectors=16, block_queries=32
    )
    assert collect_neighbours(result_df, vectors) == {
        vec_id: brute_force_top_k(vectors, vec_id, 8) for vec_id in vectors
    }


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_neighbours_when_index_is_smaller_than_k(spark, count):
    vectors = {vec_id: [vec_id + 1.0] for vec_id in range(count)}
    index = build_index(
        filter_valid_vectors(create_local_df(spark, vectors.items(), SCHEMA))
    )
    neighbours = collect_neighbours(
        find_nearest_neighbours(index, index.entries, 20), vectors
    )
    assert neighbours == {
        vec_id: brute_force_top_k(vectors, vec_id, 20) for vec_id in vectors
    }
