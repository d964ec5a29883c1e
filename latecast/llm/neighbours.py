"""Approximate nearest-neighbour search by inner product over an inverted multi-index.

A query probes cells, nearest first, until it has enough candidates, which are then reranked on the
original vectors. The required search depth depends on the data, so it is calibrated: a sample of
the queries is answered by brute force, and the depth is chosen to reach the target recall on it.

Entries are ordered by cell and split into equally sized shards, so a skewed cell spans multiple
shards. Each task reranks one shard for one block of queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from latecast.llm.multi_index import Codebooks
from latecast.llm.skew import first_per_key, salted_join, slice_count
from latecast.llm.staging import keep, staging
from latecast.llm.tasks import Records, broadcast, map_groups, map_rows, split_batches
from latecast.llm.vectors import to_dense_matrix, is_valid_vector

SAMPLE_VECTORS = 16_384
SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
CALIBRATION_QUERIES = 256

_VECTORS_PER_CELL = 32
_MAX_CENTROIDS = 1024
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """Persisted ``entries`` (``id``, ``vector``, ``cell``) and at most 1024**2 ``cell_sizes``."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    entries: DataFrame


def filter_valid_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector`` for the rows that can be indexed or used as queries.

    Drops rows with a null id and vectors that are null, all zero, or contain a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector hash. Other columns are
    ignored.
    """
    valid_df = embeddings.filter(is_valid_vector(vector_column)).select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    return first_per_key(valid_df.filter("id IS NOT NULL"), "id", xxhash64("vector"))


def build_index(
    vectors: DataFrame, sample_size: int = SAMPLE_VECTORS, seed: int = 42
) -> VectorIndex:
    """Build an index over the output of ``filter_valid_vectors``.

    Codebooks are fitted on at most ``sample_size`` vectors. Shorter vectors are treated as
    zero-padded. Empty input produces an empty index.
    """
    with staging(vectors.sparkSession, "multi-index") as store:
        vectors = store(vectors.select("id", "vector"))
        count, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sampled_vectors = _sample_vectors(vectors, sample_size, seed)["vector"]
        sample = (
            to_dense_matrix(sampled_vectors, dimensions) if count else np.zeros((1, 1))
        )
        num_centroids = min(math.isqrt(count // _VECTORS_PER_CELL) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(sample, num_centroids, seed)
        codebooks_bc = broadcast(vectors.sparkSession, codebooks)

        @arrow_udf("long")
        def assign_cell(column: pa.Array) -> pa.Array:
            return pa.array(
                codebooks_bc.value.cells(to_dense_matrix(column, dimensions))
            )

        entries = keep(
            vectors.withColumn("cell", assign_cell("vector")), "index-entries"
        )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return VectorIndex(codebooks, cell_sizes, entries)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    depth: int | None = None,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` must come from ``filter_valid_vectors``. The score is the double-precision inner
    product, with ties broken by the smaller id. An entry with the query's own id is excluded. If
    there are fewer than ``k`` other entries, all are returned. Each query reranks at least
    ``depth`` entries, chosen by ``calibrate_search_depth`` by default. Empty input returns no rows.
    """
    spark = queries.sparkSession
    with staging(spark, "neighbours") as store:
        queries = store(queries.select("id", "vector"))
        depth = max(depth or calibrate_search_depth(index, queries, k, recall), k + 1)
        num_entries = int(index.cell_sizes.sum())
        shard_size = (
            math.ceil(num_entries / math.ceil(num_entries / shard_vectors))
            if num_entries
            else 1
        )
        probes = store(_plan_probes(index, queries, depth, shard_size))
        block_counts = probes.groupBy("shard").agg(
            slice_count(F.count("*"), block_queries).alias("n")
        )
        query_blocks = salted_join(probes, block_counts, "shard", spread_by="query_id")
        query_blocks = query_blocks.withColumn("block", pmod(xxhash64("query_id"), "n"))
        entries = salted_join(
            _assign_shards(index, shard_size),
            store(block_counts),
            "shard",
            spread_by="id",
        )
        entries = entries.withColumn("block", explode(sequence(lit(0), col("n") - 1)))
        dimensions = index.codebooks.dimensions

        def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _rerank(block, shard, dimensions, k)

        cogrouped = query_blocks.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        return keep(
            _ranked(cogrouped.applyInArrow(rerank, _TOP_K_SCHEMA), k), "neighbours"
        )


def calibrate_search_depth(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = CALIBRATION_QUERIES,
    seed: int = 42,
) -> int:
    """Estimate how many entries each query must rerank to reach the target ``recall``.

    The ground truth comes from a brute-force search for at most ``sample_size`` queries.
    """
    sample = _sample_vectors(queries, sample_size, seed)
    vectors = to_dense_matrix(sample["vector"], index.codebooks.dimensions)
    ground_truth = _brute_force_search(index, sample["id"].to_numpy(), vectors, k)
    true_neighbours = index.entries.join(
        F.broadcast(ground_truth), col("id") == col("vec_id")
    )
    true_cells = dict(
        true_neighbours.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    depths = []
    for query_id, vector in zip(sample["id"].to_pylist(), vectors):
        distances = np.add.outer(*index.codebooks.distances(vector)).ravel()
        for cell in true_cells.get(query_id, ()):
            num_candidates = index.cell_sizes.sum(where=distances <= distances[cell])
            depths.append(num_candidates - index.cell_sizes[cell] + 1)
    depth = int(np.quantile(depths, recall, method="higher")) if depths else 1
    log.info(
        "A recall of %s takes %d of %d entries", recall, depth, index.cell_sizes.sum()
    )
    return depth


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(sample_size).toArrow()


def _assign_shards(index: VectorIndex, shard_size: int) -> DataFrame:
    """Assign entries to shards in cell order, using a hashed position within each cell."""
    sizes = index.cell_sizes
    layout = {
        "cell": np.arange(len(sizes)),
        "start": np.cumsum(sizes) - sizes,
        "size": sizes,
    }
    cells = index.entries.sparkSession.createDataFrame(pa.table(layout)).filter(
        "size > 0"
    )
    position = col("start") + pmod(xxhash64("id"), "size")
    return index.entries.join(F.broadcast(cells), "cell").select(
        "id", "vector", "cell", floor(position / shard_size).alias("shard")
    )


def _plan_probes(
    index: VectorIndex, queries: DataFrame, depth: int, shard_size: int
) -> DataFrame:
    """Return the cells to rerank for each query and shard."""
    index_bc = broadcast(queries.sparkSession, (index.codebooks, index.cell_sizes))

    def generate_probes(records: Records) -> Iterator[tuple]:
        codebooks, cell_sizes = index_bc.value
        sizes = cell_sizes.tolist()
        end_offsets = np.cumsum(cell_sizes).tolist()
        for record in records:
            (query,) = to_dense_matrix(pa.array([record.vector]), codebooks.dimensions)
            cells_by_shard, num_candidates = {}, 0
            for cell in filter(sizes.__getitem__, codebooks.nearest_cells(query)):
                first = end_offsets[cell] - sizes[cell]
                last = end_offsets[cell] - 1
                for shard in range(first // shard_size, last // shard_size + 1):
                    cells_by_shard.setdefault(shard, []).append(cell)
                num_candidates += sizes[cell]
                if num_candidates >= depth:
                    break
            yield from (
                (shard, record.id, query, cells)
                for shard, cells in cells_by_shard.items()
            )

    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "shard long, query_id long, query array<double>, cells array<int>"
    return map_rows(queries.repartition(num_partitions, "id"), generate_probes, schema)


def _rerank(block: pa.Table, shard: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each cell of a shard against the queries that probe it and keep the top ``k``."""
    shard = shard.sort_by("cell")
    queries = to_dense_matrix(block["query"], dimensions)
    vectors = to_dense_matrix(shard["vector"], dimensions)
    probed_cells = pc.list_flatten(block["cells"]).to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), pc.list_value_length(block["cells"]).to_numpy()
    )
    scores = np.full((len(queries), len(vectors)), -np.inf)
    cells = np.unique(shard["cell"].to_numpy(), return_index=True, return_counts=True)
    for cell, start, size in zip(*cells):
        query_rows = query_indices[probed_cells == cell]
        cell_rows = slice(start, start + size)
        scores[query_rows, cell_rows] = queries[query_rows] @ vectors[cell_rows].T
    query_ids = block["query_id"].to_numpy()
    ids = shard["id"].to_numpy()
    return _select_top_k(query_ids, queries, ids, vectors, scores, k)


def _brute_force_search(
    index: VectorIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one full scan of the index."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARD_VECTORS):
            ids = batch["id"].to_numpy()
            vectors = to_dense_matrix(batch["vector"], queries.shape[1])
            scores = queries @ vectors.T
            yield from _select_top_k(
                query_ids, queries, ids, vectors, scores, k
            ).to_batches()

    def merge_partition(records: Records) -> Iterator[tuple]:
        top_k = {}
        for record in records:
            top_k[record.query_id] = _merge_top_k(
                top_k.get(record.query_id, []), record, k
            )
        for query_id, pairs in top_k.items():
            yield query_id, [vec_id for _, vec_id in pairs], [
                score for score, _ in pairs
            ]

    candidates = index.entries.select("id", "vector").mapInArrow(
        score_batches, _TOP_K_SCHEMA
    )
    return _ranked(map_rows(candidates, merge_partition, _TOP_K_SCHEMA), k)


def _select_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Select the top ``k`` entries per query. Unprobed entries must be -inf in ``scores``.

    Floating-point rounding in a matrix product depends on row position. Candidates within rounding
    error of the top ``k`` are therefore rescored row by row, so that identical vectors tie.
    """
    tolerances = 1e-12 * np.abs(vectors).max(initial=0) * np.abs(queries).sum(axis=1)
    top_ids, top_scores = [], []
    for query_id, query, row, tolerance in zip(query_ids, queries, scores, tolerances):
        candidates = np.flatnonzero((row > -np.inf) & (ids != query_id))
        if len(candidates) > k:
            candidates = candidates[
                row[candidates] >= np.partition(row[candidates], -k)[-k] - tolerance
            ]
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_indices = np.lexsort((ids[candidates], -exact_scores))[:k]
        top_ids.append(ids[candidates[top_indices]])
        top_scores.append(exact_scores[top_indices])
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "ids": pa.array(top_ids, pa.list_(pa.int64())),
            "scores": pa.array(top_scores, pa.list_(pa.float64())),
        }
    )


def _merge_top_k(
    top_k: list[tuple[float, int]], candidates, k: int
) -> list[tuple[float, int]]:
    pairs = [*top_k, *zip(candidates.scores, candidates.ids)]
    return sorted(pairs, key=lambda pair: (-pair[0], pair[1]))[:k]


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    def merge_and_rank(records: Records) -> Iterator[tuple]:
        top_k = []
        for record in records:
            top_k = _merge_top_k(top_k, record, k)
        for rank, (score, vec_id) in enumerate(top_k, start=1):
            yield record.query_id, rank, vec_id, score

    schema = "query_id long, rank int, vec_id long, score double"
    return map_groups(candidates, ["query_id"], merge_and_rank, schema)
