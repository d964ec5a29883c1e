"""Find near-duplicate embeddings with an exact subspace pigeonhole join (see ``subspaces``).

1. Deduplicate identical vectors, keeping one representative and a copy count.
2. For each block, assign a vector's coordinates in that block to every grid cell within range.
   Split large cells into tiles.
3. Run a range join in each tile to find vectors with a candidate match. Only these are joined
   back to their full vectors.
4. Verify candidates by cosine similarity, each pair in the first block that finds it. A tile
   returns a count and one edge per vector rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log2,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from latecast.llm.components import connected_components
from latecast.llm.skew import (
    first_per_key,
    replicate_to_tiles,
    salted_join,
    slice_count,
    with_group_summary,
)
from latecast.llm.staging import Materializer, keep, staging
from latecast.llm.subspaces import MAX_CUTS_PER_COORDINATE, Subspaces
from latecast.llm.tasks import split_batches
from latecast.llm.vectors import (
    to_list_array,
    to_dense_matrix,
    is_valid_vector,
    l2_normalise_rows,
)

TILE_VECTORS = 2048

_CELL_KEYS = ["label", "block", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_VECTOR_BATCH_SIZE = 4096
# A cut shrinks a cell by less than half, because points near it are replicated to both sides.
_CUTS_PER_HALVING = 1.4


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    label_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_width: int = 8,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 42,
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their double-precision cosine similarity is at least ``threshold``
    and, if ``label_column`` is set, their labels match. There are no false negatives for any seed.
    ``component_id`` is the smallest id in the connected component; that vector is marked ``kept``.

    A vector has no links if it is null or zero, contains a null or non-finite element, or has a
    null label. Shorter vectors are zero-padded. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the one with the smallest hash. Other columns are ignored. Empty
    input returns an empty result.
    """
    if not -1 <= threshold <= 1 or not 1 <= block_width <= 15:
        raise ValueError(
            "threshold must be between -1 and 1, and block_width between 1 and 15"
        )
    vectors_df = embeddings_df.select(
        col(id_column).cast("long").alias("id"),
        (col(label_column).cast("string") if label_column else lit("")).alias("label"),
        when(is_valid_vector(vector_column), col(vector_column)).alias("vector"),
    ).filter("id IS NOT NULL")
    with staging(embeddings_df.sparkSession, "embedding-dedup") as materialize:
        vectors_df = materialize(
            first_per_key(vectors_df, "id", xxhash64("label", "vector"))
        )
        valid_df = vectors_df.dropna()
        dimensions = valid_df.agg(F.max(size("vector"))).first()[0] or 1
        subspaces = Subspaces(dimensions, block_width, threshold)

        hash_columns = {
            f"digest_{n}": xxhash64(lit(n), "label", "vector") for n in range(2)
        }
        hash_groups_df = with_group_summary(
            valid_df.withColumns(hash_columns), list(hash_columns), "id"
        )
        copies_df = materialize(
            hash_groups_df.select("id", "first", col("size").alias("copies"))
        )
        distinct_df = valid_df.join(copies_df.filter("id = first").drop("first"), "id")
        points_df = materialize(_with_rotated_vectors(distinct_df, subspaces, seed))
        links_df = materialize(
            _find_links(points_df, subspaces, tile_vectors, materialize)
        )

        edges_df = links_df.select("id", "root").union(copies_df.select("id", "first"))
        link_counts_df = links_df.groupBy(col("id").alias("first")).agg(
            F.sum("links").alias("links")
        )
        degrees_df = salted_join(
            copies_df, link_counts_df, "first", spread_by="id", how="left"
        )
        nodes_df = vectors_df.select("id").join(degrees_df, "id", "left")
        result_df = nodes_df.join(
            connected_components(edges_df, materialize), "id", "left"
        ).select(
            col("id").alias(id_column),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            coalesce("component", "id").alias("component_id"),
            isnull("component").alias("kept"),
        )
        return keep(result_df, "near-duplicate-vectors")


def _with_rotated_vectors(
    vectors_df: DataFrame, subspaces: Subspaces, seed: int
) -> DataFrame:
    rotation_broadcast = vectors_df.sparkSession.sparkContext.broadcast(
        subspaces.rotation(seed)
    )

    @arrow_udf("array<smallint>")
    def rotate_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalise_rows(to_dense_matrix(vectors, subspaces.dimensions))
        return to_list_array(subspaces.points(unit_vectors, rotation_broadcast.value))

    return vectors_df.withColumn("point", rotate_vectors("vector"))


def _find_links(
    points_df: DataFrame,
    subspaces: Subspaces,
    tile_vectors: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each linked vector's ``links`` count and local component ``root``, per tile."""
    cells_df = with_group_summary(
        materialize(_assign_grid_cells(points_df, subspaces, tile_vectors)),
        _CELL_KEYS,
        "id",
    )
    n_slices = slice_count("size", tile_vectors)
    tiles_df = replicate_to_tiles(
        cells_df, pmod(xxhash64("id"), n_slices), n_slices
    ).drop("size")

    def range_join(tile: pa.Table) -> pa.Table:
        block = to_dense_matrix(tile["coordinates"], subspaces.width)
        build_indices, probe_indices, is_candidate = _get_tile_candidate_pairs(
            tile, block, subspaces
        )
        candidate_indices = np.union1d(
            build_indices[is_candidate.any(axis=1)],
            probe_indices[is_candidate.any(axis=0)],
        )
        return tile.drop_columns("coordinates").take(candidate_indices)

    def verify_pairs(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, subspaces)

    candidates_df = tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        range_join, tiles_df.drop("coordinates").schema
    )
    candidate_vectors_df = candidates_df.join(points_df.drop("label"), "id")
    return candidate_vectors_df.groupBy(*_TILE_KEYS).applyInArrow(
        verify_pairs, "id long, links long, root long"
    )


def _assign_grid_cells(
    points_df: DataFrame, subspaces: Subspaces, tile_vectors: int
) -> DataFrame:
    """Assign each block of each point to its grid cells. Labels with more rows get finer grids."""
    with_label_size_df = with_group_summary(
        points_df.select("id", "label", "point"), ["label"], "id"
    )
    target_cuts = ceil(_CUTS_PER_HALVING * log2(2 * col("size") / tile_vectors))
    max_cuts = lit(MAX_CUTS_PER_COORDINATE * subspaces.width)
    with_cuts_df = with_label_size_df.withColumn(
        "cuts", least(greatest(target_cuts, lit(0)), max_cuts)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _VECTOR_BATCH_SIZE):
            cut_counts = batch["cuts"].to_numpy()
            for n_cuts in np.unique(cut_counts).tolist():
                sub_batch = batch.filter(cut_counts == n_cuts)
                coordinates = to_dense_matrix(
                    sub_batch["point"], subspaces.blocks * subspaces.width
                )
                for block_index in range(subspaces.blocks):
                    block = subspaces.block(coordinates, block_index)
                    row_indices, cells, shifted = subspaces.cells(block, n_cuts)
                    yield pa.record_batch(
                        {
                            "id": sub_batch["id"].take(row_indices),
                            "label": sub_batch["label"].take(row_indices),
                            "block": np.full(len(row_indices), block_index, np.int32),
                            "cell": cells,
                            "shifted": shifted.astype(np.int16),
                            "coordinates": to_list_array(
                                block[row_indices].astype(np.int16)
                            ),
                        }
                    )

    schema = "id long, label string, block int, cell long, shifted smallint, coordinates array<smallint>"
    return with_cuts_df.select("id", "label", "point", "cuts").mapInArrow(
        assign_cells, schema
    )


def _get_tile_candidate_pairs(
    tile: pa.Table, block: np.ndarray, subspaces: Subspaces
) -> tuple[np.ndarray, ...]:
    """Return build-side and probe-side indices, and a mask of the candidates this tile owns."""
    build_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("held", "probe")
    )
    ids = tile["id"].to_numpy()
    shifted = tile["shifted"].to_numpy()
    is_candidate = subspaces.in_range(block[build_indices], block[probe_indices])
    is_candidate &= (shifted[build_indices, None] & shifted[probe_indices]) == 0
    if tile["low"][0] == tile["high"][0]:
        is_candidate &= ids[build_indices, None] < ids[probe_indices]
    return build_indices, probe_indices, is_candidate


def _verify_tile_pairs(tile: pa.Table, subspaces: Subspaces) -> pa.Table:
    points = to_dense_matrix(tile["point"], subspaces.blocks * subspaces.width)
    block_index = tile["block"][0].as_py()
    build_indices, probe_indices, is_linked = _get_tile_candidate_pairs(
        tile, subspaces.block(points, block_index), subspaces
    )
    for earlier_index in range(block_index):
        if is_linked.any():
            block = subspaces.block(points, earlier_index)
            is_linked &= ~subspaces.in_range(block[build_indices], block[probe_indices])
    unit_vectors = l2_normalise_rows(
        to_dense_matrix(tile["vector"], subspaces.dimensions)
    )
    is_linked &= (
        unit_vectors[build_indices] @ unit_vectors[probe_indices].T
        >= subspaces.threshold
    )

    ids = tile["id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for row in np.flatnonzero(is_linked.any(axis=1)):
        build_index = build_indices[row]
        match_indices = probe_indices[is_linked[row]]
        link_counts[build_index] += copy_counts[match_indices].sum()
        link_counts[match_indices] += copy_counts[build_index]
        if (roots[match_indices] != roots[build_index]).any():
            roots_to_merge = np.append(roots[match_indices], roots[build_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
