import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from latecast.llm import jobs, jobs_sql
from latecast.llm.embedding_dedup import find_near_duplicate_vectors
from latecast.llm.subspaces import Subspaces
from latecast.llm.vectors import l2_normalise_rows
from latecast.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_id,
    run_corpus_sql,
    reference_connected_components,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("threshold, cuts", [(0.98, 0), (0.98, 6), (0.9, 3), (0.5, 12)])
def test_each_close_pair_is_assigned_to_exactly_one_cell(threshold, cuts):
    subspaces = Subspaces(10, 4, threshold)
    unit_vectors = l2_normalise_rows(np.random.default_rng(1).normal(size=(200, 10)))
    block = subspaces.block(
        subspaces.points(unit_vectors, subspaces.rotation(1)), 1
    ).astype(float)
    cells = defaultdict(list)
    for row, cell, shift_mask in zip(
        *(array.tolist() for array in subspaces.cells(block, cuts))
    ):
        cells[cell].append((row, shift_mask))
    pair_counts = Counter(
        (left, right)
        for members in cells.values()
        for (left, left_mask), (right, right_mask) in combinations(sorted(members), 2)
        if not left_mask & right_mask
    )
    close_pairs = np.argwhere(np.triu(subspaces.in_range(block, block), 1)).tolist()
    assert close_pairs and all(
        pair_counts[left, right] == 1 for left, right in close_pairs
    )


def test_near_duplicates_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 10))
    vectors = centres[rng.choice(12, 150, p=[0.45] + [0.05] * 11)]
    vectors = vectors + rng.normal(0, 0.14, vectors.shape)
    vectors[140:] = vectors[0]
    vectors[5, -1] = 0
    labels = [int(vec_id % 7 == 3) for vec_id in range(150)]
    unit_vectors = l2_normalise_rows(vectors)
    edges = [
        (left, right)
        for left, right in combinations(range(150), 2)
        if labels[left] == labels[right]
        and unit_vectors[left] @ unit_vectors[right] >= 0.98
    ]

    scales = [{1: 1e300, 2: 1e-300, 141: 3}.get(vec_id, 1) for vec_id in range(150)]
    rows = [
        (vec_id, (vectors[vec_id] * scales[vec_id]).tolist(), labels[vec_id])
        for vec_id in range(150)
    ]
    rows[5] = (5, rows[5][1][:-1], labels[5])
    first_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 10,
        *([value, *first_vector[1:]] for value in (None, math.nan, math.inf)),
    ]
    rows += [(200 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(300, first_vector, None), (301, first_vector, None)]
    component_ids = reference_connected_components(
        [vec_id for vec_id, _, _ in rows], edges
    )
    degrees = Counter(node for edge in edges for node in edge)

    embeddings_df = create_local_df(
        spark, [*rows, rows[0], (None, first_vector, 0)], SCHEMA
    )
    embeddings_df = embeddings_df.withColumns({"id": lit(0), "kept": lit("x")})
    result_df = find_near_duplicate_vectors(
        embeddings_df, label_column="label", block_width=4, tile_vectors=24
    )
    assert len(edges) > 500
    assert collect_by_id(result_df, "vec_id") == {
        vec_id: {
            "n_links": degrees[vec_id],
            "component_id": component_id,
            "kept": component_id == vec_id,
        }
        for vec_id, component_id in component_ids.items()
    }


def test_job_matches_reference_sql(spark, small_dir):
    result = jobs.find_near_duplicate_embeddings(spark, small_dir).toArrow()
    assert_same_rows(result, run_corpus_sql(jobs_sql.COSINE_COMPONENTS_SQL, small_dir))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
    )
