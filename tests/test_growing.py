"""Tests for building trees within a single task, using small synthetic binned arrays."""

import math

import numpy as np
import pytest

from latecast.models import boosting, families, growing
from latecast.models.blocks import BinnedRows
from latecast.models.design import BinLayout
from latecast.models.growing import TreeBuilder, FrontierNodes, Samples, tree_hashes
from latecast.models.trees import LEAF, Nodes


def make_binned_rows(
    numeric_features: list[np.ndarray], categories: np.ndarray
) -> BinnedRows:
    """Bin numeric features and one categorical feature, all with zero-based integer values."""
    upper_bounds = [np.arange(feature.max() + 1.0) for feature in numeric_features]
    num_categories = int(categories.max()) + 1
    bins = BinLayout(
        upper_bounds,
        [False] * len(upper_bounds),
        len(upper_bounds) + num_categories,
        len(upper_bounds) + 1,
    )
    bin_indices = (
        np.array([*numeric_features, categories]) + bins.first[: bins.features, None]
    )
    return BinnedRows(
        bin_indices.astype(bins.dtype),
        bins,
        np.minimum(np.arange(bins.width), len(upper_bounds)),
    )


def make_grower(
    binned: BinnedRows, max_features: int, random_thresholds: bool = False
) -> TreeBuilder:
    return TreeBuilder(
        binned.bins, (1.0, 1.0), max_features, math.inf, 1, False, random_thresholds, 42
    )


def make_root_nodes(
    node_ids: np.ndarray, labels: np.ndarray
) -> tuple[FrontierNodes, Samples]:
    tree_ids = np.arange(node_ids.max() + 1)
    class_counts = np.bincount(
        2 * node_ids + labels, minlength=2 * len(tree_ids)
    ).reshape(-1, 2)
    roots = FrontierNodes(
        tree_ids, tree_hashes(42, tree_ids), *class_counts.T, np.zeros_like(tree_ids)
    )
    return roots, Samples(np.arange(len(node_ids)), node_ids, 2 + labels)


def test_deep_tree_is_not_copied_at_every_level(monkeypatch):
    binned = make_binned_rows([], np.arange(600) % 300)
    labels = np.arange(600) % 2
    root, (frontier, samples) = Nodes.leaves(0, 0, [0.5]), make_root_nodes(
        0 * labels, labels
    )
    original_leaves, allocations = Nodes.leaves, []
    monkeypatch.setattr(
        Nodes, "leaves", lambda *args: allocations.append(1) or original_leaves(*args)
    )
    tree = make_grower(binned, 17).grow(root, frontier, binned, samples)
    assert np.array_equal(tree.value[tree.route(binned)[0]], labels)
    assert tree.level.max() >= 150 and len(allocations) <= math.log2(tree.size)


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_large_nodes_do_not_rescan_categories_at_every_level(
    monkeypatch, random_thresholds
):
    rng = np.random.default_rng(4)
    node_ids, numeric, categories, labels = (
        rng.integers(0, high, 20_000) for high in (2, 40, 100, 2)
    )
    binned, (frontier, samples) = make_binned_rows(
        [numeric], categories
    ), make_root_nodes(node_ids, labels)
    builder = make_grower(binned, 10, random_thresholds)
    roots = Nodes.leaves([0, 1], 0, [0.5, 0.5])
    original_tried_categories = TreeBuilder._tried_categories
    samples_read = []

    def spy_tried_categories(*args):
        samples_read[-1] += len(args[-1].row)
        return original_tried_categories(*args)

    def grow_trees() -> Nodes:
        samples_read.append(0)
        return builder.grow(roots, frontier, binned, samples)

    monkeypatch.setattr(TreeBuilder, "_tried_categories", spy_tried_categories)
    actual = grow_trees()
    monkeypatch.setattr(growing, "_FEWEST_SAMPLES_TO_KEEP", binned.rows, raising=False)
    assert all(map(np.array_equal, actual, grow_trees()))
    assert samples_read[0] < 0.7 * samples_read[1]


@pytest.mark.parametrize("depth", [None, 1, 3, 6])
def test_vectorized_traversal_matches_per_row_traversal(depth):
    rng = np.random.default_rng(5)
    numeric, categories, labels = (rng.integers(0, high, 9000) for high in (12, 9, 2))
    binned, (frontier, samples) = make_binned_rows(
        [numeric], categories
    ), make_root_nodes(0 * labels, labels)
    tree = make_grower(binned, 3).grow(
        Nodes.leaves(0, 0, [0.5]), frontier, binned, samples
    )
    expected = []
    for features in np.column_stack([numeric, np.eye(9)[categories]]):
        node = 0
        while tree.left[node] != LEAF and tree.level[node] != depth:
            node = tree.left[node] + (features[tree.slot[node]] > tree.threshold[node])
        expected.append(node)
    assert tree.descend(binned, samples.row, samples.at, depth).tolist() == expected


@pytest.mark.parametrize("width", [2, 63, 64, 16_383, 16_384])
def test_split_search_eventually_covers_every_slot(width):
    binned = make_binned_rows([], np.arange(width))
    labels = np.arange(width) % 2
    builder, (root, samples) = make_grower(binned, math.isqrt(width)), make_root_nodes(
        0 * labels, labels
    )
    rows = builder.lay_out(binned)
    samples = samples.by_node(1)
    seen = set()
    for num_tried in range(0, width, builder.tries):
        bin_counts = builder.tally(
            root._replace(tried=np.array([num_tried])), rows, samples
        )
        assert len(bin_counts.bin) == builder.tries
        seen.update(bin_counts.bin.tolist())
    assert sorted(seen) == [*range(width)]


@pytest.mark.parametrize("copies", [1, 2**24])
def test_bin_counts_apply_sample_weights_to_every_feature(copies):
    rng = np.random.default_rng(1)
    node_ids, numeric, categories, labels = (
        rng.integers(0, high, 900) for high in (40, 9, 5, 2)
    )
    binned, (frontier, samples) = make_binned_rows(
        [numeric], categories
    ), make_root_nodes(node_ids, labels)
    builder = make_grower(binned, binned.bins.width)
    samples = samples._replace(code=2 * copies + labels).by_node(40)
    expected = np.zeros((40, 14, 2), int)
    np.add.at(expected, (node_ids, binned.cells, labels), copies)
    nonempty_bins = expected.any(axis=2).nonzero()
    bin_counts = builder.tally(frontier, builder.lay_out(binned), samples)
    assert np.array_equal(bin_counts, [*nonempty_bins, *expected[nonempty_bins].T])


@pytest.mark.parametrize("spread", [0.0, 0.001, 3.0])
def test_histograms_stay_exact_when_many_rows_share_a_bin(spread):
    rng, num_rows = np.random.default_rng(2), 100_001
    binned = make_binned_rows(
        [rng.integers(0, 3, num_rows)], (np.arange(num_rows) == 7).astype(int)
    )
    derivatives = boosting._compute_gradients_and_hessians(
        np.ones(num_rows), spread * rng.normal(size=num_rows)
    )
    histograms = boosting._build_histograms(
        binned, derivatives, np.zeros(num_rows, int), 1
    )
    for sums, values in zip(
        histograms, (derivatives.real, derivatives.imag, np.ones(num_rows))
    ):
        per_bin = np.bincount(binned.cells.ravel(), np.tile(values, 2))
        assert np.array_equal(sums, [*per_bin, values.sum()])


def test_boosted_tree_grows_without_routing_all_rows_at_every_level(monkeypatch):
    rng = np.random.default_rng(3)
    numeric, categories, labels = (rng.integers(0, high, 3000) for high in (50, 12, 2))
    binned = make_binned_rows([numeric], categories)
    margins = np.zeros(3000)
    settings = families.HISTOGRAM_BOOSTING.settings(trees=1, learning_rate=0.1)
    in_memory_booster, multi_pass_booster = (
        boosting._Booster(settings, binned.bins, 0.0) for _ in range(2)
    )
    while not multi_pass_booster.finished:
        multi_pass_booster.advance(
            multi_pass_booster.request(1).histograms(binned, labels, margins)
        )
    monkeypatch.delattr(Nodes, "descend")
    boosting._grow_tree(
        in_memory_booster,
        binned,
        boosting._compute_gradients_and_hessians(labels, margins),
    )
    assert (
        in_memory_booster.model()
        .parameters()
        .equals(multi_pass_booster.model().parameters())
    )
    assert in_memory_booster.trees[1].size == 2 * settings.leaves - 1
