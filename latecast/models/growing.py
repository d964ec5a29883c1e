"""Grow many Gini trees level by level: build histograms, select the best splits, apply them.

Each node evaluates a random subset of sqrt(n) feature slots, or all slots for a single tree. If
none yields a valid split it evaluates the next subset, so it only becomes a leaf when no slot can
split it. Every random choice is a hash of the seed, the tree index and the path to the node, so a
tree is identical in any forest, regardless of how its nodes are distributed across tasks.

A categorical split removes only a few rows from a large node. Within a task, large nodes therefore
cache their per-category class counts, and only the smaller child of a split is recounted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from latecast.models.blocks import BinnedRows
from latecast.models.design import BinLayout, Tests
from latecast.models.trees import LEAF, Nodes

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])
_MAX_PERMUTATIONS = 64
_MAX_PERMUTATION_CELLS = 2**22
# Lookups are batched to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 2**15
# For smaller nodes, rescanning the samples is faster than caching their category counts.
_FEWEST_SAMPLES_TO_KEEP = 64


class FrontierNodes(NamedTuple):
    """Leaves that may still split, with their class counts and the number of slots ``tried``."""

    node: np.ndarray
    path_hash: np.ndarray
    on_time: np.ndarray
    late: np.ndarray
    tried: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.on_time + self.late

    def take(self, indices: np.ndarray) -> FrontierNodes:
        return FrontierNodes(*(column[indices] for column in self))


class Samples(NamedTuple):
    """Maps each ``row`` to its frontier node index ``at``; ``code`` is ``2 * weight + label``."""

    row: np.ndarray
    at: np.ndarray
    code: np.ndarray

    def by_node(self, nodes: int) -> NodeSamples:
        order = self.at.astype(np.min_scalar_type(nodes)).argsort(kind="stable")
        counts = np.bincount(self.at, minlength=nodes)
        dtype = np.int32 if self.code.max(initial=0).item() < 2**31 else np.int64
        return NodeSamples(
            self.row.take(order), self.code.take(order).astype(dtype), counts
        )


class NodeSamples(NamedTuple):
    """Samples sorted by frontier node; ``counts`` holds the length of each node's segment."""

    row: np.ndarray
    code: np.ndarray
    counts: np.ndarray

    def of_nodes(self, at: np.ndarray) -> np.ndarray:
        """Return the concatenated sample indices of the given nodes."""
        counts = self.counts.take(at)
        offsets = (self.counts.cumsum().take(at) - counts.cumsum()).repeat(counts)
        return offsets + np.arange(len(offsets))

    def take(self, at: np.ndarray) -> NodeSamples:
        """Return the samples of the given nodes."""
        indices = self.of_nodes(at)
        return NodeSamples(
            self.row.take(indices), self.code.take(indices), self.counts.take(at)
        )

    def go_right(self, tests: Tests) -> np.ndarray:
        """Return a mask of the samples that satisfy their node's split condition."""
        cells, start, low, high = tests
        values = cells.take(start.repeat(self.counts) + self.row)
        first_bin = (low + 1).astype(cells.dtype)
        span = (high - low).astype(cells.dtype)
        # Bins are unsigned, so values below the first bin wrap around and exceed the span.
        return values - first_bin.repeat(self.counts) < span.repeat(self.counts)

    def divided(self, goes_right: np.ndarray, child_mask: np.ndarray) -> NodeSamples:
        """Partition the samples among the children in ``child_mask``, all left children first."""
        selected = np.flatnonzero(
            np.array([~goes_right, goes_right]) & child_mask.repeat(self.counts, axis=1)
        )
        ends = selected.searchsorted(
            np.tile(self.counts, 2).cumsum()[child_mask.ravel()]
        )
        row, code = (
            column.take(selected, mode="wrap") for column in (self.row, self.code)
        )
        return NodeSamples(row, code, np.diff(ends, prepend=0))


class HistogramInput(NamedTuple):
    """Binned rows for histogram building: ``numbers`` is feature-major, ``categories`` row-major.

    Categories are indexed from the first one-hot slot, and rows are padded with a no-slot sentinel.
    """

    numbers: np.ndarray
    categories: np.ndarray


class SplitHistograms(NamedTuple):
    """Class counts for each non-empty bin of each candidate slot, sorted by node and bin."""

    at: np.ndarray
    bin: np.ndarray
    on_time: np.ndarray
    late: np.ndarray


class CategoryClassCounts(NamedTuple):
    """Counts (``sizes``) by node, category and class for the frontier nodes indexed by ``at``.

    The last category is a catch-all for categories without a slot.
    """

    at: np.ndarray
    sizes: np.ndarray


class Splits(NamedTuple):
    """The best split of each splittable frontier node, with its right child's class counts."""

    at: np.ndarray
    slot: np.ndarray
    on_time: np.ndarray
    late: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class TreeBuilder:
    """Hyperparameters and split logic for growing the trees of one forest."""

    bins: BinLayout
    class_weights: tuple[float, float]
    tries: int
    max_depth: float
    min_leaf_rows: int
    resample: bool
    random_thresholds: bool
    seed: int

    def delayed_share(self, on_time: np.ndarray, late: np.ndarray) -> np.ndarray:
        """Return the class-balanced fraction of delayed rows, or 0.5 for an empty node."""
        weighted_late = self.class_weights[1] * late
        total = self.class_weights[0] * on_time + weighted_late
        return np.divide(
            weighted_late, total, out=np.full(len(total), 0.5), where=total > 0
        )

    def may_split(self, nodes: Nodes, leaves: FrontierNodes) -> np.ndarray:
        return (
            (np.minimum(leaves.on_time, leaves.late) > 0)
            & (leaves.sizes >= 2 * self.min_leaf_rows)
            & (leaves.tried < self.bins.width)
            & (nodes.level.take(leaves.node) < self.max_depth)
        )

    def lay_out(self, binned: BinnedRows) -> HistogramInput:
        num_numeric = len(self.bins.tops)
        dtype = np.min_scalar_type(self._places.size)
        category_ids = (
            binned.cells[num_numeric:] - self.bins.first.item(num_numeric)
        ).T
        # NumPy copies short rows much faster if their length is a power of two.
        padded_width = next(
            (n for n in (0, 1, 2, 4, 8) if n >= category_ids.shape[1]),
            category_ids.shape[1],
        )
        categories = np.full(
            (binned.rows, padded_width), self.bins.width - num_numeric, dtype
        )
        categories[:, : category_ids.shape[1]] = category_ids
        return HistogramInput(binned.cells[:num_numeric], categories)

    def tally(
        self,
        leaves: FrontierNodes,
        rows: HistogramInput,
        samples: NodeSamples,
        cache: CategoryClassCounts | None = None,
    ) -> SplitHistograms:
        """Build histograms over each node's candidate slots, reusing any cached category counts."""
        perm_ids = (leaves.path_hash % np.uint64(len(self._places))).astype(np.intp)
        first_position = (leaves.path_hash >> np.uint64(32)).astype(
            np.intp
        ) + leaves.tried
        start = self._on_circle(first_position % self.bins.width)
        # Each sort key packs a sample's node, bin and code, from most to least significant bits.
        bin_bits = len(self.bins.slot).bit_length()
        code_bits = int(samples.code.max(initial=1)).bit_length()
        dtype = (
            np.int32 if len(perm_ids) << (bin_bits + code_bits) <= 2**31 else np.int64
        )
        prefixes = np.arange(len(perm_ids), dtype=dtype) << (bin_bits + code_bits)

        at, selected, bins = self._tried_numbers(perm_ids, start, rows.numbers, samples)
        numeric_keys = (
            prefixes[at].repeat(selected.counts)
            | selected.code
            | bins.astype(dtype) << code_bits
        )
        at = np.delete(np.arange(len(perm_ids)), cache.at) if cache else slice(None)
        selected = samples.take(at) if cache else samples
        matches, bins = self._tried_categories(
            perm_ids[at], start[at], rows.categories, selected
        )
        category_keys = (prefixes[at].repeat(selected.counts) | selected.code).take(
            matches
        )
        keys = np.concatenate(
            [numeric_keys, category_keys | bins.astype(dtype) << code_bits]
        )
        keys.sort()
        key_starts = _run_start_mask(keys).nonzero()[0]
        run_lengths = np.diff(key_starts, append=len(keys))
        keys = keys.take(key_starts)
        node_bins = keys >> code_bits
        weights = run_lengths * ((keys & 2**code_bits - 1) >> 1)
        bin_starts = _run_start_mask(node_bins).nonzero()[0]
        total = _segment_sums(weights, bin_starts)
        late = _segment_sums(weights * (keys & 1), bin_starts)
        node_bins = node_bins.take(bin_starts).astype(np.intp)
        histograms = SplitHistograms(
            node_bins >> bin_bits, node_bins & 2**bin_bits - 1, total - late, late
        )
        if not cache:
            return histograms
        columns = [
            *map(
                np.concatenate,
                zip(histograms, self._tried_sizes(perm_ids, start, cache)),
            )
        ]
        node_order = columns[0].argsort(kind="stable")
        return SplitHistograms(*(column.take(node_order) for column in columns))

    def choose(self, leaves: FrontierNodes, histograms: SplitHistograms) -> Splits:
        """Select each node's lowest-impurity valid split, if any. Ties go to the first one."""
        slots = self.bins.slot.take(histograms.bin)
        is_slot_start = _run_start_mask(histograms.at * self.bins.width + slots)
        slot_starts = is_slot_start.nonzero()[0]
        run_ids = is_slot_start.cumsum() - 1
        values = self.bins.top.take(histograms.bin)
        is_numeric = slots < len(self.bins.tops)
        next_values = np.roll(values, -1)
        is_last = np.roll(is_slot_start, -1)
        if self.random_thresholds:
            hashes = leaves.path_hash.take(histograms.at.take(slot_starts))
            fractions = _hash_to_uniform(
                hashes - slots.take(slot_starts).astype(np.uint64)
            )
            min_values = values.take(slot_starts)
            max_values = values[is_last]
            thresholds = (min_values + (max_values - min_values) * fractions).take(
                run_ids
            )
        else:
            thresholds = np.minimum(
                values / 2 + next_values / 2, np.nextafter(next_values, -np.inf)
            )
        is_boundary = (values <= thresholds) & (thresholds < next_values) & ~is_last
        candidates = (is_boundary | ~is_numeric).nonzero()[0]

        # One side of a split is either the numeric bins up to the threshold or one category bin.
        at = histograms.at.take(candidates)
        range_starts = slot_starts.take(run_ids.take(candidates))
        prefix_sums = (
            np.append(0, counts.cumsum())
            for counts in (histograms.on_time, histograms.late)
        )
        side = [
            sums.take(candidates + 1) - sums.take(range_starts) for sums in prefix_sums
        ]
        other_side = [leaves.on_time.take(at) - side[0], leaves.late.take(at) - side[1]]
        is_valid = (
            np.minimum(side[0] + side[1], other_side[0] + other_side[1])
            >= self.min_leaf_rows
        )
        impurity = np.where(
            is_valid, self._impurity(*side) + self._impurity(*other_side), np.inf
        )
        min_impurity = np.full(len(leaves.node), np.inf)
        np.minimum.at(min_impurity, at, impurity)
        best = (is_valid & (impurity == min_impurity.take(at))).nonzero()[0]
        best = best[_run_start_mask(at.take(best))]

        at, candidates = at.take(best), candidates.take(best)
        right_counts = (
            np.where(is_numeric[candidates], b[best], a[best])
            for a, b in zip(side, other_side)
        )
        gains = self._impurity(leaves.on_time[at], leaves.late[at]) - impurity[best]
        return Splits(
            at,
            slots[candidates],
            *right_counts,
            thresholds[candidates],
            np.maximum(gains, 0),
        )

    def apply(
        self, nodes: Nodes, num_used: int, leaves: FrontierNodes, splits: Splits
    ) -> tuple[FrontierNodes, np.ndarray]:
        """Split ``nodes`` in place, writing the children after the first ``num_used`` entries.

        Returns the new frontier and the index in it of each side of ``leaves`` (-1 if absent).
        """
        parents = leaves.take(splits.at)
        unsplit = np.delete(np.arange(len(leaves.node)), splits.at)
        class_counts = (
            np.column_stack([total - right, right]).ravel()
            for total, right in (
                (parents.on_time, splits.on_time),
                (parents.late, splits.late),
            )
        )
        hashes = _splitmix64(
            (parents.path_hash[:, None] + np.array([1, 2], np.uint64)).ravel()
        )
        offsets = np.arange(len(hashes))
        children = FrontierNodes(
            num_used + offsets, hashes, *class_counts, np.zeros_like(offsets)
        )
        values = self.delayed_share(children.on_time, children.late)
        nodes.split_into(
            num_used, parents.node, splits.slot, self._cuts(splits), splits.gain, values
        )

        retry_nodes = leaves._replace(tried=leaves.tried + self.tries).take(unsplit)
        successors = FrontierNodes(*map(np.concatenate, zip(children, retry_nodes)))
        can_split = self.may_split(nodes, successors)
        frontier_indices = np.where(can_split, can_split.cumsum() - 1, -1)
        next_indices = np.empty((len(leaves.node), 2), np.intp)
        next_indices[splits.at] = frontier_indices[: len(offsets)].reshape(-1, 2)
        next_indices[unsplit] = frontier_indices[len(offsets) :, None]
        return successors.take(can_split), next_indices

    def grow(
        self, nodes: Nodes, leaves: FrontierNodes, binned: BinnedRows, samples: Samples
    ) -> Nodes:
        """Split nodes until the frontier is empty. Requires all samples of the frontier nodes."""
        binned, samples = _merge_duplicate_samples(binned, samples, len(leaves.node))
        rows, num_used = self.lay_out(binned), nodes.size
        large_nodes = np.flatnonzero(self._is_large(samples.counts))
        cache = CategoryClassCounts(
            large_nodes, self._category_sizes(rows, samples.take(large_nodes))
        )
        while len(leaves.node):
            splits = self.choose(leaves, self.tally(leaves, rows, samples, cache))
            if (num_required := num_used + 2 * len(splits.at)) > nodes.size:
                nodes = nodes.extended(num_required)
            successors, next_indices = self.apply(nodes, num_used, leaves, splits)
            tests = binned.tests(
                nodes.slot.take(leaves.node), nodes.threshold.take(leaves.node)
            )
            # An unsplit node routes all its samples to the left.
            is_split = nodes.left.take(leaves.node) != LEAF
            tests = tests._replace(high=np.where(is_split, tests.high, tests.low))
            in_frontier = np.array(
                [next_indices[:, 0] >= 0, (next_indices[:, 1] >= 0) & is_split]
            )
            goes_right = samples.go_right(tests)
            child_samples = samples.divided(goes_right, in_frontier)
            cache = cache and self._handed_down(
                cache, rows, samples, goes_right, in_frontier, child_samples
            )
            leaves = successors.take(next_indices.T[in_frontier])
            samples = child_samples
            num_used = num_required
        return nodes.take(slice(num_used))

    def _is_large(self, samples: np.ndarray) -> np.ndarray:
        """Flag nodes large enough to cache counts, at a cost of at most four values per sample."""
        num_categories = self.bins.width - len(self.bins.tops)
        return (num_categories > 0) & (
            samples > max(num_categories // 2, _FEWEST_SAMPLES_TO_KEEP)
        )

    def _category_sizes(self, rows: HistogramInput, samples: NodeSamples) -> np.ndarray:
        """Sum the sample weights by node, category and class."""
        num_numeric = len(self.bins.tops)
        num_nodes = len(samples.counts)
        counts = np.zeros((num_nodes, self.bins.width - num_numeric + 1, 2), np.int64)
        offsets = (2 * counts.shape[1] * np.arange(num_nodes)).repeat(
            samples.counts
        ) + (samples.code & 1)
        weights = (samples.code >> 1).astype(np.int64)
        for category_ids in rows.categories.take(samples.row, axis=0).T[
            : self.bins.features - num_numeric
        ]:
            np.add.at(
                counts.ravel(), offsets + 2 * category_ids.astype(np.intp), weights
            )
        return counts

    def _handed_down(
        self,
        cache: CategoryClassCounts,
        rows: HistogramInput,
        samples: NodeSamples,
        goes_right: np.ndarray,
        in_frontier: np.ndarray,
        child_samples: NodeSamples,
    ) -> CategoryClassCounts | None:
        """Compute counts for large children, deriving the larger child by histogram subtraction."""
        child_sizes = np.zeros(in_frontier.shape, np.intp)
        child_sizes[in_frontier] = child_samples.counts
        is_large = self._is_large(child_sizes)
        if not is_large.any():
            return None
        is_derived = is_large & (2 * child_sizes > samples.counts)
        is_direct = is_large & ~is_derived
        needs_scan = is_direct | is_derived[::-1]
        scanned_counts = self._category_sizes(
            rows, samples.divided(goes_right, needs_scan)
        )
        frontier_indices, scan_indices = (
            mask.cumsum().reshape(2, -1) - 1 for mask in (in_frontier, needs_scan)
        )
        cache_indices = np.empty(len(samples.counts), np.intp)
        cache_indices[cache.at] = np.arange(len(cache.at))
        derived_counts = cache.sizes.take(
            cache_indices.take(is_derived.nonzero()[1]), axis=0
        )
        derived_counts -= scanned_counts.take(scan_indices[::-1][is_derived], axis=0)
        counts = np.concatenate(
            [derived_counts, scanned_counts.take(scan_indices[is_direct], axis=0)]
        )
        return CategoryClassCounts(
            np.append(frontier_indices[is_derived], frontier_indices[is_direct]), counts
        )

    def _tried_sizes(
        self, perm_ids: np.ndarray, start: np.ndarray, cache: CategoryClassCounts
    ) -> SplitHistograms:
        """Return the cached class counts of each node's non-empty candidate categories."""
        num_numeric = len(self.bins.tops)
        num_categories = cache.sizes.shape[1]
        positions = self._places.take(perm_ids.take(cache.at), axis=0)[:, num_numeric:]
        is_candidate = positions - start.take(cache.at)[:, None] < self._reach
        is_candidate[:, -1] = False
        flat_indices = np.flatnonzero(is_candidate)
        on_time, late = cache.sizes.reshape(-1, 2).take(flat_indices, axis=0).T
        non_empty = np.flatnonzero(on_time + late > 0)
        nodes, slots = np.divmod(flat_indices.take(non_empty), num_categories)
        bins = slots + self.bins.first[num_numeric]
        return SplitHistograms(
            cache.at.take(nodes), bins, on_time[non_empty], late[non_empty]
        )

    def _tried_numbers(
        self,
        perm_ids: np.ndarray,
        start: np.ndarray,
        numeric_bins: np.ndarray,
        samples: NodeSamples,
    ) -> tuple[np.ndarray, NodeSamples, np.ndarray]:
        """Return the node index, samples and bins for each (node, numeric candidate slot) pair."""
        positions = self._places[:, : len(numeric_bins)].take(perm_ids, axis=0)
        at, slots = (positions - start[:, None] < self._reach).nonzero()
        selected = samples.take(at)
        return (
            at,
            selected,
            numeric_bins.take(
                (slots * numeric_bins.shape[1]).repeat(selected.counts) + selected.row
            ),
        )

    def _tried_categories(
        self,
        perm_ids: np.ndarray,
        start: np.ndarray,
        categories: np.ndarray,
        samples: NodeSamples,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample index and bin for each sample category that is a split candidate."""
        num_numeric = len(self.bins.tops)
        row_width = categories.shape[1]

        def expand_to_cells(values: np.ndarray) -> np.ndarray:
            return (
                values[:, None]
                .repeat(row_width, axis=1)
                .repeat(samples.counts, axis=0)
                .ravel()
            )

        cells = categories.take(samples.row, axis=0).ravel()
        lookup_indices = expand_to_cells(
            (perm_ids * self._places.shape[1] + num_numeric).astype(cells.dtype)
        )
        lookup_indices += cells
        distances = expand_to_cells(-start)
        for offset in range(0, len(cells), _LOOKUP_BATCH_SIZE):
            batch = slice(offset, offset + _LOOKUP_BATCH_SIZE)
            distances[batch] += self._places.take(lookup_indices[batch])
        matches = np.flatnonzero(
            (distances < self._reach) & (cells < self.bins.width - num_numeric)
        )
        return (
            matches // max(row_width, 1),
            cells.take(matches) + self.bins.first[num_numeric],
        )

    def _cuts(self, splits: Splits) -> np.ndarray:
        """Return the thresholds, rounded down to a bin edge where they could fall inside a bin."""
        thresholds = np.where(splits.slot < len(self.bins.tops), splits.threshold, 0.5)
        for slot in np.flatnonzero(self.bins.merged):
            mask = splits.slot == slot
            upper_edges = self.bins.tops[slot]
            thresholds[mask] = upper_edges[
                np.searchsorted(upper_edges, thresholds[mask], side="right") - 1
            ]
        return thresholds

    def _impurity(self, on_time: np.ndarray, late: np.ndarray) -> np.ndarray:
        """Return the Gini impurity scaled by the total row weight."""
        return 2 * self.class_weights[0] * on_time * self.delayed_share(on_time, late)

    @cached_property
    def _places(self) -> np.ndarray:
        """Slot positions per permutation, plus a no-slot column. A node tries a window of one."""
        width = self.bins.width
        rng = np.random.RandomState(self.seed % 2**32)
        num_permutations = max(
            1, min(_MAX_PERMUTATIONS, _MAX_PERMUTATION_CELLS // width)
        )
        permutations = np.array(
            [rng.permutation(width) for _ in range(num_permutations)]
        )
        return self._on_circle(np.pad(permutations, ((0, 0), (0, 1))))

    @cached_property
    def _reach(self) -> np.ndarray:
        """The length of a node's window of candidate slots, in ring coordinates."""
        return self._on_circle(np.array(self.tries - 0.5))

    def _on_circle(self, positions: np.ndarray) -> np.ndarray:
        """Scale positions onto an unsigned integer ring, so differences wrap around on overflow.

        The dtype has at least four values per slot, so rounding cannot shift a window's boundary.
        """
        dtype = np.min_scalar_type(4 * self.bins.width)
        return (positions * (256**dtype.itemsize / self.bins.width)).astype(dtype)


def tree_hashes(seed: int, trees: np.ndarray) -> np.ndarray:
    """Return the path hash of each tree's root."""
    return _splitmix64(_splitmix64(trees.astype(np.uint64)) + np.uint64(seed % 2**64))


def bootstrap_copies(seed: int, tree: int, keys: np.ndarray) -> np.ndarray:
    """Return each row's Poisson bootstrap count for a tree, drawn independently of other rows."""
    draws = _hash_to_uniform(keys.view(np.uint64) + tree_hashes(seed, np.array([tree])))
    counts = np.zeros(len(keys), np.int8)
    for cdf_value in _POISSON_CDF[_POISSON_CDF < draws.max(initial=0)]:
        counts += draws > cdf_value
    return counts


def distinct_row_ids(binned: np.ndarray) -> np.ndarray:
    """Return an ID per row; two rows share an ID if and only if all their bins match."""
    row_ids = np.zeros(binned.shape[1], np.int64)
    id_limit = 1
    for bins in binned:
        digits = bins - bins.min()
        base = int(digits.max()) + 1
        if id_limit * base >= 2**63:
            unique_ids, row_ids = np.unique(row_ids, return_inverse=True)
            id_limit = len(unique_ids)
        row_ids = row_ids * base + digits
        id_limit = id_limit * base
    return row_ids


def _merge_duplicate_samples(
    binned: BinnedRows, samples: Samples, nodes: int
) -> tuple[BinnedRows, NodeSamples]:
    """Deduplicate samples by node, label and bins, summing their weights.

    Duplicates are common in narrow designs. Each node's samples reference the distinct rows in
    ascending order, which speeds up reads.
    """
    unique_ids, row_to_unique = np.unique(
        distinct_row_ids(binned.cells), return_inverse=True
    )
    unique_rows = np.empty(len(unique_ids), np.intp)
    unique_rows[row_to_unique] = np.arange(binned.rows)
    node_row_keys = samples.at * len(unique_rows) + row_to_unique.take(samples.row)
    unique_keys, group_ids = np.unique(
        2 * node_row_keys + (samples.code & 1), return_inverse=True
    )
    weights = np.bincount(group_ids, samples.code >> 1).astype(np.intp)
    at, row_indices = np.divmod(unique_keys >> 1, len(unique_rows))
    return binned.take(unique_rows), Samples(
        row_indices, at, 2 * weights + (unique_keys & 1)
    ).by_node(nodes)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values.cumsum()).take(np.append(starts, len(values))))


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step (Steele, Lea and Flood, 2014), using its standard constants."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)


def _hash_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (_splitmix64(bits) >> np.uint64(11)) * 2.0**-53
