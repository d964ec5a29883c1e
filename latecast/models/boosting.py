"""Gradient-boosted trees with log loss and a Newton step in every leaf (Friedman, 2001).

Trees are grown from histograms: the sums of the loss derivatives per node and bin. Only the smaller
sibling is aggregated; the other is derived by subtraction from the parent. One Spark aggregation
computes the next level for all fits of several feature layouts. If the training rows, or their
counts grouped by bin combination, fit in one task, no cross-task aggregation is needed and each fit
runs as a single task instead of thousands of jobs. The sums are exact, so all execution strategies
produce the same trees.

Each pass reads cached blocks, which hold the binned rows and their margins under each model.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from latecast.models.blocks import BinnedRows, RowCodec, decode_blocks, cached_blocks
from latecast.models.combinations import CombinationEncoder
from latecast.models.design import Batch, BinLayout, Design, SlotMatrix
from latecast.models.logistic import sigmoid
from latecast.models.passes import warm_up_allocator, sum_per_model, task_per_group
from latecast.models.settings import Fit, ModelSettings, fit_per_design
from latecast.models.training_data import TrainingData
from latecast.models.trees import (
    LEAF,
    NODE_TYPES,
    Nodes,
    BitmapRouter,
    should_use_bitmaps,
)

# Number of passes after which the completed trees are added to the cached margins.
PASSES_PER_REFRESH = 60
# A task holds the histograms of all feature layouts in a pass, so extra layouts are deferred.
DESIGNS_PER_PASS = 9
# Derivatives are rounded to multiples of this step so that sums are exact and order-independent.
_QUANTIZATION_STEP = 2.0**-24
# Added to each hessian to pack a row count into the same sum. Both parts stay exact and separable
# for up to _ROWS_PER_SUM rows.
_ROW_COUNT_INCREMENT = 2.0**14
_ROWS_PER_SUM = 32_000
_MIN_HESSIAN = 1e-3
_MAX_LEAVES_PER_PASS = 50_000

# Histogram row indices: residual (negative gradient) sum, hessian sum and row count.
_RESIDUAL, _CURVATURE, _ROWS = range(3)


@dataclass(frozen=True)
class BoostedTrees:
    """Additive tree ensemble for the log odds of a delay. Tree 0 is one leaf holding the prior."""

    nodes: Nodes

    def margins(
        self, matrix: SlotMatrix | BinnedRows, start: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Add the tree outputs to ``start`` in order, so identical rows get identical margins."""
        margins = np.zeros(matrix.rows) + start
        roots = np.flatnonzero(self.nodes.level == 0)
        if should_use_bitmaps(self.nodes.size / len(roots), matrix.rows):
            router = BitmapRouter(self.nodes, matrix)
            for root in roots:
                margins += router.look_up(root, self.nodes.value)
            return margins
        trees_per_chunk = 1 + _MAX_LEAVES_PER_PASS // (1 + matrix.rows)
        for offset in range(0, len(roots), trees_per_chunk):
            for leaves in self.nodes.route(
                matrix, roots[offset : offset + trees_per_chunk]
            ):
                margins += self.nodes.value.take(leaves)
        return margins

    def scores(self, matrix: SlotMatrix) -> np.ndarray:
        return sigmoid(self.margins(matrix))

    def cut(self, settings: ModelSettings) -> BoostedTrees:
        """Return the model truncated to the number of boosting rounds in ``settings``."""
        return replace(self, nodes=self.nodes.take(self.nodes.tree <= settings.trees))

    def beyond(self, base_model: BoostedTrees) -> BoostedTrees | None:
        """Return the trees added after ``base_model``, or None if it is not a strict prefix."""
        size = base_model.nodes.size
        head = self.nodes.take(slice(size))
        tail = self.nodes.take(slice(size, None))
        if not tail.size or not all(map(np.array_equal, head, base_model.nodes)):
            return None
        return BoostedTrees(
            tail._replace(left=np.where(tail.left == LEAF, LEAF, tail.left - size))
        )

    def gains(self, num_slots: int) -> np.ndarray:
        """Return the total split gain (loss reduction) for each slot."""
        return np.bincount(self.nodes.slot, self.nodes.gain, num_slots)

    def parameters(self) -> pa.Table:
        """Return the model as an Arrow table with one row per node."""
        return pa.table({"node": np.arange(self.nodes.size), **self.nodes._asdict()})

    @classmethod
    def from_parameters(cls, parameters: pa.Table) -> BoostedTrees:
        sorted_nodes = parameters.sort_by("node")
        return cls(Nodes(*(sorted_nodes[name].to_numpy() for name in Nodes._fields)))


def fit_boosted_trees(data: TrainingData, fits: Sequence[Fit]) -> list[BoostedTrees]:
    """Train one model per fit, growing trees to ``max_depth``, or leaf-wise if it is unset."""
    models = {}
    for bins in dict.fromkeys(fit.settings.bins for fit in fits):
        matching_fits = [fit for fit in fits if fit.settings.bins == bins]
        small_fits = [fit for fit in matching_fits if _fits_in_one_task(data, fit)]
        models.update(
            zip(
                small_fits,
                fit_per_design(data, small_fits, partial(_fit_in_single_tasks, data)),
            )
        )
        models.update(
            _fit_distributed(data, [fit for fit in matching_fits if fit not in models])
        )
    return [models[fit] for fit in fits]


def _fits_in_one_task(data: TrainingData, fit: Fit) -> bool:
    encoder = CombinationEncoder(fit.design, data.bins(fit))
    return (
        min(data.class_sizes[fit.design.fold].total, encoder.size) <= data.rows_per_task
    )


def _create_booster(data: TrainingData, fit: Fit) -> _Booster:
    class_sizes = data.class_sizes[fit.design.fold]
    return _Booster(
        fit.settings, data.bins(fit), math.log(class_sizes.late / class_sizes.on_time)
    )


def _fit_distributed(
    data: TrainingData, fits: Sequence[Fit]
) -> dict[Fit, BoostedTrees]:
    boosters = {fit: _create_booster(data, fit) for fit in fits}
    while pending := [fit for fit in fits if not boosters[fit].finished]:
        designs = [*dict.fromkeys(fit.design for fit in pending)][:DESIGNS_PER_PASS]
        boosters_by_design = {
            design: [boosters[fit] for fit in pending if fit.design is design]
            for design in designs
        }
        _run_passes_with_updated_margins(
            data.training_rows(designs, "fold"), boosters_by_design
        )
    return {fit: booster.model() for fit, booster in boosters.items()}


def _run_passes_with_updated_margins(
    rows: DataFrame, boosters_by_design: Mapping[Design, Sequence[_Booster]]
) -> None:
    """Cache the current margins and run up to ``PASSES_PER_REFRESH`` histogram passes.

    Margins are derived from the trees alone, so a lost cache is recomputed in one step.
    """
    codecs = [
        RowCodec(design, boosters[0].bins)
        for design, boosters in boosters_by_design.items()
    ]
    models = [
        [booster.model() for booster in boosters]
        for boosters in boosters_by_design.values()
    ]
    keys = np.split(
        np.arange(sum(map(len, models))), np.cumsum([*map(len, models)])[:-1]
    )
    active = dict(
        enumerate(
            booster for boosters in boosters_by_design.values() for booster in boosters
        )
    )
    cached_tree_counts = {key: len(booster.trees) for key, booster in active.items()}

    def compute_margins(
        codec_index: int, binned: BinnedRows, _batch: Batch
    ) -> np.ndarray:
        return np.array([model.margins(binned) for model in models[codec_index]])

    with cached_blocks(rows, codecs, compute_margins) as blocks:
        for _ in range(PASSES_PER_REFRESH):
            requests = {
                key: booster.request(cached_tree_counts[key])
                for key, booster in active.items()
            }
            for key, sums in sum_per_model(
                blocks, partial(_compute_batch_histograms, codecs, keys, requests)
            ).items():
                active[key].advance(sums)
                if active[key].finished:
                    del active[key]
            if not active:
                break


def _compute_batch_histograms(
    formats: Sequence[RowCodec],
    keys: Sequence[np.ndarray],
    asked: Mapping[int, _HistogramRequest],
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(key, histograms)`` for each requested fit in each block of the batch.

    A block encoded with ``formats[i]`` holds the margins of the fits listed in ``keys[i]``.
    """
    for codec_index, binned, labels, margin_buffer in decode_blocks(batch, formats):
        margins_per_fit = np.frombuffer(margin_buffer).reshape(-1, binned.rows)
        for key, margins in zip(keys[codec_index].tolist(), margins_per_fit):
            if key in asked:
                yield key, asked[key].histograms(binned, labels, margins)


def _fit_in_single_tasks(
    data: TrainingData, design: Design, fits: Sequence[Fit]
) -> list[BoostedTrees]:
    boosters = [_create_booster(data, fit) for fit in fits]
    encoder = CombinationEncoder(design, boosters[0].bins)
    is_aggregated = data.class_sizes[design.fold].total > data.rows_per_task

    def decode_table(
        table: pa.Table,
    ) -> tuple[BinnedRows, np.ndarray, np.ndarray | None]:
        if is_aggregated:
            return (
                *encoder.unpack(table["combination"].to_numpy()),
                table["count"].to_numpy(),
            )
        return (
            BinnedRows.of(design, encoder.bins, table),
            table["label"].to_numpy(),
            None,
        )

    def train_booster(table: pa.Table) -> pa.Table:
        warm_up_allocator()
        booster, (binned, labels, counts) = boosters[
            table["fit"][0].as_py()
        ], decode_table(table)
        margins = 0.0
        while not booster.finished:
            margins = BoostedTrees(booster.trees[-1]).margins(binned, margins)
            _grow_tree(
                booster,
                binned,
                _compute_gradients_and_hessians(labels, margins),
                counts,
            )
        nodes = booster.model().parameters()
        return nodes.append_column("fit", pa.repeat(table["fit"][0], nodes.num_rows))

    train_df = data.training_rows([design])
    if is_aggregated:
        combinations_df = encoder.of_rows(data.training_rows([design], "key"))
        train_df = combinations_df.groupBy("combination").count()
    replicated_df = train_df.selectExpr(
        "*", f"explode(sequence(0, {len(boosters) - 1})) AS fit"
    )
    schema = f"node long, {', '.join(map(' '.join, NODE_TYPES.items()))}, fit int"
    nodes = (
        task_per_group(replicated_df, "fit", len(boosters))
        .applyInArrow(train_booster, schema)
        .toArrow()
    )
    nodes_per_fit = (
        nodes.filter(pc.field("fit") == key) for key in range(len(boosters))
    )
    return [BoostedTrees.from_parameters(fit_nodes) for fit_nodes in nodes_per_fit]


def _grow_tree(
    booster: _Booster,
    binned: BinnedRows,
    derivatives: np.ndarray,
    counts: np.ndarray | None = None,
) -> None:
    """Add one tree to the booster from in-memory rows. Each split scans only its leaf's rows."""
    columns, build_histograms = (binned, derivatives), _build_histograms
    if counts is not None:
        columns, build_histograms = (
            binned,
            derivatives * counts,
            counts,
        ), _build_weighted_histograms
    rows_by_leaf = {0: np.arange(binned.rows)}
    sums = build_histograms(*columns, np.zeros(binned.rows, np.intp), 1)
    while booster.advance(sums):
        split_nodes = booster.growing.take(np.array(booster.parents))
        cells, *conditions = binned.tests(split_nodes.slot, split_nodes.threshold)
        for parent, left, start, low, high in np.array(
            [booster.parents, split_nodes.left, *conditions]
        ).T:
            rows = rows_by_leaf.pop(parent)
            values = cells[start:].take(rows)
            goes_right = (values > int(low)) & (values <= int(high))
            rows_by_leaf[left], rows_by_leaf[left + 1] = rows.compress(
                ~goes_right
            ), rows.compress(goes_right)
        leaf_rows = [rows_by_leaf[leaf] for leaf in booster.wanted]
        rows, leaf_indices = np.concatenate(leaf_rows), np.arange(
            len(leaf_rows)
        ).repeat([*map(len, leaf_rows)])
        sums = build_histograms(
            *(column.take(rows) for column in columns), leaf_indices, len(leaf_rows)
        )


def _places(tree: Nodes, requested_leaves: Sequence[int]) -> np.ndarray:
    """Return each node's index in ``requested_leaves``, or -1 if it is not requested."""
    leaf_indices = np.full(tree.size, -1)
    leaf_indices[requested_leaves] = np.arange(len(requested_leaves))
    return leaf_indices


def _compute_gradients_and_hessians(
    labels: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Pack each row's residual and hessian into a complex number, so one addition sums both."""
    scores = sigmoid(margins)
    derivatives = np.empty(len(labels), complex)
    derivatives.real = (
        np.rint((labels - scores) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    )
    derivatives.imag = (
        np.rint(scores * (1 - scores) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    )
    return derivatives


def _build_histograms(
    binned: BinnedRows, derivatives: np.ndarray, places: np.ndarray, leaves: int
) -> np.ndarray:
    """Sum residuals, hessians and row counts (first axis) per leaf and bin.

    ``places`` holds each row's leaf index and ``leaves`` is the number of leaves. No split reads
    the last bin of a leaf, so it is reused to store the totals over all input rows.
    """
    bin_count = len(binned.bins.slot) + 1
    totals = np.zeros((3, leaves * bin_count))
    for chunk_start in range(0, binned.rows, _ROWS_PER_SUM):
        chunk = slice(chunk_start, chunk_start + _ROWS_PER_SUM)
        sums = np.zeros(leaves * bin_count, complex)
        leaf_offsets = places[chunk] * bin_count
        packed = derivatives[chunk] + 1j * _ROW_COUNT_INCREMENT
        for feature_bins in binned.cells[:, chunk]:
            np.add.at(sums, leaf_offsets + feature_bins, packed)
        sums[bin_count - 1 :: bin_count] = packed.sum()
        counts = np.floor(sums.imag / _ROW_COUNT_INCREMENT)
        totals[_RESIDUAL] += sums.real
        totals[_CURVATURE] += sums.imag - counts * _ROW_COUNT_INCREMENT
        totals[_ROWS] += counts
    return totals


def _build_weighted_histograms(
    binned: BinnedRows,
    derivatives: np.ndarray,
    counts: np.ndarray,
    places: np.ndarray,
    leaves: int,
) -> np.ndarray:
    """Build histograms from aggregated rows, each with the summed derivatives of ``counts`` rows."""
    bin_count = len(binned.bins.slot) + 1
    flat_indices = (places * bin_count + binned.cells).ravel()
    totals = np.empty((3, leaves * bin_count))
    for sums, values in zip(totals, (derivatives.real, derivatives.imag, counts)):
        sums[:] = np.bincount(
            flat_indices, np.tile(values, len(binned.cells)), len(sums)
        )
        sums[bin_count - 1 :: bin_count] = values.sum()
    return totals


class _HistogramRequest(NamedTuple):
    """A request for the histograms of the ``wanted`` leaves of the ``growing`` tree.

    ``recent`` holds the completed trees that are not yet included in the cached margins.
    """

    recent: BoostedTrees | None
    growing: Nodes
    wanted: list[int]

    def histograms(
        self, binned: BinnedRows, labels: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        """Build histograms, computing margins and derivatives only for rows in requested leaves."""
        leaf_indices = BitmapRouter(self.growing, binned).look_up(
            0, _places(self.growing, self.wanted)
        )
        if self.growing.size > 1:
            rows = np.flatnonzero(leaf_indices >= 0)
            columns = (binned, labels, margins, leaf_indices)
            binned, labels, margins, leaf_indices = (
                column.take(rows) for column in columns
            )
        if self.recent:
            margins = self.recent.margins(binned, margins)
        return _build_histograms(
            binned,
            _compute_gradients_and_hessians(labels, margins),
            leaf_indices,
            len(self.wanted),
        )


class _Split(NamedTuple):
    gain: float
    last_bin: int
    sides: np.ndarray


class _Booster:
    """Training state for one fit: its completed trees and the candidate splits for the next."""

    def __init__(self, settings: ModelSettings, bins: BinLayout, prior: float) -> None:
        self.bins = bins
        self.rounds = settings.trees
        self.rate = settings.learning_rate
        self.depth = settings.max_depth or math.inf
        self.leaves = settings.leaves or math.inf
        self.leaf_rows = settings.min_leaf_rows
        # Histogram row that divides a child's squared residual sum in the split gain.
        self.weighed_by = _ROWS if settings.max_depth else _CURVATURE
        self.trees = [Nodes.leaves(0, 0, [prior])]
        self._start_tree()

    @property
    def finished(self) -> bool:
        return len(self.trees) > self.rounds

    def model(self, first_tree: int = 0) -> BoostedTrees:
        return BoostedTrees(Nodes.joined(self.trees[first_tree:]))

    def request(self, num_cached_trees: int) -> _HistogramRequest:
        new_trees = (
            self.model(num_cached_trees) if num_cached_trees < len(self.trees) else None
        )
        return _HistogramRequest(new_trees, self.growing, self.wanted)

    def advance(self, sums: np.ndarray) -> bool:
        """Grow the current tree from the requested histograms. Return False if it is complete."""
        nodes, histograms = self.wanted, sums.reshape(3, len(self.wanted), -1)
        if self.parents:
            # Siblings have consecutive ids: odd for the left child, even for the right.
            nodes = nodes + [node + 1 if node % 2 else node - 1 for node in nodes]
            parent_histograms = np.stack(
                [self.histograms.pop(parent) for parent in self.parents], axis=1
            )
            histograms = np.concatenate(
                [histograms, parent_histograms - histograms], axis=1
            )
        else:
            self.sums = histograms[:, :, -1]
            self.growing.value[:] = self._steps(self.sums)
        self._find_splits(nodes, histograms)
        selected = self._best_first()
        self._explore([node for node in selected if self.growing.left[node] == LEAF])
        if self.wanted:
            return True
        self.trees.append(self._only(selected))
        self._start_tree()
        return False

    def _start_tree(self) -> None:
        self.growing = Nodes.leaves(len(self.trees), 0, [0.0])
        self.wanted, self.parents, self.sums = [0], [], None
        self.histograms: dict[int, np.ndarray] = {}
        self.splits: dict[int, _Split] = {}

    def _find_splits(self, nodes: list[int], histograms: np.ndarray) -> None:
        """Record the best valid split for each node.

        Numeric splits separate the bins up to a threshold; categorical splits are one-vs-rest.
        """
        node_sums = self.sums[:, nodes, None]
        side_sums = histograms[:, :, :-1].copy()
        for start, end in zip(
            self.bins.first, self.bins.first[1 : len(self.bins.tops) + 1]
        ):
            side_sums[:, :, start:end].cumsum(axis=2, out=side_sums[:, :, start:end])
        rest_sums = node_sums - side_sums
        min_child_sums = np.minimum(side_sums[_CURVATURE:], rest_sums[_CURVATURE:])
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                self._merit(side_sums) + self._merit(rest_sums) - self._merit(node_sums)
            )
        gains = np.where(
            (min_child_sums[0] >= _MIN_HESSIAN) & (min_child_sums[1] >= self.leaf_rows),
            gains,
            0,
        )
        for i, (node, best_bin) in enumerate(zip(nodes, gains.argmax(axis=1))):
            if gains[i, best_bin] > _QUANTIZATION_STEP:
                sides = np.array([side_sums[:, i, best_bin], rest_sums[:, i, best_bin]])
                is_numeric = self.bins.slot[best_bin] < len(self.bins.tops)
                self.splits[node] = _Split(
                    gains[i, best_bin], best_bin, sides[:: 1 if is_numeric else -1]
                )
                self.histograms[node] = histograms[:, i]

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[_RESIDUAL] ** 2 / sums[self.weighed_by]

    def _steps(self, sums: np.ndarray) -> np.ndarray:
        return self.rate * sums[_RESIDUAL] / np.maximum(sums[_CURVATURE], _MIN_HESSIAN)

    def _best_first(self) -> list[int]:
        """Select the nodes to split in best-first order. A new split may displace an earlier one.

        Once all their children are evaluated, the result matches splitting one leaf at a time.
        """
        selected = []
        left_children = self.growing.left.tolist()
        heap = [(0.0, 0)] if self.splits else []
        while heap and len(selected) < self.leaves - 1:
            selected.append(heapq.heappop(heap)[1])
            left_child = left_children[selected[-1]]
            for child in (left_child, left_child + 1) if left_child != LEAF else ():
                if child in self.splits:
                    heapq.heappush(heap, (-self.splits[child].gain, child))
        return selected

    def _explore(self, nodes: list[int]) -> None:
        """Split nodes and request the smaller child's histogram if either child can split again."""
        self.wanted, self.parents = [], []
        if not nodes:
            return
        gains, bins, sides = map(np.array, zip(*(self.splits[node] for node in nodes)))
        child_sums = sides.reshape(-1, 3).T
        self.sums = np.hstack([self.sums, child_sums])
        self.growing = self.growing.split(
            np.array(nodes),
            self.bins.slot[bins],
            self.bins.top[bins],
            gains,
            self._steps(child_sums),
        )
        for node, (left_count, right_count) in zip(nodes, sides[:, :, _ROWS].tolist()):
            if (
                self.growing.level[node] + 1 < self.depth
                and max(left_count, right_count) >= 2 * self.leaf_rows
            ):
                self.wanted.append(
                    int(self.growing.left[node]) + (right_count < left_count)
                )
                self.parents.append(node)

    def _only(self, selected: list[int]) -> Nodes:
        """Return the current tree pruned to the ``selected`` splits."""
        left_children = self.growing.left[selected]
        retained_nodes = np.append(
            0, np.column_stack([left_children, left_children + 1])
        )
        left = np.full(self.growing.size, LEAF, np.int32)
        left[selected] = 1 + 2 * np.arange(len(selected))
        return self.growing._replace(
            left=left, gain=self.growing.gain * (left != LEAF)
        ).take(retained_nodes)
