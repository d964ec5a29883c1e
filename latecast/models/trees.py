"""Array-based decision trees, independent of the training algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

from latecast.models.design import SlotMatrix

LEAF = -1
NODE_TYPES = {
    **dict.fromkeys(("tree", "level", "left", "slot"), "int"),
    **dict.fromkeys(("threshold", "value", "gain"), "double"),
}

# Bitmaps have a fixed cost per node, so large trees and small inputs use row-wise traversal.
_MAX_BITMAP_NODES = 1023
_MIN_ROWS_PER_NODE = 16
_BITMAP_CACHE_SIZE = 2048
# Filtering out finished rows costs more than a traversal step, so do it only every few steps.
_TRAVERSAL_STEPS_PER_PASS = 4
# Small enough for a batch of rows and their feature values to stay in CPU cache during a pass.
_ROW_BATCH_SIZE = 8192


class Nodes(NamedTuple):
    """Parallel arrays with one entry per node of one or more trees.

    A node's children are at ``left`` and ``left + 1``. A row goes right if its value for ``slot``
    exceeds ``threshold``. Internal nodes also store the ``value`` they would have as leaves, so a
    tree can be evaluated at any smaller depth. ``gain`` is the impurity decrease of a split.
    """

    tree: np.ndarray
    level: np.ndarray
    left: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(
        cls, trees: np.ndarray | int, levels: np.ndarray | int, values: Sequence
    ) -> Nodes:
        """Create unattached leaf nodes. A leaf at level 0 is a single-node tree."""
        int_arrays = (
            np.full(len(values), fill, np.int32) for fill in (trees, levels, LEAF, 0)
        )
        return cls(
            *int_arrays,
            np.zeros(len(values)),
            np.array(values, float),
            np.zeros(len(values)),
        )

    @classmethod
    def joined(cls, parts: Sequence[Nodes]) -> Nodes:
        """Concatenate ``parts``, offsetting their child indices."""
        offsets = np.cumsum([0, *(part.size for part in parts)], dtype=np.int32)
        reindexed = (
            part._replace(
                left=np.where(part.left == LEAF, part.left, part.left + offset)
            )
            for part, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    @property
    def size(self) -> int:
        return len(self.left)

    def take(self, nodes: np.ndarray) -> Nodes:
        return Nodes(*(column[nodes] for column in self))

    def extended(self, extra_nodes: int) -> Nodes:
        """Return a copy with space preallocated for ``extra_nodes`` more nodes."""
        return Nodes(
            *map(np.concatenate, zip(self, Nodes.leaves(0, 0, np.zeros(extra_nodes))))
        )

    def split(self, nodes: np.ndarray, *split_args: np.ndarray) -> Nodes:
        """Return a copy with the given leaves split and children appended; see ``split_into``."""
        result = self.extended(2 * len(nodes))
        result.split_into(self.size, nodes, *split_args)
        return result

    def split_into(
        self,
        offset: int,
        nodes: np.ndarray,
        slots: np.ndarray,
        thresholds: np.ndarray,
        gains: np.ndarray,
        child_values: np.ndarray,
    ) -> None:
        """Split leaves in place, writing pairs of children to preallocated space at ``offset``."""
        parents = nodes.repeat(2)
        children = slice(offset, offset + 2 * len(nodes))
        self.tree[children], self.level[children] = (
            self.tree[parents],
            self.level[parents] + 1,
        )
        self.value[children], self.left[nodes] = child_values, offset + 2 * np.arange(
            len(nodes)
        )
        self.slot[nodes], self.threshold[nodes], self.gain[nodes] = (
            slots,
            thresholds,
            gains,
        )

    def descend(
        self,
        matrix: SlotMatrix,
        rows: np.ndarray,
        nodes: np.ndarray,
        max_depth: int | None = None,
    ) -> np.ndarray:
        """Return the node each row reaches from ``nodes``, stopping at a leaf or ``max_depth``."""
        tests = matrix.tests(self.slot, self.threshold)
        is_internal = self.left != LEAF
        if max_depth:
            is_internal &= self.level < max_depth
        # Terminal nodes get an always-false test and point to themselves, so rows stay there.
        tests = tests._replace(high=np.where(is_internal, tests.high, tests.low))
        left = np.where(is_internal, self.left, np.arange(self.size))
        result = nodes.astype(np.intp)
        active = is_internal.take(result).nonzero()[0]
        rows = rows.take(active)
        nodes = result.take(active)
        steps = min(_TRAVERSAL_STEPS_PER_PASS, max_depth or self.level.max(initial=1))
        while len(active):
            for batch_start in range(0, len(active), _ROW_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
                for _ in range(steps):
                    nodes[batch] = left.take(nodes[batch]) + tests.passed(
                        rows[batch], nodes[batch]
                    )
            result[active] = nodes
            remaining = is_internal.take(nodes).nonzero()[0]
            active = active.take(remaining)
            rows = rows.take(remaining)
            nodes = nodes.take(remaining)
        return result

    def route(self, matrix: SlotMatrix, roots: Sequence[int] = (0,)) -> np.ndarray:
        """Return the leaf index for each root and row, with shape ``(len(roots), matrix.rows)``."""
        rows = np.tile(np.arange(matrix.rows), len(roots))
        leaves = self.descend(matrix, rows, np.repeat(roots, matrix.rows))
        return leaves.reshape(len(roots), matrix.rows)


class BitmapRouter:
    """Routes all rows of a matrix through trees, applying each split as a bitmap operation."""

    def __init__(self, nodes: Nodes, matrix: SlotMatrix) -> None:
        self.nodes = nodes
        self.matrix = matrix
        self._sizes = np.bincount(nodes.tree)
        cells, *self._tests = matrix.tests(nodes.slot, nodes.threshold)
        self._passing = lru_cache(_BITMAP_CACHE_SIZE)(
            partial(_passing, cells, matrix.rows)
        )

    def look_up(self, root: int, values: np.ndarray) -> np.ndarray:
        """Return, for each row, the entry of ``values`` for the leaf it reaches from ``root``."""
        num_rows = self.matrix.rows
        if not should_use_bitmaps(self._sizes[self.nodes.tree[root]], num_rows):
            return values.take(self.nodes.route(self.matrix, [root])[0])
        leaves, bitmaps = map(np.array, zip(*self._leaves(root)))
        leaf_ids = np.arange(len(leaves))
        row_leaf_ids = np.zeros(num_rows, np.min_scalar_type(len(leaves)))
        for bit in reversed(range((len(leaves) - 1).bit_length())):
            bit_plane = np.bitwise_or.reduce(bitmaps[leaf_ids >> bit & 1 == 1])
            row_leaf_ids += row_leaf_ids + np.unpackbits(bit_plane, count=num_rows)
        return values.take(leaves).take(row_leaf_ids)

    def _leaves(self, root: int) -> Iterator[tuple[int, np.ndarray]]:
        start, low, high = self._tests
        stack = [(root, np.full((self.matrix.rows + 7) // 8, 255, np.uint8))]
        while stack:
            node, bitmap = stack.pop()
            if (left := self.nodes.left.item(node)) == LEAF:
                yield node, bitmap
            else:
                right_bitmap = bitmap & self._passing(
                    start.item(node), low.item(node), high.item(node)
                )
                stack += (left, bitmap ^ right_bitmap), (left + 1, right_bitmap)


def should_use_bitmaps(nodes: float, rows: int) -> bool:
    """Return whether bitmaps are faster than row-wise traversal for these node and row counts."""
    return nodes <= min(_MAX_BITMAP_NODES, rows // _MIN_ROWS_PER_NODE)


def _passing(
    cells: np.ndarray, rows: int, start: int, low: float, high: float
) -> np.ndarray:
    values = cells[start : start + rows]
    return np.packbits((values > low) & (values <= high))
