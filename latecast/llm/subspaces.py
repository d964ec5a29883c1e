"""Subspace partitioning for a cosine similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t.
Rotation preserves this distance, which is the sum of the squared distances over blocks of
coordinates. At least one of m blocks therefore contributes at most 1/m of it, so a range join in
each block finds every such pair.

Rotated coordinates are quantized to integers and the radius is widened to cover the rounding error.
Distances are then exact, so every task agrees on the single block and cell that owns a pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# On finer grids, replicating points to more cells costs more than it saves in comparisons.
MAX_CUTS_PER_COORDINATE = 3

_SCALE = 2**14


@dataclass(frozen=True)
class Subspaces:
    """A split of ``dimensions`` coordinates into blocks of ``width`` for a cosine ``threshold``."""

    dimensions: int
    width: int
    threshold: float

    @property
    def blocks(self) -> int:
        """The number of blocks. Rotation pads the dimensionality to a multiple of ``width``."""
        return math.ceil(self.dimensions / self.width)

    @property
    def budget(self) -> int:
        """The maximum squared distance of a candidate pair in a block, in quantized coordinates."""
        radius = _SCALE * math.sqrt((2 - 2 * self.threshold) / self.blocks)
        return math.ceil((radius + math.sqrt(self.width) + 1) ** 2)

    def rotation(self, seed: int) -> np.ndarray:
        """Return a random rotation matrix, which spreads distances evenly across the blocks."""
        size = self.blocks * self.width
        return np.linalg.qr(
            np.random.default_rng(seed).normal(size=(size, self.dimensions))
        )[0].T

    @staticmethod
    def points(unit_vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Rotate unit vectors and quantize them to int16 coordinates."""
        return np.rint(unit_vectors @ rotation * _SCALE).astype(np.int16)

    def block(self, points: np.ndarray, number: int) -> np.ndarray:
        """Return the coordinates of ``points`` in block ``number``."""
        return points[:, number * self.width : (number + 1) * self.width]

    def cells(
        self, block: np.ndarray, n_cuts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to grid cells and return the row index, cell id and shift mask per replica.

        The grid has ``n_cuts`` cuts in total. Each point is assigned to its home cell and
        replicated to the higher cells within ``budget``. Bit j of the mask is set if the replica
        was shifted up along axis j. Two points within range always share the cell at the per-axis
        maximum of their home cells, which is the one where their masks have no bit in common.
        """
        rows = np.arange(len(block))
        cells, shift_masks, sq_dists = (
            np.zeros(len(block), np.int64) for _ in range(3)
        )
        for axis in range(min(n_cuts, self.width)):
            edges = self._edges(n_cuts // self.width + (axis < n_cuts % self.width))
            values = block[rows, axis].astype(np.int64)
            home_interval = np.searchsorted(edges, values, side="right")
            cells = cells * (len(edges) + 1)
            replicas = [(rows, cells + home_interval, shift_masks, sq_dists)]
            for interval, edge in enumerate(edges, start=1):
                new_sq_dists = sq_dists + (edge - values) ** 2
                near = (home_interval < interval) & (new_sq_dists <= self.budget)
                new_masks = shift_masks[near] | 1 << axis
                replicas.append(
                    (rows[near], cells[near] + interval, new_masks, new_sq_dists[near])
                )
            rows, cells, shift_masks, sq_dists = map(np.concatenate, zip(*replicas))
        return rows, cells, shift_masks

    def in_range(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of points within ``budget`` in one block."""
        scores = (2 * left) @ right.T
        scores -= (right**2).sum(axis=1)
        return scores >= ((left**2).sum(axis=1) - self.budget)[:, None]

    def _edges(self, n_cuts: int) -> np.ndarray:
        """Return the edges of equiprobable intervals for a randomly rotated coordinate."""
        distribution = NormalDist(0, _SCALE / math.sqrt(self.blocks * self.width))
        return np.rint(distribution.quantiles(n_cuts + 1)).astype(np.int64)
