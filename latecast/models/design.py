"""Layouts of the feature vector slots that a model is fitted on.

All folds, feature sets and slot selections read the same *coded* Parquet table, which has one
column per feature: the raw numeric value or the category code. A ``Design`` specifies which
slots a fit uses and how they are scaled, so changing the selection never re-encodes the table.

In addition to the features, a coded row has a ``label``, a ``fold``, a ``key`` hashed from its id,
and the random ``draw`` used by the stratified baseline.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batch = pa.RecordBatch | pa.Table

# Sentinel for out-of-vocabulary categories; greater than any valid code.
_MISSING_CODE = 2**31 - 1


def coded_name(position: int) -> str:
    """Return the coded column name for the feature at ``position`` in slot order."""
    return f"x{position}"


class SlotMatrix(NamedTuple):
    """Compact feature matrix: ``cells`` has one row per feature rather than per one-hot slot.

    The first ``numeric`` rows hold the values of the numeric slots. Each remaining row holds the
    index of a categorical feature's active slot, or the number of slots if none is active.
    ``source`` maps each slot to its row in ``cells``.
    """

    cells: np.ndarray
    numeric: int
    source: np.ndarray

    @property
    def rows(self) -> int:
        return self.cells.shape[1]

    @property
    def numbers(self) -> np.ndarray:
        return self.cells[: self.numeric]

    @property
    def ones(self) -> np.ndarray:
        return self.cells[self.numeric :].astype(np.intp)

    def tests(self, slots: np.ndarray, thresholds: np.ndarray) -> Tests:
        """Build the split conditions ``value > threshold``; one-hot slots always split at 0.5."""
        is_numeric = slots < self.numeric
        low = np.where(is_numeric, thresholds, slots - 1)
        high = np.where(is_numeric, np.inf, slots)
        return Tests(self.cells.ravel(), self.source.take(slots) * self.rows, low, high)


class Tests(NamedTuple):
    """Split conditions as ``low < cells[start + row] <= high``, for numeric and one-hot slots."""

    cells: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def passed(self, row_indices: np.ndarray, split_indices: np.ndarray) -> np.ndarray:
        """Return whether each row goes to the right child at its corresponding split."""
        values = self.cells.take(self.start.take(split_indices) + row_indices)
        return (values > self.low.take(split_indices)) & (
            values <= self.high.take(split_indices)
        )


@dataclass(frozen=True, eq=False)
class Design:
    """The slots used by one fit: their ``codes`` in ascending order and their coded ``columns``.

    ``fold`` is the held-out fold. Numeric slots come first; the statistics arrays cover only those.
    """

    fold: int
    codes: np.ndarray
    columns: np.ndarray
    median: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    highest: np.ndarray

    @property
    def width(self) -> int:
        return len(self.codes)

    @property
    def numeric(self) -> int:
        return len(self.median)

    @property
    def source(self) -> np.ndarray:
        """The index of each slot's feature among the features used by this layout."""
        return np.unique(self.columns, return_inverse=True)[1]

    def standardised(self, values: np.ndarray, slot: int) -> np.ndarray:
        return (values - self.mean[slot]) / self.scale[slot]

    def encode(self, batch: Batch, cache: dict | None = None) -> SlotMatrix:
        """Encode a batch of coded rows into this layout's slots.

        Layouts that encode the same batch can share a ``cache`` to reuse converted columns.
        """
        cache = {} if cache is None else cache
        columns, source = np.unique(self.columns, return_inverse=True)
        cells = np.empty((len(columns), batch.num_rows))
        slot_by_code = np.full(self.codes.max(initial=0) + 2, self.width, float)
        slot_by_code[self.codes] = np.arange(self.width)
        for index, name in enumerate(map(coded_name, columns)):
            if index < self.numeric:
                cache_key = (
                    name,
                    self.median[index],
                    self.mean[index],
                    self.scale[index],
                )
                if cache_key not in cache:
                    values = batch[name].to_numpy(zero_copy_only=False)
                    imputed = np.where(np.isfinite(values), values, self.median[index])
                    cache[cache_key] = self.standardised(imputed, index)
                cells[index] = cache[cache_key]
            else:
                if name not in cache:
                    codes = batch[name].to_numpy(zero_copy_only=False)
                    cache[name] = np.fmin(codes, _MISSING_CODE).astype(np.intp)
                slot_by_code.take(cache[name], out=cells[index], mode="clip")
        return SlotMatrix(cells, self.numeric, source)


def get_input_columns(designs: Iterable[Design]) -> list[str]:
    """Return the names of the coded columns read by the given feature layouts."""
    positions = {column for design in designs for column in np.unique(design.columns)}
    return [coded_name(position) for position in sorted(positions)]


@dataclass(frozen=True, eq=False)
class BinLayout:
    """Contiguous bins for a feature layout: each numeric slot's bins, then one per one-hot slot.

    ``tops`` holds the inclusive upper bound of every bin of each numeric slot, and ``merged`` flags
    the slots whose bins may hold several distinct values. An extra final bin collects categories
    that have no slot.
    """

    tops: list[np.ndarray]
    merged: list[bool]
    width: int
    features: int

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each slot's first bin, followed by the index of the final bin."""
        return np.cumsum(
            [0, *map(len, self.tops), *[1] * (self.width - len(self.tops))]
        )

    @cached_property
    def slot(self) -> np.ndarray:
        """The slot index of each bin, excluding the final bin."""
        return np.repeat(np.arange(self.width), np.diff(self.first))

    @cached_property
    def top(self) -> np.ndarray:
        """The split threshold of each bin, excluding the final bin."""
        return np.concatenate([*self.tops, np.full(self.width - len(self.tops), 0.5)])

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(len(self.slot))

    def of(self, matrix: SlotMatrix) -> np.ndarray:
        """Return the bin indices of ``matrix``, with shape (rows, features)."""
        numeric_bins = [
            offset + np.searchsorted(upper_bounds[:-1], values)
            for offset, upper_bounds, values in zip(
                self.first, self.tops, matrix.numbers
            )
        ]
        return np.column_stack([*numeric_bins, *self.first.take(matrix.ones)])
