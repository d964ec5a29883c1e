"""Training rows, binned once and packed into blocks for iterative learners.

A block is a single DataFrame row that holds many training rows, with their bins and each remaining
column serialized as one binary value. Passes over cached blocks avoid per-row conversion and
repeated binning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from latecast.columns import NO_FOLD
from latecast.models.design import (
    Batch,
    BinLayout,
    Design,
    SlotMatrix,
    Tests,
    get_input_columns,
)
from latecast.models.passes import coalesce_batches, warm_up_allocator
from latecast.session import cached

BLOCK_ROWS = 100_000


class BinnedRows(NamedTuple):
    """Bin indices with shape (features, rows); ``source`` maps each slot to its feature.

    A tree split never separates training rows in the same bin, so trees can route binned rows the
    same way as a ``SlotMatrix``.
    """

    cells: np.ndarray
    bins: BinLayout
    source: np.ndarray

    @classmethod
    def of(cls, layout: Design, bins: BinLayout, batch: Batch) -> BinnedRows:
        """Bin a batch of encoded rows."""
        matrix = layout.encode(batch)
        return cls(
            np.ascontiguousarray(bins.of(matrix).T, bins.dtype), bins, matrix.source
        )

    @property
    def rows(self) -> int:
        return self.cells.shape[1]

    def take(self, indices: np.ndarray) -> BinnedRows:
        return self._replace(cells=self.cells.take(indices, axis=1))

    def tests(self, slots: np.ndarray, thresholds: np.ndarray) -> Tests:
        """Convert ``slot > threshold`` split conditions to bin index ranges."""
        low = self.bins.first.take(slots) - 1
        high = self.bins.first.take(slots + 1) - 1
        for slot in set(slots[slots < len(self.bins.tops)].tolist()):
            mask = slots == slot
            low[mask] += self.bins.tops[slot].searchsorted(
                thresholds[mask], side="right"
            )
        return Tests(self.cells.ravel(), self.source.take(slots) * self.rows, low, high)


def bins_by_feature(layout: Design, bins: BinLayout) -> list[np.ndarray]:
    """Return the bin indices of each feature in ascending order.

    Categorical features get an extra bin for categories that have no slot.
    """
    feature_ids = layout.source.take(bins.slot)
    n_numeric = layout.numeric
    groups = np.split(
        np.arange(len(feature_ids)), np.flatnonzero(np.diff(feature_ids)) + 1
    )
    return [
        *groups[:n_numeric],
        *(np.append(ids, len(feature_ids)) for ids in groups[n_numeric:]),
    ]


class RowCodec(NamedTuple):
    """Serializes rows as bin indices for training if ``bins`` is set, or as exact slot values.

    Each bin is stored as a local index within its feature, which usually fits in one byte. Row keys
    are omitted unless ``keyed`` is true.
    """

    design: Design
    bins: BinLayout | None = None
    keyed: bool = True

    def pack(self, batch: Batch) -> tuple[BinnedRows | SlotMatrix, np.ndarray]:
        """Convert encoded rows to a feature matrix and a structured array with one record per row."""
        layout, bins, _ = self
        matrix = BinnedRows.of(layout, bins, batch) if bins else layout.encode(batch)
        records = np.empty(matrix.rows, self._record)
        records["cells"] = (self.to_places(matrix) if bins else matrix.cells).T
        records["key"] = batch["key"].to_numpy()[:, None]
        records["label"] = batch["label"].to_numpy()
        return matrix, records

    def unpack(
        self, payloads: pa.ChunkedArray
    ) -> tuple[BinnedRows | SlotMatrix, np.ndarray, np.ndarray]:
        """Deserialize binary payloads into a feature matrix, keys and labels."""
        layout, bins, _ = self
        records = np.frombuffer(
            b"".join(payload.as_buffer() for payload in payloads), self._record
        )
        cells, keys, labels = (records[name].T.copy() for name in records.dtype.names)
        if bins:
            return self.from_places(cells), keys.ravel(), labels
        return SlotMatrix(cells, layout.numeric, layout.source), keys.ravel(), labels

    def to_places(self, binned: BinnedRows) -> np.ndarray:
        """Convert global bin indices to local indices within each feature."""
        features = zip(bins_by_feature(self.design, self.bins), binned.cells)
        local_indices = [
            np.minimum(cells - ids.item(0), len(ids) - 1) for ids, cells in features
        ]
        return np.array(local_indices, self.cell_type)

    def from_places(self, local_indices: np.ndarray) -> BinnedRows:
        """Rebuild binned rows from the local bin indices within each feature."""
        layout, bins, _ = self
        cells = np.empty(local_indices.shape, bins.dtype)
        for ids, indices, feature_cells in zip(
            bins_by_feature(layout, bins), local_indices, cells
        ):
            ids.astype(bins.dtype).take(indices, out=feature_cells, mode="clip")
        return BinnedRows(cells, bins, layout.source)

    @property
    def cell_type(self) -> np.dtype:
        if not self.bins:
            return np.dtype(float)
        return np.min_scalar_type(
            max(map(len, bins_by_feature(self.design, self.bins))) - 1
        )

    @property
    def _record(self) -> np.dtype:
        cells_field = (
            "cells",
            self.cell_type,
            (len(get_input_columns([self.design])),),
        )
        return np.dtype(
            [cells_field, ("key", np.int64, (int(self.keyed),)), ("label", np.int8)]
        )


class Block(NamedTuple):
    """A block of training rows and their ``derived`` data; ``number`` is the index of its codec."""

    number: int
    binned: BinnedRows
    labels: np.ndarray
    derived: pa.Buffer


def cached_blocks(
    df: DataFrame,
    codecs: Sequence[RowCodec],
    derive_fn: Callable[[int, BinnedRows, Batch], np.ndarray],
) -> AbstractContextManager[DataFrame]:
    """Pack encoded rows into cached blocks for each codec, excluding its held-out fold.

    Blocks are persisted to executor disk so that heap usage does not grow with the table size.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        for chunk in coalesce_batches(batches, BLOCK_ROWS):
            for codec_index, codec in enumerate(codecs):
                (layout, bins, _), train = codec, chunk
                if layout.fold != NO_FOLD:
                    train = chunk.filter(pc.not_equal(chunk["fold"], layout.fold))
                if train.num_rows:
                    binned = BinnedRows.of(layout, bins, train)
                    labels = train["label"].to_numpy()
                    indices = codec.to_places(binned)
                    arrays = (
                        indices,
                        labels.astype(np.int8),
                        derive_fn(codec_index, binned, train),
                    )
                    columns = [[codec_index], *([array.tobytes()] for array in arrays)]
                    yield pa.record_batch(columns, Block._fields)

    blocks = df.mapInArrow(
        pack_partition, "number long, binned binary, labels binary, derived binary"
    )
    return cached(blocks, StorageLevel.DISK_ONLY)


def decode_blocks(batch: pa.RecordBatch, codecs: Sequence[RowCodec]) -> Iterator[Block]:
    """Deserialize each row of a record batch into a ``Block``."""
    for codec_index, cells, labels, derived in zip(*batch.columns):
        codec = codecs[codec_index.as_py()]
        local_indices = np.frombuffer(cells.as_buffer(), codec.cell_type)
        yield Block(
            codec_index.as_py(),
            codec.from_places(local_indices.reshape(codec.bins.features, -1)),
            np.frombuffer(labels.as_buffer(), np.int8),
            derived.as_buffer(),
        )
