"""Integer ids for the combinations of a label and one bin per feature.

Trees cannot distinguish training rows that share a combination, so they need only the row count.
A feature layout with few slots has few combinations, regardless of the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latecast.models.blocks import BinnedRows, bins_by_feature
from latecast.models.design import BinLayout, Design


class CombinationEncoder(NamedTuple):
    """Encodes combinations as mixed-radix integers: one digit per feature, then the label."""

    design: Design
    bins: BinLayout

    @property
    def size(self) -> int:
        """The number of possible combinations."""
        return 2 * math.prod(map(len, self._choices))

    def of_rows(self, coded_df: DataFrame) -> DataFrame:
        """Return the ``key`` and ``combination`` id of each coded row."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                binned = BinnedRows.of(self.design, self.bins, batch)
                combination_ids = 0
                for feature_bins, cells in zip(self._choices, binned.cells):
                    combination_ids = combination_ids * len(
                        feature_bins
                    ) + feature_bins.searchsorted(cells)
                combination_ids = 2 * combination_ids + batch["label"].to_numpy()
                yield pa.record_batch(
                    {"key": batch["key"], "combination": combination_ids}
                )

        return coded_df.mapInArrow(encode_batches, "key long, combination long")

    def unpack(self, combination_ids: np.ndarray) -> tuple[BinnedRows, np.ndarray]:
        """Decode combination ids into binned rows and labels."""
        (combination_ids, labels), cells = np.divmod(combination_ids, 2), []
        for feature_bins in reversed(self._choices):
            combination_ids, digits = np.divmod(combination_ids, len(feature_bins))
            cells.insert(0, feature_bins.take(digits))
        return (
            BinnedRows(np.array(cells, self.bins.dtype), self.bins, self.design.source),
            labels,
        )

    @property
    def _choices(self) -> list[np.ndarray]:
        return bins_by_feature(self.design, self.bins)
