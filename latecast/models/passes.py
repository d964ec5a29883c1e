"""Helpers for distributed training: aggregation over all rows, and bounded per-group tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

BatchAggregator = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]

# Split long vectors into segments so their aggregation is spread across tasks.
_SEGMENT_SIZE = 8192
_MAX_TASKS = 2**15
_MALLOC_WARMUP_BYTES = 2**24

_PARTIAL_SUMS_SCHEMA = "model long, start long, sums binary"


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``rows`` rows; the last may have fewer."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= rows:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, num_rows = [], 0
    if num_rows:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def to_binary_segments(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values``, split at the offsets in ``ends``."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def warm_up_allocator() -> None:
    """Allocate and free a large array so glibc reuses freed pages instead of requesting more."""
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


def sum_per_model(
    rows: DataFrame, measure: BatchAggregator, chunk_rows: int = 1
) -> dict[int, np.ndarray]:
    """Apply ``measure`` to each batch of rows and sum the resulting vectors by model ID."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        warm_up_allocator()
        totals = defaultdict(float)
        for batch in coalesce_batches(batches, chunk_rows):
            for model_id, vector in measure(batch):
                totals[model_id] += vector.ravel()
        for model_id, total in totals.items():
            starts = np.arange(0, len(total), _SEGMENT_SIZE)
            segments = to_binary_segments(
                total, np.minimum(starts + _SEGMENT_SIZE, len(total))
            )
            yield pa.record_batch(
                {"model": [model_id] * len(starts), "start": starts, "sums": segments}
            )

    partial_sums_df = rows.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
    table = (
        partial_sums_df.groupBy("model", "start")
        .applyInArrow(_merge_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    segments_by_model = defaultdict(list)
    for model_id, sums in zip(table["model"].to_pylist(), table["sums"]):
        segments_by_model[model_id].append(np.frombuffer(sums.as_buffer()))
    return {
        model_id: np.concatenate(segments)
        for model_id, segments in segments_by_model.items()
    }


def _merge_partial_sums(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sums for one segment.

    Spark ML's ``Summarizer`` derives sums from a mean, causing rounding errors even for counts.
    """
    total = 0.0
    for batch in parts:
        total += sum(np.frombuffer(segment.as_buffer()) for segment in batch["sums"])
    yield batch.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()]))


def task_per_group(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by the ID column ``number`` (values below ``groups``), with one partition per group.

    Groups are few and expensive, so hash partitioning or coalescing small partitions would leave
    cores idle.
    """
    return rows.repartitionById(min(groups, _MAX_TASKS), number).groupBy(number)
