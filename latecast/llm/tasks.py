"""Helpers for streaming DataFrame rows through Python generators using Arrow."""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# An iterator of named tuples with one field per DataFrame column.
Records = Iterator[Any]
RecordMapper = Callable[[Records], Iterable[tuple]]


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def map_rows(
    df: DataFrame, func: RecordMapper, schema: str, batch_rows: int = 512
) -> DataFrame:
    """Apply ``func`` to the records of each partition. It must yield tuples matching ``schema``."""
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        records = (
            record_type(*values)
            for batch in split_batches(batches, batch_rows)
            for values in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = iter(func(records))
        while chunk := list(islice(results, batch_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: RecordMapper,
    schema: str,
    order_by: Sequence[str | Column] = (),
    batch_rows: int = 512,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to the records of each group, sorted by ``order_by``.

    Spark's sort can spill to disk and the records are streamed, so no group has to fit in memory.
    Many small groups can share one Arrow batch.
    """

    def apply_to_groups(records: Records) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(*keys)):
            yield from func(group)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_rows(sorted_df, apply_to_groups, schema, batch_rows)
