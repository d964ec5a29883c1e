"""SparkSession configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Tables up to this size may be broadcast, and don't justify an extra pass to balance sort partitions.
SMALL_TABLE_SETTING = "spark.latecast.smallTableBytes"
SMALL_TABLE_BYTES = 8 * 2**20

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A search reuses more generated classes than the default 100 entries; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(app_name: str = "latecast") -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``; ``spark-submit`` sets the resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def small_table_bytes(spark: SparkSession) -> int:
    """Return the session's small-table threshold in bytes."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file statistics, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the small-table threshold."""
    return estimated_bytes(rows) <= small_table_bytes(rows.sparkSession)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from their lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool; on error, cancel pending ones and raise."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
