"""Intermediate Parquet tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from latecast.sources.storage import scratch_folder, create_session_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame. Results are valid until the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _materialize(df, f"{folder}/{next(table_ids)}")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame until the application ends, so returned results can depend on it."""
    return _materialize(df, f"{create_session_folder(df.sparkSession, purpose)}/rows")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Upstream shuffle files are no longer needed after the write, so shuffle cleanup is enabled to
    free disk space, unless the session already configures it.
    """
    spark = df.sparkSession
    cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    if not cleanup_setting:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if not cleanup_setting:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(df.schema).parquet(path)
