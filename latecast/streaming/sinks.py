"""Streaming sinks that write to stored tables with exactly-once semantics across restarts.

Each function processes all available input and returns. When called again with the same output
directory, it resumes from its checkpoint, so it can be scheduled as often as fresh data is needed.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from latecast.session import cached
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.outputs import VersionedFolder

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained aggregations because the first may emit a row twice. Here the first is
    # always ``deduplicate_stream``, which never re-emits a row.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
# A streaming query copies the session config on start, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def append_to_table(
    stream_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to the Parquet table in ``output_dir`` and return the full table."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/table"
    )
    _run_available_now(
        stream_df.sparkSession, writer.partitionBy(*partition_by), output_dir
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output_dir}/table"
    )


def append_new_keys(stream_df: DataFrame, output_dir: str, key: str) -> DataFrame:
    """Append rows whose ``key`` is not yet in the table in ``output_dir`` and return the full table.

    Rows sharing a key must be exact duplicates. Each micro-batch is anti-joined against the table,
    so the stream is stateless, and only keys within the batch's min/max range are read.
    """
    table = VersionedFolder(stream_df.sparkSession, f"{output_dir}/table")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
            existing_df = table.read_all(stream_df.schema).filter(
                col(key).between(min_key, max_key)
            )
            with table.new_version() as version_path:
                incoming_df.join(existing_df, key, "anti").write.parquet(version_path)

    for_each_batch(stream_df, output_dir, write_batch)
    return table.read_all(stream_df.schema)


def upsert_to_table(
    agg_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into ``output_dir`` and return the latest row for each key."""

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    versions = VersionedFolder(agg_df.sparkSession, f"{output_dir}/table")
    table = KeyedTable(versions, with_batch_id(agg_df, 0).schema, keys, ["batch_id"])
    for_each_batch(
        agg_df,
        output_dir,
        lambda batch_df, batch_id: table.merge(with_batch_id(batch_df, batch_id)),
    )
    return table.read().drop("batch_id")


def for_each_batch(
    stream_df: DataFrame, output_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID. A restart may replay the last batch."""
    _run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output_dir,
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        availableNow=True
    )
    with _QUERY_START_LOCK, _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings, without overriding any already set.

    These jobs accept arbitrarily late data, so their state never expires and must stay off the heap.
    """
    unset_keys = [
        name for name in _STATE_STORE_SETTINGS if not spark.conf.get(name, None)
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_STORE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
