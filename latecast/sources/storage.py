"""Folders in the storage that all machines share, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="latecast-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    folder = output_dir or _unique_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder for intermediate tables, and delete it on exit."""
    folder = _unique_folder_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for data that lazy DataFrames still read; deleted on application exit."""
    folder = _unique_folder_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet in a folder from ``create_session_folder`` and read it back."""
    path = f"{create_session_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists, on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as a commit marker or summary; fails if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a file written by ``write_text``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _unique_folder_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/latecast/{purpose}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
