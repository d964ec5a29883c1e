"""Versioned outputs: each write commits a new version and never deletes the previous one.

``mode("overwrite")`` deletes the previous result before the new one exists. Here, a job that
fails mid-write leaves an uncommitted folder, and readers still see the last committed version.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from latecast.session import create_local_df
from latecast.sources.storage import (
    checkpoint,
    exists,
    list_names,
    read_text,
    write_text,
)

_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, starting at ``v00000001``. Assumes a single writer.

    Each commit marker lists the earlier uncommitted versions, so one directory listing and the
    latest marker identify all committed versions, however many there are.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, newest first."""
        return [f"{self.path}/{name}" for name in self._whole(self._started())]

    def is_empty(self) -> bool:
        """Return whether the folder has no committed versions."""
        return not self.versions()

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been published to {self.path}")
        return versions[0]

    def read_all(self, schema: str | StructType, table: str = "") -> DataFrame:
        """Read the Parquet data of all committed versions, for append-only outputs."""
        paths = [f"{version_path}/{table}" for version_path in self.versions()]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block succeeds."""
        version_names = self._started()
        uncommitted = sorted(set(version_names).difference(self._whole(version_names)))
        next_number = int(version_names[-1][1:]) + 1 if version_names else 1
        version_path = f"{self.path}/v{next_number:08d}"
        yield version_path
        write_text(
            self.spark, f"{version_path}/{_COMMIT_MARKER}", json.dumps(uncommitted)
        )

    def _started(self) -> list[str]:
        return [
            name
            for name in list_names(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _whole(self, version_names: Sequence[str]) -> Iterator[str]:
        newest_first = reversed(version_names)
        for name in newest_first:
            marker_path = f"{self.path}/{name}/{_COMMIT_MARKER}"
            if exists(self.spark, marker_path):
                yield name
                # The marker may be empty if the writer crashed right after creating it.
                if marker_json := read_text(self.spark, marker_path):
                    uncommitted = set(json.loads(marker_json))
                    yield from (
                        earlier
                        for earlier in newest_first
                        if earlier not in uncommitted
                    )


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of the Parquet table at ``path`` and read it back."""
    spark = rows.sparkSession
    with VersionedFolder(spark, path).new_version() as version_path:
        rows.write.partitionBy(*partition_by).parquet(version_path)
    return spark.read.schema(rows.schema).parquet(version_path).select(*rows.columns)


def publish_report(
    rows: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> DataFrame:
    """Checkpoint ``rows``, write a new version at ``path`` with ``write_fn``, and return them."""
    checkpointed_df = checkpoint(rows)
    with VersionedFolder(rows.sparkSession, path).new_version() as version_path:
        write_fn(checkpointed_df, version_path)
    return checkpointed_df


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``publish_table``."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())


def write_csv(rows: DataFrame, path: str) -> None:
    """Write RFC 4180 CSV with a header, preserving row order and encoding nested columns as JSON."""
    json_cols = {
        field.name: to_json(field.name)
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    rows.withColumns(json_cols).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as JSON Lines, including null fields."""
    rows.write.json(path, ignoreNullFields=False)
