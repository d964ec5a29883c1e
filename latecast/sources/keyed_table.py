"""Upserts on plain Parquet: a table that stores the latest row for each key."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from latecast.operators.ordering import latest_per_key
from latecast.session import create_local_df
from latecast.sources.outputs import VersionedFolder
from latecast.sources.storage import exists, list_names, read_text, write_text

MAX_KEY_RANGES = 1024

_PARTITION_COLUMN = "key_range"
_MANIFEST = "parts.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of the latest row per ``keys``, by ``recency`` rather than arrival.

    The table is partitioned by a hash of ``key_range``, a SQL expression over the keys that groups
    keys that tend to arrive together. A merge appends one part to each partition its batch touches,
    and compacts only the partitions that then have more than ``compact_every`` parts. A read
    deduplicates only partitions with multiple parts. Merges are idempotent, so a restart can safely
    replay its last batch.
    """

    folder: VersionedFolder
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str]
    compact_every: int = 16
    key_range: str = "0"

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``: insert new keys and update those whose stored row is older."""
        manifest, unpartitioned_parts = self._parts()
        changes_df = batch_df.select(*self.schema.names)
        if unpartitioned_parts:
            changes_df = changes_df.unionByName(self._scan(unpartitioned_parts))
        with self.folder.new_version() as version_path:
            for partition, part in self._write(
                changes_df, version_path, "changes"
            ).items():
                manifest.setdefault(partition, []).append(part)
            if to_compact := [
                parts for parts in manifest.values() if len(parts) > self.compact_every
            ]:
                compacted = self._write(
                    self._scan(chain(*to_compact)), version_path, "snapshot"
                )
                manifest |= {partition: [part] for partition, part in compacted.items()}
            write_text(
                self.folder.spark, f"{version_path}/{_MANIFEST}", json.dumps(manifest)
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        manifest, unpartitioned_parts = self._parts()
        single_part_df = self._scan(
            parts[0] for parts in manifest.values() if len(parts) == 1
        )
        parts_to_merge = unpartitioned_parts + [
            part for parts in manifest.values() if len(parts) > 1 for part in parts
        ]
        if not parts_to_merge:
            return single_part_df
        return single_part_df.union(
            latest_per_key(self._scan(parts_to_merge), self.keys, self.recency)
        )

    def _parts(self) -> tuple[dict[str, list[str]], list[str]]:
        """Return the active parts by partition and, for an unpartitioned table, its parts instead."""
        spark, unpartitioned_parts = self.folder.spark, []
        for version_path in self.folder.versions():
            if exists(spark, f"{version_path}/{_MANIFEST}"):
                return json.loads(read_text(spark, f"{version_path}/{_MANIFEST}")), []
            if exists(spark, f"{version_path}/snapshot"):
                return {}, [*unpartitioned_parts, f"{_basename(version_path)}/snapshot"]
            unpartitioned_parts.append(f"{_basename(version_path)}/changes")
        return {}, unpartitioned_parts

    def _write(self, df: DataFrame, version_path: str, subdir: str) -> dict[str, str]:
        latest_df = latest_per_key(df, self.keys, self.recency)
        output_df = latest_df.withColumn(
            _PARTITION_COLUMN, expr(f"pmod(hash({self.key_range}), {MAX_KEY_RANGES})")
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{version_path}/{subdir}"
        )
        names = list_names(self.folder.spark, f"{version_path}/{subdir}")
        return {
            name: f"{_basename(version_path)}/{subdir}/{name}"
            for name in names
            if _PARTITION_COLUMN in name
        }

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [f"{self.folder.path}/{part}" for part in parts]
        if not paths:
            return create_local_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
