"""Schemas and readers for input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from latecast.columns import COMPLETED_TRIP_TYPES, PLANNED_TRIP_TYPES

FILES_PER_BATCH = 1000


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_PREDICTION_COLUMNS_DDL = "row_id bigint, label int, predicted int, score double"

SCHEMAS = {
    "trips": f"row_id bigint, {_to_ddl(COMPLETED_TRIP_TYPES)}",
    "pending_trips": f"message_id bigint, issued_at timestamp, {_to_ddl(PLANNED_TRIP_TYPES)}",
    "trip_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "searches": (
        "search_id bigint, experiment_id bigint, run_mode string, feature_set string, "
        "features array<string>"
    ),
    "search_candidates": (
        "search_id bigint, grid_index int, model_name string, selector_k string, params string"
    ),
    "cv_predictions": f"search_id bigint, grid_index int, fold int, {_PREDICTION_COLUMNS_DDL}",
    "holdout_predictions": f"search_id bigint, model_name string, {_PREDICTION_COLUMNS_DDL}",
    "runs": (
        "run_id bigint, parent_run_id bigint, run_name string, run_status string, "
        "started_at timestamp, ended_at timestamp"
    ),
    "run_log": (
        "entry_id bigint, run_id bigint, entry_kind string, entry_name string, "
        "entry_value string, logged_at timestamp"
    ),
    "selection_trials": (
        "run_id bigint, step int, feature string, feature_pos int, fold int, score double"
    ),
    "resource_samples": (
        "run_id bigint, sampled_at timestamp, cpu_percent double, memory_percent double"
    ),
}
# These tables come from the transit operators. Their schema is inferred from the files so that a
# missing column is detected instead of being filled with nulls.
_SOURCE_TABLES = ("trips", "pending_trips")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``; fails if it does not exist."""
    reader = (
        spark.read if table in _SOURCE_TABLES else spark.read.schema(SCHEMAS[table])
    )
    return reader.parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema; fails if it does not exist."""
    schema = (
        spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table)).schema
    )
    # The file source requires a folder or a glob. This glob also matches a single-file table.
    glob = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(glob)
