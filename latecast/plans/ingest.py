"""Jobs that ingest and validate the raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latecast.operators import deliveries
from latecast.sources.outputs import publish_table
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table


def trip_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all CSV files into one typed table of labelled trips, and return it.

    Rejected files and invalid lines are quarantined alongside it with their rejection reasons.
    A rerun overwrites all three outputs.
    """
    lines_df = deliveries.read_lines(read_table(spark, data_dir, "trip_files"))
    folder = resolve_output_folder(spark, output_dir, "trip_csv_ingest")
    return deliveries.IngestedLines(
        publish_table(lines_df, folder, [deliveries.OUTCOME])
    ).accepted()


def trip_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file before training: label column, missing features and line validity."""
    return deliveries.validate_files(read_table(spark, data_dir, "trip_files"))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each file would be inferred as categorical, and why."""
    return deliveries.infer_column_kinds(read_table(spark, data_dir, "trip_files"))
