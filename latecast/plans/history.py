"""Jobs that maintain and report on the experiment tracking history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from latecast.operators import publishing, tracking
from latecast.operators.comparison import SEARCH
from latecast.operators.tracking import ENTRY, ENTRY_RECENCY
from latecast.plans.quality import holdout_predictions
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.outputs import VersionedFolder
from latecast.sources.run_history import RunHistory
from latecast.sources.storage import checkpoint, resolve_output_folder
from latecast.sources.tables import read_table

# Run IDs are assigned in start order, so a batch of entries touches only a few partitions.
RUN_PARTITION_EXPR = "run_id DIV 100000"


def publish_comparison_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record every compared model as a child run of its experiment, and return the entries.

    The write is idempotent: existing records in ``output_dir`` are preserved and not duplicated.
    """
    searches_df = read_table(spark, data_dir, "searches")
    metrics_df = (
        holdout_predictions(spark, data_dir).metrics().join(searches_df, SEARCH)
    )
    entries_df = checkpoint(publishing.comparison_entries(metrics_df))
    history = RunHistory(
        spark, resolve_output_folder(spark, output_dir, "comparison_runs")
    )
    history.add_missing(
        publishing.as_runs(entries_df, searches_df), publishing.as_run_log(entries_df)
    )
    return entries_df


def run_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the full run log in batches into a table of each run's latest entries."""
    log_df = read_table(spark, data_dir, "run_log")
    entries_df = log_df.select(*ENTRY, "entry_id", "entry_value", "logged_at")
    folder = VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "run_history_upsert")
    )
    table = KeyedTable(
        folder, entries_df.schema, ENTRY, ENTRY_RECENCY, key_range=RUN_PARTITION_EXPR
    )
    # Batch by entry ID range so each batch can skip log files outside its range.
    [(min_id, max_id)] = (
        log_df.agg(F.min("entry_id"), F.max("entry_id")).fillna(0).collect()
    )
    batch_size = (max_id - min_id) // batches + 1
    for start in range(min_id, max_id + 1, batch_size):
        table.merge(
            entries_df.filter(
                col("entry_id").between(start, min(start + batch_size - 1, max_id))
            )
        )
    return table.read()


def run_numeric_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric metric entries, skipping strings, lists and objects."""
    return tracking.numeric_metrics(read_table(spark, data_dir, "run_log"))


def flatten_comparison_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the metrics of every archived comparison into values named ``<model>_<metric>``."""
    runs_df, log_df = (
        read_table(spark, data_dir, table) for table in ("runs", "run_log")
    )
    return tracking.flat_metrics(runs_df, log_df)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model family's runs: mean and best ROC AUC, wins and threshold failures."""
    runs_df, log_df = (
        read_table(spark, data_dir, table) for table in ("runs", "run_log")
    )
    return tracking.leaderboard(runs_df, log_df)


def forward_selection_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the steps of every archived forward selection from its logged fold scores."""
    return tracking.replay_selections(read_table(spark, data_dir, "selection_trials"))


def forward_selection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final features, feature count and CV score of each archived forward selection."""
    last_steps_df = forward_selection_replay(spark, data_dir).filter("is_last")
    return last_steps_df.join(
        read_table(spark, data_dir, "runs"), "run_id", "left"
    ).selectExpr(
        "run_id", "run_status", "step AS feature_count", "selected_features", "cv_score"
    )


def resource_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise CPU and memory usage per top-level run; runs without samples report zeros."""
    runs_df = (
        read_table(spark, data_dir, "runs")
        .filter("parent_run_id IS NULL")
        .select("run_id")
    )
    samples_df = read_table(spark, data_dir, "resource_samples").distinct()
    usage_df = tracking.machine_load(samples_df, "run_id")
    return runs_df.join(usage_df, "run_id", "left").fillna(0)
