"""Jobs that evaluate models using the predictions logged by earlier hyperparameter searches.

Retried writes leave duplicates in those logs, so every job here deduplicates them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from latecast.functions.confusion import METRICS, ROW_COUNT
from latecast.operators import reports
from latecast.operators.comparison import (
    CANDIDATE,
    CANDIDATE_FOLD,
    MODEL,
    unpivot_metrics,
)
from latecast.operators.predictions import Predictions
from latecast.operators.reports import QualityFloors
from latecast.sources.outputs import publish_report, write_json
from latecast.sources.storage import checkpoint, resolve_output_folder
from latecast.sources.tables import read_table

DEFAULT_FLOORS = QualityFloors()


def holdout_predictions(spark: SparkSession, data_dir: str) -> Predictions:
    """Load the holdout predictions of each search's refitted models."""
    return Predictions.from_log(
        read_table(spark, data_dir, "holdout_predictions"), MODEL
    )


def validation_predictions(spark: SparkSession, data_dir: str) -> Predictions:
    """Load each candidate's predictions for each validation fold."""
    return Predictions.from_log(
        read_table(spark, data_dir, "cv_predictions"), CANDIDATE_FOLD
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout confusion matrix for every model in every search."""
    return reports.confusion_cells(_holdout_confusion_counts(spark, data_dir), MODEL)


def holdout_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's confusion counts and seven metrics, and write them as JSON."""
    folder = resolve_output_folder(spark, output_dir, "holdout_metrics")
    return publish_report(
        holdout_predictions(spark, data_dir).metrics(), folder, write_json
    )


def metric_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot holdout metrics to one row per model and metric, for bar and line charts."""
    return unpivot_metrics(holdout_predictions(spark, data_dir).metrics(), MODEL)


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-class and average precision, recall, F1 and support, and write them as text."""

    def write_report(df: DataFrame, path: str) -> None:
        reports.with_report_text(df, MODEL).select("report_text").write.text(path)

    counts_df = publish_report(
        _holdout_confusion_counts(spark, data_dir),
        resolve_output_folder(spark, output_dir, "classification_report"),
        write_report,
    )
    return counts_df.select(*MODEL, inline(reports.report_lines()))


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions per class, flagging models that predict only one class."""
    return reports.predicted_classes(_holdout_confusion_counts(spark, data_dir), MODEL)


def quality_gate(
    spark: SparkSession, data_dir: str, floors: QualityFloors = DEFAULT_FLOORS
) -> DataFrame:
    """Check each model's F1 and ROC AUC against minimum thresholds, warning instead of failing."""
    metrics_df = holdout_predictions(spark, data_dir).metrics()
    checks_df = checkpoint(reports.quality_checks(metrics_df, MODEL, floors))
    reports.log_missed_floors(checks_df)
    return checks_df


def holdout_metrics_by_route(
    spark: SparkSession, data_dir: str, condition: str = "route_id"
) -> DataFrame:
    """Compute each model's metrics grouped by the trip column ``condition`` (route by default)."""
    trips_df = read_table(spark, data_dir, "trips")
    grouped = holdout_predictions(spark, data_dir).by(trips_df, condition)
    return grouped.metrics().selectExpr(
        *grouped.keys, f"{ROW_COUNT} AS trip_count", *METRICS
    )


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion counts and seven metrics for each candidate and fold."""
    return validation_predictions(spark, data_dir).metrics()


def out_of_fold_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC AUC over its pooled out-of-fold predictions."""
    return _read_validation_scores(spark, data_dir, CANDIDATE).roc_auc()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's ROC AUC per fold from score quantiles, to within 0.005."""
    estimates_df = _read_validation_scores(
        spark, data_dir, CANDIDATE_FOLD
    ).estimated_roc_auc()
    return estimates_df.withColumnRenamed("roc_auc", "approx_roc_auc")


def _holdout_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "holdout_predictions").drop("score")
    return Predictions.from_log(log_df, MODEL).counts()


def _read_validation_scores(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> Predictions:
    return Predictions.from_log(
        read_table(spark, data_dir, "cv_predictions"), keys, ["label"]
    )
