"""Job that monitors a saved model's performance on labelled CSV files unseen in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, xxhash64

from latecast.columns import LABEL, ROW_ID
from latecast.functions.confusion import (
    COUNT_COLUMNS,
    LATE,
    METRICS,
    PREDICTS_ONE_CLASS,
    ROW_COUNT,
)
from latecast.models.delay_model import DelayModel
from latecast.models.families import DEFAULT_MODEL
from latecast.operators import deliveries, reports
from latecast.operators.predictions import Predictions
from latecast.operators.prepare import EVENT_TYPE, prepare_trips
from latecast.plans.datasets import read_training_rows
from latecast.sources.outputs import publish_table
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table

MONTH = "received_month"

_UTC_MONTH = "date_format(convert_timezone('UTC', received_at), 'yyyy-MM')"


def saved_model_monitoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    floors: reports.QualityFloors = reports.QualityFloors(),
) -> DataFrame:
    """Evaluate a saved model on each month's CSV files and check the quality thresholds.

    ``model_dir`` may contain a model of any family. If omitted, the default model is first fitted
    on the labelled trips and saved. The model is never retrained on the CSV files. Rejected files
    and invalid lines are quarantined with their reasons. Metrics below threshold log a warning.
    """
    folder = resolve_output_folder(spark, output_dir, "saved_model_monitoring")
    files_df = read_table(spark, data_dir, "trip_files").withColumn(
        MONTH, expr(_UTC_MONTH)
    )
    if model_dir is None:
        model_dir = f"{folder}/model"
        DelayModel.fit(read_training_rows(spark, data_dir), DEFAULT_MODEL).save(
            model_dir
        )
    model = DelayModel.load(spark, model_dir)

    column_types = dict.fromkeys((EVENT_TYPE, *model.coder.kinds.categorical), "string")
    column_types |= dict.fromkeys(model.coder.kinds.numeric, "double") | {LABEL: "int"}
    parsed_df = deliveries.read_lines(
        files_df, list(column_types), column_types, carried=[MONTH]
    )
    lines = deliveries.IngestedLines(
        publish_table(parsed_df, f"{folder}/lines", [deliveries.OUTCOME])
    )
    trips_df = prepare_trips(lines.accepted(), keep=[LABEL])
    scored_df = model.score(trips_df.withColumn(ROW_ID, xxhash64("file_id", "line_no")))
    predictions_df = scored_df.selectExpr(
        MONTH, f"{LABEL} AS label", "predicted", "score"
    )
    file_counts_df = trips_df.groupBy(MONTH).agg(
        count_distinct("file_id").alias("file_count")
    )
    monthly_metrics_df = (
        Predictions.of(predictions_df, [MONTH]).metrics().join(file_counts_df, MONTH)
    )
    quality_df = monthly_metrics_df.select(
        MONTH,
        "file_count",
        expr(f"{ROW_COUNT} AS trip_count"),
        expr(f"{LATE.support} AS delayed_count"),
        *(*COUNT_COLUMNS, *METRICS),
        expr(f"{PREDICTS_ONE_CLASS} AS single_class_prediction"),
        (~reports.is_below("f1", floors.f1)).alias("f1_passed"),
        (~reports.is_below("roc_auc", floors.roc_auc)).alias("roc_auc_passed"),
    )
    published_df = publish_table(quality_df, f"{folder}/quality")
    reports.log_missed_floors(
        reports.quality_checks(published_df, [MONTH], floors), "month"
    )
    return published_df
