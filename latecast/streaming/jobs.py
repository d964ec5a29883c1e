"""Streaming jobs. Each processes all available input and returns its output table.

No job sets a watermark: records can arrive weeks late and must still be counted, and equally late
duplicates must still be detected. Pass the same ``output_dir`` again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, expr, isnotnull, isnull

from latecast.columns import FEATURES, LABEL, MESSAGE_ID, MIN_QUALITY_SCORE, TRIP_ID
from latecast.functions.confusion import PREDICTS_ONE_CLASS, count_metric_columns
from latecast.models.delay_model import DelayModel
from latecast.models.families import DEFAULT_MODEL
from latecast.operators import deliveries
from latecast.operators.balance import daily_balance
from latecast.operators.comparison import MODEL
from latecast.operators.ordering import latest_per_key
from latecast.operators.predictions import Predictions
from latecast.operators.prepare import prepare_trips, repair_attendance, training_rows
from latecast.operators.reports import is_below
from latecast.operators.tracking import machine_load
from latecast.session import cached, create_local_df
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.outputs import VersionedFolder
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table, stream_table
from latecast.streaming import sinks
from latecast.streaming.copies import deduplicate_stream

_MESSAGE_RECENCY = ("issued_at", MESSAGE_ID)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append training rows from CSV exports; quarantine invalid files and lines with reasons."""
    lines_df = deliveries.read_lines(
        stream_table(spark, data_dir, "trip_files"), (*FEATURES, LABEL)
    )
    folder = resolve_output_folder(spark, output_dir, "stream_csv_ingest")
    ingested_df = sinks.append_to_table(
        repair_attendance(lines_df), folder, [deliveries.OUTCOME]
    )
    return deliveries.IngestedLines(ingested_df).accepted()


def stream_prepare_pending_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess incoming forecasts and append them, deduplicated by message id."""
    forecasts_df = prepare_trips(stream_table(spark, data_dir, "pending_trips"))
    folder = resolve_output_folder(spark, output_dir, "prepared_forecasts")
    return sinks.append_new_keys(forecasts_df, folder, MESSAGE_ID)


def stream_latest_trip_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each upcoming trip's latest forecast and upsert its delay risk into a table.

    Uses the model at ``model_dir``. If none is given, the first run fits a model on the labelled
    trips and saves it for later runs. Messages without a trip id go to a quarantine table.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_latest_trip_scores")
    forecasts_df = stream_table(spark, data_dir, "pending_trips")
    if model_dir is None:
        model_dir = f"{folder}/model"
        if VersionedFolder(spark, model_dir).is_empty():
            train_df = training_rows(read_table(spark, data_dir, "trips"))
            DelayModel.fit(train_df, DEFAULT_MODEL).save(model_dir)
    model = DelayModel.load(spark, model_dir)

    def score_latest(messages_df: DataFrame) -> DataFrame:
        valid_df = prepare_trips(messages_df.filter(isnotnull(TRIP_ID)), keep=[TRIP_ID])
        scores_df = model.score(
            latest_per_key(valid_df, [TRIP_ID], _MESSAGE_RECENCY), MESSAGE_ID
        )
        return scores_df.select(TRIP_ID, MESSAGE_ID, "issued_at", "score", "predicted")

    def build_table(
        name: str, template_df: DataFrame, key: str, key_range: str
    ) -> KeyedTable:
        table_folder = VersionedFolder(spark, f"{folder}/{name}")
        return KeyedTable(
            table_folder,
            template_df.schema,
            [key],
            _MESSAGE_RECENCY,
            key_range=key_range,
        )

    empty_scores_df = score_latest(create_local_df(spark, [], forecasts_df.schema))
    scores_table = build_table(
        "table", empty_scores_df, TRIP_ID, f"left({TRIP_ID}, length({TRIP_ID}) - 6)"
    )
    quarantine_table = build_table(
        "without_trip_id", forecasts_df, MESSAGE_ID, f"{MESSAGE_ID} DIV 100000000"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.merge(batch_df.filter(isnull(TRIP_ID)))
            scores_table.merge(score_latest(batch_df))

    sinks.for_each_batch(forecasts_df, folder, upsert_batch)
    return scores_table.read()


def stream_daily_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the share of delayed trips per service day; late records update earlier days."""
    balance_df = daily_balance(stream_table(spark, data_dir, "trips"))
    return sinks.upsert_to_table(
        balance_df,
        resolve_output_folder(spark, output_dir, "daily_balance"),
        ["trip_day"],
    )


def stream_holdout_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    floor: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Upsert each model's confusion counts, metrics and warning flags as predictions arrive."""
    predictions_df = stream_table(spark, data_dir, "holdout_predictions").drop("score")
    valid_df = predictions_df.filter("label IN (0, 1) AND predicted IN (0, 1)")
    quality_df = (
        Predictions.of(deduplicate_stream(valid_df), MODEL)
        .counts()
        .select(
            "*",
            *count_metric_columns(),
            expr(f"{PREDICTS_ONE_CLASS} AS single_class_prediction"),
        )
        .withColumn("f1_below_floor", is_below("f1", floor))
    )
    return sinks.upsert_to_table(
        quality_df, resolve_output_folder(spark, output_dir, "holdout_quality"), MODEL
    )


def stream_resource_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's CPU and memory usage, aggregated over one-minute tumbling windows."""
    window_start = date_trunc("minute", "sampled_at").alias("window_start")
    samples_df = deduplicate_stream(stream_table(spark, data_dir, "resource_samples"))
    usage_df = machine_load(samples_df, "run_id", window_start)
    folder = resolve_output_folder(spark, output_dir, "resource_windows")
    return sinks.upsert_to_table(usage_df, folder, ["run_id", "window_start"])
