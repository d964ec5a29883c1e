"""Exploratory data analysis jobs that profile the trips before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.columns import (
    CALENDAR_FEATURES,
    FEATURES,
    LABEL,
    OUTCOME_COLUMNS,
    FeatureKinds,
)
from latecast.operators import balance, profiling
from latecast.operators.prepare import filter_labelled, prepare_trips
from latecast.plans.datasets import read_training_rows
from latecast.sources.tables import read_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, proportion and rank of each label value, including invalid ones."""
    return balance.label_shares(read_table(spark, data_dir, "trips"))


def delay_share_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate per route, station, weather, event and calendar value."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    return balance.delay_shares(
        trips, FeatureKinds.of(trips).categorical + CALENDAR_FEATURES
    )


def event_attendance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of the attendance repair for each raw event type value."""
    return profiling.summarize_attendance_repairs(read_table(spark, data_dir, "trips"))


def leakage_auc_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate ROC AUC to show that actual delays leak the label."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    df = prepare_trips(trips, keep=[LABEL, *OUTCOME_COLUMNS])
    auc_df = profiling.single_column_auc(
        df, FeatureKinds.of(df).numeric + OUTCOME_COLUMNS
    )
    is_leakage = col("column_name").isin(*OUTCOME_COLUMNS).alias("is_leakage")
    return auc_df.select(
        "column_name", is_leakage, "delayed_rows", "on_time_rows", "roc_auc"
    )


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each numeric feature's median for imputation, within 0.1% rank error."""
    df = read_training_rows(spark, data_dir)
    return profiling.estimate_medians(df, FeatureKinds.of(df).numeric)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's one-hot slot count, which helps detect ids and raw times."""
    trips = read_table(spark, data_dir, "trips")
    string_cols = [name for name, data_type in trips.dtypes if data_type == "string"]
    is_feature = col("column_name").isin(*FEATURES).alias("is_feature")
    estimates = profiling.estimate_slot_counts(trips, string_cols)
    return estimates.select("column_name", is_feature, "null_count", "approx_slots")
