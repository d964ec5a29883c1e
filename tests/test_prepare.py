"""Test trip preparation, feature sets and numeric/categorical feature grouping."""

import datetime

import pytest

from latecast.columns import FEATURE_SETS, FeatureKinds
from latecast.operators.prepare import (
    filter_labelled,
    prepare_trips,
    project_features,
    training_rows,
)
from latecast.session import create_local_df
from latecast.sources.tables import read_table
from tests.helpers import collect_dicts


def test_drops_id_time_outcome_and_label_columns_if_present(spark):
    schema = "trip_id string, trip_date string, actual_arrival_delay_min int, delayed int, kept int"
    trips_df = create_local_df(spark, [("T1", "2024-01-01", 5, 1, 3)], schema)
    assert collect_dicts(prepare_trips(trips_df)) == [{"kept": 3}]


def test_zeroes_attendance_only_when_event_type_is_none(spark):
    event_types = ["None", " NONE\t", "\u00a0none", "nonesuch", "", None, "Concert"]
    rows = [*((event_type, 500) for event_type in event_types), ("none", None)]
    trips_df = create_local_df(
        spark, rows, "event_type string, event_attendance_est int"
    )
    prepared = prepare_trips(trips_df).toArrow().to_pydict()
    assert prepared["event_attendance_est"] == [0, 0, 0, 500, 500, 500, 500, 0]
    assert prepared["event_type"] == [*event_types, "none"]


def test_attendance_correction_requires_both_event_columns(spark):
    for row, schema in [
        ((500,), "event_attendance_est int"),
        (("None",), "event_type string"),
    ]:
        assert prepare_trips(create_local_df(spark, [row], schema)).collect() == [row]


def test_prepare_trips_is_idempotent(spark, awkward_dir):
    prepared_df = prepare_trips(read_table(spark, awkward_dir, "trips"))
    assert collect_dicts(prepare_trips(prepared_df)) == collect_dicts(prepared_df)


def test_missing_label_column_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="delayed"):
        filter_labelled(spark.range(1).toDF("Delayed"))


def test_feature_sets_decrease_in_size():
    assert [len(features) for features in FEATURE_SETS.values()] == [16, 14, 13, 12]


def test_projection_preserves_requested_order_and_reports_missing_columns(
    spark, awkward_dir
):
    df = training_rows(read_table(spark, awkward_dir, "trips"))
    requested_cols = ["weekday", "route_id"]
    assert project_features(df, requested_cols).columns == [
        "row_id",
        *requested_cols,
        "delayed",
    ]
    with pytest.raises(ValueError, match="Missing columns: hour, trip_id"):
        project_features(df, ["hour", "weekday", "trip_id"])
    with pytest.raises(ValueError, match="without_stations"):
        project_features(df, "no_such_set")


def test_numbers_and_booleans_are_numeric_and_other_types_are_categorical(spark):
    schema = "text string, flag boolean, d date, n int"
    df = create_local_df(spark, [("a", True, datetime.date(2024, 1, 1), 1)], schema)
    assert FeatureKinds.of(df, df.columns) == FeatureKinds(("flag", "n"), ("text", "d"))
