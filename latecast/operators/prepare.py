"""Transform raw trips into model input. All steps support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from latecast.columns import (
    FEATURE_SETS,
    LABEL,
    MESSAGE_ID,
    NON_FEATURE_COLUMNS,
    ROW_ID,
    require_columns,
)
from latecast.functions.values import finite_or_null

EVENT_TYPE = "event_type"
ATTENDANCE = "event_attendance_est"

_NO_EVENT = r"(?i)\A\p{IsWhite_Space}*+none\p{IsWhite_Space}*+\z"


def is_no_event() -> Column:
    """True where the event type is ``none``, ignoring case and surrounding whitespace."""
    return col(EVENT_TYPE).cast("string").rlike(_NO_EVENT)


def has_label() -> Column:
    """True for trips with a valid label (0 or 1)."""
    return col(LABEL).isin(0, 1)


def filter_labelled(trips: DataFrame) -> DataFrame:
    """Return the trips with a valid label; raise if the label column is missing."""
    require_columns(trips, [LABEL])
    return trips.filter(has_label())


def repair_attendance(trips: DataFrame) -> DataFrame:
    """Set the attendance to 0 where there is no event; a no-op unless both columns exist."""
    if not {EVENT_TYPE, ATTENDANCE} <= set(trips.columns):
        return trips
    zero = lit(0).cast(trips.schema[ATTENDANCE].dataType)
    return trips.withColumn(
        ATTENDANCE, when(is_no_event(), zero).otherwise(col(ATTENDANCE))
    )


def prepare_trips(trips: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop non-feature columns, repair attendance, and replace non-finite values with null.

    The trip id, raw times, actual delays and label are dropped unless listed in ``keep``.
    """
    df = trips.drop(*(name for name in NON_FEATURE_COLUMNS if name not in keep))
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return repair_attendance(df).withColumns(
        {name: finite_or_null(name) for name in float_cols}
    )


def training_rows(trips: DataFrame) -> DataFrame:
    """Return the prepared, labelled trips, including the label column."""
    return prepare_trips(filter_labelled(trips), keep=[LABEL])


def deduplicate_messages(forecasts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prepare the forecasts, select the message id and ``columns``, and remove duplicates.

    Messages with the same id are exact duplicates, so whole rows are compared. This uses a hash
    aggregate, whereas keeping the first row per id would require a sort.
    """
    require_columns(forecasts, columns)
    return (
        prepare_trips(forecasts, keep=columns).select(MESSAGE_ID, *columns).distinct()
    )


def project_features(df: DataFrame, feature_set: str | Sequence[str]) -> DataFrame:
    """Select the row id, features and label for a named feature set or ordered column list."""
    if isinstance(feature_set, str) and feature_set not in FEATURE_SETS:
        raise ValueError(
            f"Unknown feature set {feature_set!r}; known: {', '.join(FEATURE_SETS)}"
        )
    features = (
        FEATURE_SETS[feature_set] if isinstance(feature_set, str) else feature_set
    )
    require_columns(df, features)
    return df.select(ROW_ID, *features, LABEL)
