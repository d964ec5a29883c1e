"""Trip column definitions, named feature sets, and defaults shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

SEED = 42
FOLDS = 3
TEST_FRACTION = 0.2
MIN_QUALITY_SCORE = 0.6
MAX_SELECTED_FEATURES = 8

ROW_ID = "row_id"
TRIP_ID = "trip_id"
MESSAGE_ID = "message_id"
LABEL = "delayed"
SPLIT = "split"
FOLD = "fold"
# Fits are identified by their held-out fold; this sentinel marks the fit on all rows.
NO_FOLD = -1

RAW_TIME_COLUMNS = (
    "trip_date",
    "trip_time",
    "scheduled_departure",
    "scheduled_arrival",
)
# Only known after the trip completes, so using them as features would leak the label.
OUTCOME_COLUMNS = ("actual_departure_delay_min", "actual_arrival_delay_min")
NON_FEATURE_COLUMNS = (TRIP_ID, *RAW_TIME_COLUMNS, *OUTCOME_COLUMNS, LABEL)

# Model features and their storage types, in schema order.
FEATURE_TYPES = {
    "transport_type": "string",
    "route_id": "string",
    "origin_station": "string",
    "destination_station": "string",
    "weather_condition": "string",
    "temperature_c": "double",
    "humidity_percent": "double",
    "wind_speed_kmh": "double",
    "precipitation_mm": "double",
    "event_type": "string",
    "event_attendance_est": "int",
    "traffic_congestion_index": "int",
    "holiday": "int",
    "peak_hour": "int",
    "weekday": "int",
    "season": "string",
}
FEATURES = tuple(FEATURE_TYPES)
CALENDAR_FEATURES = ("holiday", "peak_hour", "weekday")
STATION_FEATURES = ("origin_station", "destination_station")

PLANNED_TRIP_TYPES = {
    TRIP_ID: "string",
    **dict.fromkeys(RAW_TIME_COLUMNS, "string"),
    **FEATURE_TYPES,
}
COMPLETED_TRIP_TYPES = {
    **PLANNED_TRIP_TYPES,
    **dict.fromkeys(OUTCOME_COLUMNS, "int"),
    LABEL: "int",
}
# CSV writers may format integers with a decimal point, so every measure is read as a double.
EXPORT_TYPES = {
    name: "double" if data_type == "int" and name != LABEL else data_type
    for name, data_type in COMPLETED_TRIP_TYPES.items()
}


def _features_without(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in FEATURES if name not in excluded)


ALL_FEATURES = "all_features"
FEATURE_SETS = {
    ALL_FEATURES: FEATURES,
    "without_stations": _features_without(*STATION_FEATURES),
    "without_route_and_stations": _features_without(*STATION_FEATURES, "route_id"),
    "weather_time_events_only": _features_without(
        *STATION_FEATURES, "route_id", "transport_type"
    ),
}


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``. Runs no Spark job."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(required_columns) if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(f"Missing columns: {', '.join(missing_columns)}")


def disambiguate_column_names(header: Iterable[str]) -> list[str]:
    """Return unique column names for a CSV header, appending underscores to resolve collisions.

    Spark is case-insensitive, so case is ignored when checking for duplicate or reserved names.
    Names that are empty or differ only in case from a known column are also suffixed.
    """
    known_columns = (ROW_ID, *COMPLETED_TRIP_TYPES)
    unique_names = []
    used_names = {"", SPLIT, FOLD}
    for name in header:
        while name.lower() in used_names or (
            name.lower() in known_columns and name not in known_columns
        ):
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


@dataclass(frozen=True)
class FeatureKinds:
    """Feature names grouped by encoding, with each group in schema order."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> FeatureKinds:
        """Classify numeric and boolean columns as numeric, and all other types as categorical."""
        require_columns(df, features)
        column_types = {field.name: field.dataType for field in df.schema}
        numeric = tuple(
            name
            for name in features
            if isinstance(column_types[name], NumericType | BooleanType)
        )
        return cls(numeric, tuple(name for name in features if name not in numeric))

    @property
    def in_slot_order(self) -> tuple[str, ...]:
        """Feature names in encoded vector order: numeric first, then categorical."""
        return self.numeric + self.categorical

    def among(self, features: Sequence[str]) -> FeatureKinds:
        """Return the groups restricted to ``features``."""
        return FeatureKinds(
            tuple(name for name in self.numeric if name in features),
            tuple(name for name in self.categorical if name in features),
        )
