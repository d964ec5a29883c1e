"""DuckDB SQL reference queries for the jobs in ``datasets``."""

from latecast.plans.shared_sql import (
    FEATURE_LIST,
    TRIPS_WITH_FOLDS,
    LABELLED_TRIPS,
    prepared_table_sql,
)

PREPARED_TRIPS = f"SELECT row_id, {FEATURE_LIST} FROM {prepared_table_sql('trips')}"

TRIPS_WITHOUT_PLACES = f"""
SELECT * EXCLUDE (route_id, origin_station, destination_station)
FROM (SELECT row_id, {FEATURE_LIST}, delayed FROM {LABELLED_TRIPS})
"""

ORDERED_FOLDS = f"SELECT row_id, delayed, fold FROM {TRIPS_WITH_FOLDS}"

BALANCED_WEIGHTS = f"""
SELECT row_id, delayed,
       count(*) OVER () / count(DISTINCT delayed) OVER () / count(*) OVER (PARTITION BY delayed)
           AS weight
FROM {LABELLED_TRIPS}
"""
