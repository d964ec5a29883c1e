"""DuckDB SQL reference queries for the jobs in ``exploration``."""

from latecast.columns import CALENDAR_FEATURES, OUTCOME_COLUMNS
from latecast.plans.shared_sql import (
    CATEGORICAL,
    LABELLED_TRIPS,
    NO_EVENT,
    NUMERIC,
    REPAIRED_ATTENDANCE,
    metrics,
)

LABEL_SHARES = """
SELECT delayed, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, delayed))::INT AS rank
FROM trips WHERE delayed IS NOT NULL GROUP BY delayed
"""

_CONDITIONS = [*CATEGORICAL, *CALENDAR_FEATURES]
DELAY_SHARES = f"""
SELECT feature, coalesce(written, 'unknown') AS category, count(*) AS trip_count,
       count(*) FILTER (delayed = 1) AS delayed_count, avg(delayed) AS delayed_share,
       coalesce(avg(delayed) / nullif((SELECT avg(delayed) FROM {LABELLED_TRIPS}), 0), 0) AS lift
FROM (
    SELECT delayed, unnest({_CONDITIONS}) AS feature,
           unnest([{", ".join(f"{name}::VARCHAR" for name in _CONDITIONS)}]) AS written
    FROM {LABELLED_TRIPS}
)
GROUP BY 1, 2
"""

ATTENDANCE_REPAIRS = f"""
SELECT spelling AS event_type, no_event, count(*) AS trip_count,
       count(*) FILTER (repaired IS DISTINCT FROM event_attendance_est) AS changed_rows,
       coalesce(sum(event_attendance_est), 0)::BIGINT AS attendance_before,
       coalesce(sum(repaired), 0)::BIGINT AS attendance_after
FROM (
    SELECT coalesce(event_type, 'unknown') AS spelling, {NO_EVENT} AS no_event,
           event_attendance_est, {REPAIRED_ATTENDANCE} AS repaired
    FROM trips
)
GROUP BY 1, 2
"""

_MEASURES = [*NUMERIC, *OUTCOME_COLUMNS]
_COLUMNS_AS_SCORES = f"""(
    SELECT * FROM (
        SELECT delayed AS label, delayed AS predicted, unnest({_MEASURES}) AS column_name,
               unnest([{", ".join(f"{name}::DOUBLE" for name in _MEASURES)}]) AS score
        FROM {LABELLED_TRIPS}
    ) WHERE score IS NOT NULL
)"""
SINGLE_COLUMN_AUC = f"""
SELECT column_name, column_name LIKE 'actual%' AS is_leakage,
       coalesce(positives, 0) AS delayed_rows, coalesce(negatives, 0) AS on_time_rows, roc_auc
FROM (SELECT unnest({_MEASURES}) AS column_name)
LEFT JOIN {metrics(_COLUMNS_AS_SCORES, "column_name")} USING (column_name)
"""
