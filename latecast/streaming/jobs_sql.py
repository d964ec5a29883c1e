"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from latecast.plans.ingest_sql import INGESTED_TRIPS
from latecast.plans.shared_sql import (
    FEATURE_LIST,
    HOLDOUT_METRICS_SUBQUERY,
    LOAD_SUMMARY,
    DISTINCT_MESSAGES,
    REPAIRED_ATTENDANCE,
    CONFUSION_METRIC_LIST,
)

TRAINING_ROWS = f"""
SELECT file_id, line_no, {FEATURE_LIST}, delayed
FROM (SELECT * REPLACE ({REPAIRED_ATTENDANCE} AS event_attendance_est) FROM ({INGESTED_TRIPS}))
"""

PREPARED_MESSAGES = (
    f"SELECT message_id, issued_at, {FEATURE_LIST} FROM {DISTINCT_MESSAGES}"
)

DAILY_BALANCE = """
SELECT try_cast(trip_date AS DATE) AS trip_day,
       count(*) FILTER (delayed = 1) AS delayed_count,
       count(*) FILTER (delayed = 0) AS on_time_count,
       count(*) - delayed_count - on_time_count AS unlabelled_count,
       avg(delayed) FILTER (delayed IN (0, 1)) AS delayed_share
FROM trips
WHERE len(trip_date) = 10 AND try_cast(trip_date AS DATE)::VARCHAR = trip_date
GROUP BY 1
"""

HOLDOUT_QUALITY = f"""
SELECT search_id, model_name, tn, fp, fn, tp, {CONFUSION_METRIC_LIST},
       tn + fn = 0 OR tp + fp = 0 AS single_class_prediction, round(f1, 9) < 0.6 AS f1_below_floor
FROM {HOLDOUT_METRICS_SUBQUERY}
"""

LOAD_PER_MINUTE = f"""
SELECT run_id, date_trunc('minute', sampled_at) AS window_start, count(*) AS sample_count,
       {LOAD_SUMMARY}
FROM (SELECT DISTINCT * FROM resource_samples) GROUP BY 1, 2
"""
