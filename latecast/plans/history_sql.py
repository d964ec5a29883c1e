"""DuckDB reference queries for the jobs in ``history``."""

from latecast.functions.confusion import CV_METRICS, METRICS
from latecast.plans.shared_sql import (
    HOLDOUT_METRICS_SUBQUERY,
    LOAD_SUMMARY,
    ALL_METRIC_LIST,
)

_IS_NUMBER = (
    r"regexp_full_match(entry_value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
)
_NEWEST_FIRST = "ORDER BY logged_at DESC, entry_id DESC"
_LATEST_NUMERIC_METRICS = f"""(
    SELECT run_id, entry_name AS metric, try_cast(entry_value AS DOUBLE) AS metric_value
    FROM run_log WHERE entry_kind = 'metric' AND {_IS_NUMBER} AND isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_name {_NEWEST_FIRST}) = 1
)"""

COMPARISON_ENTRIES = f"""
WITH models AS (
    SELECT *, coalesce(feature_set || ' - ', '') || model_name AS run_name
    FROM {HOLDOUT_METRICS_SUBQUERY} JOIN searches USING (search_id)
)
SELECT search_id, model_name, entry_kind, entry_name, experiment_id, run_name, text_value,
       metric_value
FROM (
    SELECT *, 'metric' AS entry_kind, unnest({list(METRICS)}) AS entry_name, NULL AS text_value,
           unnest([{ALL_METRIC_LIST}]) AS metric_value
    FROM models
    UNION ALL SELECT *, 'tag', 'run_type', 'model_comparison', NULL FROM models
    UNION ALL SELECT *, 'param', 'model_name', model_name, NULL FROM models
    UNION ALL
    SELECT *, 'param', unnest(['feature_set', 'feature_count']),
           unnest([feature_set, len(features)::VARCHAR]), NULL
    FROM models WHERE feature_set IS NOT NULL
)
"""

CURRENT_ENTRIES = f"""
SELECT run_id, entry_kind, entry_name, entry_id, entry_value, logged_at FROM run_log
QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_name {_NEWEST_FIRST}) = 1
"""

NUMERIC_METRICS = f"""
SELECT DISTINCT entry_id, run_id, entry_name,
       CASE WHEN entry_value = 'true' THEN 1 WHEN entry_value = 'false' THEN 0
            WHEN isfinite(number) THEN number END AS metric_value
FROM (SELECT *, try_cast(entry_value AS DOUBLE) AS number FROM run_log)
WHERE entry_kind = 'metric' AND ({_IS_NUMBER} OR entry_value IN ('true', 'false', 'NaN'))
"""

FLAT_METRICS = f"""
SELECT run_id, metric, parent_run_id, run_name || '_' || metric AS flat_name, metric_value
FROM {_LATEST_NUMERIC_METRICS} JOIN runs USING (run_id)
WHERE parent_run_id IS NOT NULL AND metric IN {METRICS + CV_METRICS}
"""

LEADERBOARD = f"""
SELECT run_mode, run_name, count(*) AS run_count, avg(score) AS mean_roc_auc,
       max(score) AS best_roc_auc, count(*) FILTER (score = best) AS wins,
       count(*) FILTER (score < 0.6) AS below_floor
FROM (
    SELECT parent.run_name AS run_mode, child.run_name, metric_value AS score,
           max(metric_value) OVER (PARTITION BY parent.run_id) AS best
    FROM runs child
    JOIN runs parent ON parent.run_id = child.parent_run_id
    JOIN {_LATEST_NUMERIC_METRICS} numbers ON numbers.run_id = child.run_id AND metric = 'roc_auc'
    WHERE child.run_status = 'FINISHED' AND parent.run_status = 'FINISHED'
)
GROUP BY 1, 2
"""

SELECTION_STEPS = """
WITH RECURSIVE trials AS (
    SELECT run_id, step, feature, min(feature_pos) AS place, avg(score) AS cv_score
    FROM (SELECT DISTINCT * FROM selection_trials WHERE fold IN (0, 1, 2) AND isfinite(score))
    GROUP BY 1, 2, 3 HAVING count(*) = 3
), walk(run_id, step, chosen, cv_score, gain) AS (
    SELECT DISTINCT run_id, 0, []::VARCHAR[], 0::DOUBLE, 0::DOUBLE FROM trials
    UNION ALL
    SELECT t.run_id, t.step, list_append(w.chosen, t.feature), t.cv_score,
           round(t.cv_score - w.cv_score, 9)
    FROM walk w JOIN trials t ON t.run_id = w.run_id AND t.step = w.step + 1
    WHERE t.step <= 8 AND NOT list_contains(w.chosen, t.feature)
    QUALIFY row_number() OVER (
        PARTITION BY t.run_id ORDER BY round(t.cv_score, 9) DESC, t.place, t.feature
    ) = 1 AND (t.step = 1 OR round(t.cv_score, 9) >= round(w.cv_score, 9))
)
SELECT run_id, step, chosen[-1] AS selected_feature, cv_score, gain,
       array_to_string(chosen, ', ') AS selected_features,
       step = max(step) OVER (PARTITION BY run_id) AS is_last
FROM walk WHERE step > 0
"""

SELECTION_OUTCOMES = f"""
SELECT run_id, run_status, count(*)::INT AS feature_count,
       string_agg(selected_feature, ', ' ORDER BY step) AS selected_features,
       arg_max(cv_score, step) AS cv_score
FROM ({SELECTION_STEPS}) LEFT JOIN runs USING (run_id) GROUP BY 1, 2
"""

LOAD_PER_RUN = f"""
SELECT run_id, count(sampled_at) AS sample_count, {LOAD_SUMMARY}
FROM runs LEFT JOIN (SELECT DISTINCT * FROM resource_samples) USING (run_id)
WHERE parent_run_id IS NULL GROUP BY run_id
"""
