"""DuckDB reference queries for the jobs in ``quality``."""

from latecast.operators.reports import ONE_CLASS_WARNING
from latecast.plans.shared_sql import (
    HOLDOUT_METRICS_SUBQUERY,
    ALL_METRIC_LIST,
    CV_METRICS_SUBQUERY,
    distinct_predictions,
    metrics,
)

_CLASSES_CTES = f"""
WITH predictions AS {distinct_predictions("holdout_predictions")}, classes AS (
    SELECT DISTINCT search_id, model_name, unnest([label, predicted]) AS class FROM predictions
)"""

CONFUSION_CELLS = f"""{_CLASSES_CTES}
SELECT search_id, model_name, label, predicted, count(row_id) AS trip_count
FROM (SELECT search_id, model_name, class AS label FROM classes)
JOIN (SELECT search_id, model_name, class AS predicted FROM classes) USING (search_id, model_name)
LEFT JOIN predictions USING (search_id, model_name, label, predicted)
GROUP BY ALL
"""

HOLDOUT_METRICS = f"SELECT search_id, model_name, tn, fp, fn, tp, {ALL_METRIC_LIST} FROM {HOLDOUT_METRICS_SUBQUERY}"

METRIC_SERIES = f"""
SELECT search_id, model_name, metric, metric_value
FROM ({HOLDOUT_METRICS}) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN ({ALL_METRIC_LIST}))
"""

REPORT_LINES = f"""{_CLASSES_CTES}, lines AS (
    SELECT search_id, model_name, class,
           count(*) FILTER (label = class AND predicted = class) AS correct,
           count(*) FILTER (label = class) AS support,
           coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM classes JOIN predictions USING (search_id, model_name)
    GROUP BY search_id, model_name, class
)
SELECT search_id, model_name, class::VARCHAR AS report_line, p AS precision, r AS recall, f AS f1,
       support
FROM lines
UNION ALL
SELECT search_id, model_name, 'accuracy', NULL, NULL, sum(correct) / sum(support),
       sum(support)::BIGINT
FROM lines GROUP BY 1, 2
UNION ALL
SELECT search_id, model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM lines GROUP BY 1, 2
UNION ALL
SELECT search_id, model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM lines GROUP BY 1, 2
"""

PREDICTED_CLASSES = f"""
SELECT search_id, model_name, count(*) FILTER (predicted = 0) AS predicted_0,
       count(*) FILTER (predicted = 1) AS predicted_1,
       count(DISTINCT predicted) = 1 AS single_class_prediction,
       CASE WHEN single_class_prediction THEN '{ONE_CLASS_WARNING}' END AS prediction_warning
FROM {distinct_predictions("holdout_predictions")} GROUP BY 1, 2
"""

QUALITY_CHECKS = f"""
SELECT search_id, model_name, metric, metric_value, 0.6::DOUBLE AS min_value,
       coalesce(round(metric_value, 9) >= 0.6, true) AS passed,
       CASE WHEN NOT passed THEN upper(replace(metric, '_', ' ')) || ' below threshold' END
           AS warning
FROM (
    SELECT *, unnest(['f1', 'roc_auc']) AS metric, unnest([f1, roc_auc]) AS metric_value
    FROM {HOLDOUT_METRICS_SUBQUERY}
)
"""

_PREDICTIONS_WITH_ROUTE = f"""(
    SELECT predictions.*, coalesce(route_id, 'unknown') AS route_id
    FROM {distinct_predictions("holdout_predictions")} predictions LEFT JOIN trips USING (row_id)
)"""
ROUTE_METRICS = f"""
SELECT search_id, model_name, route_id, positives + negatives AS trip_count, {ALL_METRIC_LIST}
FROM {metrics(_PREDICTIONS_WITH_ROUTE, "search_id, model_name, route_id")}
"""

FOLD_METRICS = f"""
SELECT search_id, grid_index, fold, tn, fp, fn, tp, {ALL_METRIC_LIST} FROM {CV_METRICS_SUBQUERY}
"""

POOLED_ROC_AUC = f"""
SELECT search_id, grid_index, positives, negatives, roc_auc
FROM {metrics(distinct_predictions("cv_predictions", "label IN (0, 1)"), "search_id, grid_index")}
"""
