"""DuckDB reference queries for the jobs in ``searches``."""

from latecast.functions.confusion import METRICS
from latecast.plans.shared_sql import (
    HOLDOUT_METRICS_SUBQUERY,
    ALL_METRIC_LIST,
    CV_METRICS_SUBQUERY,
)

_FOLD_MEANS = f"""(
    SELECT search_id, grid_index, list(fold ORDER BY fold) AS folds,
           {", ".join(f"CASE WHEN count({m}) = count(*) THEN avg({m}) END AS {m}" for m in METRICS)}
    FROM {CV_METRICS_SUBQUERY} GROUP BY 1, 2
)"""
_COMPLETE_CANDIDATES = f"""(
    SELECT * FROM search_candidates JOIN {_FOLD_MEANS} USING (search_id, grid_index)
    WHERE folds = [0, 1, 2]
)"""
_ORDER_BY_CV_SCORE = "ORDER BY round(cv_score, 9) DESC, grid_index"
_BEST_CANDIDATES = f"""(
    SELECT *, row_number() OVER (PARTITION BY search_id {_ORDER_BY_CV_SCORE}) = 1 AS is_search_best
    FROM (
        SELECT *, CASE WHEN defined THEN 'roc_auc' ELSE 'f1_macro' END AS refit_metric,
               CASE WHEN defined THEN roc_auc ELSE f1_macro END AS cv_score
        FROM (
            SELECT *, bool_and(roc_auc IS NOT NULL) OVER (PARTITION BY search_id) AS defined
            FROM {_COMPLETE_CANDIDATES}
        )
    )
    QUALIFY row_number() OVER (PARTITION BY search_id, model_name {_ORDER_BY_CV_SCORE}) = 1
)"""
_LISTED_MODELS = f"""(
    SELECT * FROM {HOLDOUT_METRICS_SUBQUERY} LEFT JOIN (
        SELECT search_id, model_name, min(grid_index) AS place FROM search_candidates GROUP BY 1, 2
    ) USING (search_id, model_name)
)"""
_ORDER_BY_HOLDOUT_METRICS = """ORDER BY round(roc_auc, 9) DESC NULLS LAST, round(f1_macro, 9) DESC,
    round(balanced_accuracy, 9) DESC, search_id, place NULLS LAST, model_name"""

MEAN_METRICS = f"""
SELECT search_id, grid_index, model_name, coalesce(len(folds), 0)::INT AS fold_count,
       {", ".join(f"{name} AS mean_{name}" for name in METRICS)}
FROM search_candidates LEFT JOIN {_FOLD_MEANS} USING (search_id, grid_index)
"""

FAMILY_WINNERS = f"""
SELECT search_id, model_name, grid_index, selector_k, params, refit_metric, cv_score, is_search_best
FROM {_BEST_CANDIDATES}
"""

SELECTION_GAINS = f"""
SELECT search_id, model_name, max(roc_auc) FILTER (selector_k IS NULL) AS without_selection,
       max(roc_auc) FILTER (selector_k IS NOT NULL) AS with_selection,
       round(with_selection - without_selection, 9) AS gain
FROM {_COMPLETE_CANDIDATES} GROUP BY 1, 2
"""

RANKED_COMPARISON = f"""
SELECT search_id, model_name, rank,
       {", ".join(f"winners.{name} AS best_cv_{name}" for name in METRICS)},
       {", ".join(f"models.{name}" for name in METRICS)}, params AS best_params
FROM (
    SELECT *, (row_number() OVER (PARTITION BY search_id {_ORDER_BY_HOLDOUT_METRICS}))::INT AS rank
    FROM {_LISTED_MODELS}
) models LEFT JOIN {_BEST_CANDIDATES} winners USING (search_id, model_name)
"""

LIFT_OVER_BASELINES = f"""
SELECT search_id, metric,
       first(model_name ORDER BY score DESC, model_name) FILTER (score IS NOT NULL) AS best_model,
       max(score) AS best_score,
       max(score) FILTER (model_name LIKE 'DummyClassifier%') AS baseline_score,
       round(best_score - baseline_score, 9) AS lift
FROM (
    SELECT search_id, model_name, unnest(['roc_auc', 'f1_macro', 'balanced_accuracy']) AS metric,
           unnest([roc_auc, f1_macro, balanced_accuracy]) AS score
    FROM {HOLDOUT_METRICS_SUBQUERY}
)
GROUP BY 1, 2
"""

FIT_PROGRESS = """
SELECT *, CASE WHEN logged_rows = 0 THEN 'missing'
               WHEN logged_rows = expected_rows THEN 'done' ELSE 'partial' END AS fit_state
FROM (
    SELECT search_id, grid_index, fold, model_name,
           (SELECT count(DISTINCT row_id) FROM cv_predictions p
            WHERE p.search_id = f.search_id AND p.fold = f.fold AND p.grid_index = f.grid_index)
               AS logged_rows,
           (SELECT count(DISTINCT row_id) FROM cv_predictions p
            WHERE p.search_id = f.search_id AND p.fold = f.fold) AS expected_rows
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM search_candidates) f
)
"""

RANKED_ABLATIONS = f"""
SELECT search_id, model_name, experiment_id, feature_set, len(features)::INT AS feature_count,
       features, {ALL_METRIC_LIST},
       (row_number() OVER (PARTITION BY experiment_id {_ORDER_BY_HOLDOUT_METRICS}))::INT AS rank
FROM {_LISTED_MODELS} JOIN searches USING (search_id) WHERE run_mode = 'ablation'
"""

BEST_FEATURE_SETS = f"""
WITH ranking AS ({RANKED_ABLATIONS})
SELECT experiment_id, 'ablation - ' || model_name AS run_name, feature_set_count,
       feature_set AS best_feature_set, feature_count AS best_feature_count,
       model_name AS best_model, roc_auc, f1_macro, balanced_accuracy
FROM ranking JOIN (
    SELECT experiment_id, count(DISTINCT feature_set)::INT AS feature_set_count
    FROM ranking GROUP BY 1
) USING (experiment_id)
WHERE rank = 1
"""

ABLATION_EFFECTS = f"""
WITH ranking AS ({RANKED_ABLATIONS}), complete AS (
    SELECT experiment_id, model_name, roc_auc AS full_roc_auc FROM ranking
    WHERE search_id IN (
        SELECT min(search_id) FROM searches
        WHERE run_mode = 'ablation' AND feature_set = 'all_features' GROUP BY experiment_id
    )
)
SELECT search_id, model_name, experiment_id, feature_set, roc_auc, full_roc_auc,
       round(roc_auc - full_roc_auc, 9) AS roc_auc_change
FROM ranking LEFT JOIN complete USING (experiment_id, model_name)
"""
