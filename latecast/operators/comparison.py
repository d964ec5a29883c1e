"""Selection and ranking of grid search candidates and models.

These operators take one row per fold, candidate or model, so the row count of a search is bounded
by its grid size, not by the number of trips. The same logic applies to logged and running searches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, expr, row_number

from latecast.columns import ALL_FEATURES, FOLD, FOLDS, ROW_ID
from latecast.functions.confusion import METRICS, RANKING_METRICS
from latecast.functions.values import round_score
from latecast.operators.ordering import with_rank

SEARCH = "search_id"
CANDIDATE = (SEARCH, "grid_index")
CANDIDATE_FOLD = (*CANDIDATE, FOLD)
MODEL = (SEARCH, "model_name")

BASELINE_PREFIX = "DummyClassifier"


def average_fold_metrics(
    fold_metrics_df: DataFrame, num_folds: int = FOLDS, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each candidate's unweighted mean metrics over its available folds.

    A mean is null if the metric is null in any fold. ``complete`` is true if the candidate has
    exactly the expected folds.
    """
    in_range_count = f"count_if({FOLD} BETWEEN 0 AND {num_folds - 1})"
    return fold_metrics_df.groupBy(*CANDIDATE, *extra_keys).agg(
        expr("int(count(*)) AS fold_count"),
        expr(f"count(*) = {num_folds} AND {in_range_count} = {num_folds} AS complete"),
        *(expr(f"if(count({m}) = count(*), avg({m}), NULL) AS {m}") for m in METRICS),
    )


def get_complete_candidates(
    fold_metrics_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the candidates that were validated on every fold, with their mean metrics."""
    return (
        average_fold_metrics(fold_metrics_df)
        .filter("complete")
        .join(candidates_df, list(CANDIDATE))
    )


def with_best_candidate_flags(mean_metrics_df: DataFrame) -> DataFrame:
    """Add ``refit_metric``, ``cv_score``, ``is_family_best`` and ``is_search_best``.

    Candidates are ranked by ROC AUC, falling back to macro F1 if ROC AUC is undefined for any
    candidate in the search. Ties are broken by grid order.
    """
    has_null_auc = f"bool_or(roc_auc IS NULL) OVER (PARTITION BY {SEARCH})"
    scored_df = mean_metrics_df.withColumn(
        "refit_metric", expr(f"if({has_null_auc}, 'f1_macro', 'roc_auc')")
    ).withColumn("cv_score", expr("if(refit_metric = 'roc_auc', roc_auc, f1_macro)"))
    score_window = Window.orderBy(round_score("cv_score").desc(), "grid_index")
    return scored_df.withColumns(
        {
            "is_family_best": row_number().over(score_window.partitionBy(*MODEL)) == 1,
            "is_search_best": row_number().over(score_window.partitionBy(SEARCH)) == 1,
        }
    )


def get_best_per_family(mean_metrics_df: DataFrame) -> DataFrame:
    """Return each model family's best candidate, with its mean metrics prefixed ``best_cv_``."""
    best_df = (
        with_best_candidate_flags(mean_metrics_df)
        .filter("is_family_best")
        .drop("is_family_best")
    )
    return best_df.withColumnsRenamed({name: f"best_cv_{name}" for name in METRICS})


def holdout_order() -> list[Column]:
    """Return sort keys for best holdout metrics first, breaking ties by search and grid order."""
    return [
        *(round_score(name).desc_nulls_last() for name in RANKING_METRICS),
        *map(asc_nulls_last, (SEARCH, "grid_index", "model_name")),
    ]


def rank_models(
    models_df: DataFrame, candidates_df: DataFrame, within: str
) -> DataFrame:
    """Add ``rank`` by ``holdout_order``, using each family's lowest grid index to break ties."""
    min_index_df = candidates_df.groupBy(*MODEL).agg(
        F.min("grid_index").alias("grid_index")
    )
    indexed_df = models_df.join(min_index_df, list(MODEL), "left")
    return with_rank(indexed_df, [within], holdout_order()).drop("grid_index")


def unpivot_metrics(
    models_df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per model and metric, the long format that charts and trackers expect."""
    return models_df.unpivot(list(keys), list(metrics), "metric", "metric_value")


def lift_over_baselines(models_df: DataFrame) -> DataFrame:
    """Compute the lift of each search's best model over its best baseline, per ranking metric."""
    is_baseline = f"startswith(model_name, '{BASELINE_PREFIX}')"
    best_model_expr = "min_by(model_name, (-metric_value, model_name))"
    return (
        unpivot_metrics(models_df, MODEL, RANKING_METRICS)
        .groupBy(SEARCH, "metric")
        .agg(
            expr(
                f"{best_model_expr} FILTER (WHERE metric_value IS NOT NULL) AS best_model"
            ),
            expr("max(metric_value) AS best_score"),
            expr(f"max(metric_value) FILTER (WHERE {is_baseline}) AS baseline_score"),
        )
        .withColumn("lift", round_score(expr("best_score - baseline_score")))
    )


def selection_gains(mean_metrics_df: DataFrame) -> DataFrame:
    """Compare each family's best mean ROC AUC with and without feature selection."""
    return (
        mean_metrics_df.groupBy(*MODEL)
        .agg(
            expr("max(roc_auc) FILTER (WHERE selector_k IS NULL) AS without_selection"),
            expr(
                "max(roc_auc) FILTER (WHERE selector_k IS NOT NULL) AS with_selection"
            ),
        )
        .withColumn("gain", round_score(expr("with_selection - without_selection")))
    )


def compare_to_full_feature_set(auc_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Compare each model's ROC AUC with its family's in the experiment's all-features search."""
    full_search_id = f"min(if(feature_set = '{ALL_FEATURES}', {SEARCH}, NULL))"
    flagged_df = searches_df.selectExpr(
        SEARCH,
        "experiment_id",
        "feature_set",
        f"{SEARCH} = {full_search_id} OVER (PARTITION BY experiment_id) AS is_full",
    )
    full_auc = (
        "max(if(is_full, roc_auc, NULL)) OVER (PARTITION BY experiment_id, model_name)"
    )
    return (
        auc_df.join(flagged_df, SEARCH)
        .withColumn("full_roc_auc", expr(full_auc))
        .select(*MODEL, "experiment_id", "feature_set", "roc_auc", "full_roc_auc")
        .withColumn("roc_auc_change", round_score(expr("roc_auc - full_roc_auc")))
    )


def fit_progress(
    log_df: DataFrame, candidates_df: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Classify each candidate's predictions per fold as ``done``, ``partial`` or ``missing``.

    A fold is expected to contain every trip logged for it by any candidate in the search.
    """
    logged_df = log_df.groupBy(*CANDIDATE_FOLD).agg(
        count_distinct(ROW_ID).alias("logged_rows")
    )
    expected_df = log_df.groupBy(SEARCH, FOLD).agg(
        count_distinct(ROW_ID).alias("expected_rows")
    )
    state = "CASE logged_rows WHEN 0 THEN 'missing' WHEN expected_rows THEN 'done' ELSE 'partial'"
    return (
        candidates_df.withColumn(FOLD, expr(f"explode(sequence(0, {num_folds - 1}))"))
        .join(logged_df, list(CANDIDATE_FOLD), "left")
        .join(expected_df, [SEARCH, FOLD], "left")
        .fillna(0, ["logged_rows", "expected_rows"])
        .select(*CANDIDATE_FOLD, "model_name", "logged_rows", "expected_rows")
        .withColumn("fit_state", expr(f"{state} END"))
    )
