"""Jobs that analyze logged hyperparameter searches: best models, rankings and incomplete fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, size

from latecast.functions.confusion import CV_METRICS, METRICS, RANKING_METRICS
from latecast.operators import comparison
from latecast.operators.comparison import CANDIDATE, MODEL, SEARCH
from latecast.operators.predictions import Predictions
from latecast.plans.quality import holdout_predictions, validation_predictions
from latecast.session import is_small
from latecast.sources.outputs import publish_report, write_csv
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table


def cv_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's metrics, averaged over the folds for which it has predictions."""
    means_df = comparison.average_fold_metrics(
        validation_predictions(spark, data_dir).metrics()
    )
    return (
        _read_candidates(spark, data_dir)
        .join(means_df, list(CANDIDATE), "left")
        .selectExpr(
            *CANDIDATE,
            "model_name",
            "coalesce(fold_count, 0) AS fold_count",
            *(f"{name} AS mean_{name}" for name in METRICS),
        )
    )


def best_candidate_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters per model family, flagging each search's best candidate."""
    best_df = comparison.get_best_per_family(_read_complete_candidates(spark, data_dir))
    return best_df.select(
        *MODEL,
        "grid_index",
        "selector_k",
        "params",
        "refit_metric",
        "cv_score",
        "is_search_best",
    )


def selector_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model family's best validation score with and without feature selection."""
    return comparison.selection_gains(_read_complete_candidates(spark, data_dir))


def model_comparison_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank model families per search, with mean CV and holdout metrics, and publish as CSV."""
    holdout_df = holdout_predictions(spark, data_dir).metrics()
    ranking_df = (
        comparison.rank_models(
            holdout_df, _read_candidates(spark, data_dir), within=SEARCH
        )
        .join(
            comparison.get_best_per_family(_read_complete_candidates(spark, data_dir)),
            list(MODEL),
            "left",
        )
        .selectExpr(*MODEL, "rank", *CV_METRICS, *METRICS, "params AS best_params")
    )
    return _publish_ranking(
        ranking_df, resolve_output_folder(spark, output_dir, "model_comparison"), SEARCH
    )


def lift_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of each search's best model over its best dummy baseline."""
    return comparison.lift_over_baselines(
        holdout_predictions(spark, data_dir).metrics()
    )


def search_restart_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fit state per candidate and fold, and write the incomplete fits to Parquet."""
    predictions_df = read_table(spark, data_dir, "cv_predictions")
    return publish_report(
        comparison.fit_progress(predictions_df, _read_candidates(spark, data_dir)),
        resolve_output_folder(spark, output_dir, "search_restart_plan"),
        lambda df, path: df.filter("fit_state != 'done'").write.parquet(path),
    )


def ablation_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all feature sets and model families within each ablation, and publish as CSV."""
    ranking_df = _rank_ablations(spark, data_dir).select(
        *MODEL,
        "experiment_id",
        "feature_set",
        "feature_count",
        "features",
        *METRICS,
        "rank",
    )
    folder = resolve_output_folder(spark, output_dir, "ablation_ranking")
    return _publish_ranking(ranking_df, folder, "experiment_id")


def ablation_best_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ablation's best feature set and model, and the number of sets compared."""
    feature_set_count = expr(
        "size(collect_set(feature_set) OVER (PARTITION BY experiment_id))"
    )
    return (
        _rank_ablations(spark, data_dir)
        .withColumn("feature_set_count", feature_set_count)
        .filter("rank = 1")
        .selectExpr(
            "experiment_id",
            "concat('ablation - ', model_name) AS run_name",
            "feature_set_count",
            "feature_set AS best_feature_set",
            "feature_count AS best_feature_count",
            "model_name AS best_model",
            *RANKING_METRICS,
        )
    )


def ablation_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each model family's holdout ROC AUC when a feature group is removed."""
    searches_df = _read_ablation_searches(spark, data_dir)
    roc_auc_df = _read_search_predictions(searches_df, data_dir).roc_auc()
    return comparison.compare_to_full_feature_set(roc_auc_df, searches_df)


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_candidates")


def _read_complete_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    fold_metrics_df = validation_predictions(spark, data_dir).metrics()
    return comparison.get_complete_candidates(
        fold_metrics_df, _read_candidates(spark, data_dir)
    )


def _read_ablation_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    searches_df = read_table(spark, data_dir, "searches").filter(
        "run_mode = 'ablation'"
    )
    return searches_df.withColumn("feature_count", size("features"))


def _read_search_predictions(searches_df: DataFrame, data_dir: str) -> Predictions:
    """Read holdout predictions for ``searches_df``; the result may include other searches."""
    predictions_df = read_table(
        searches_df.sparkSession, data_dir, "holdout_predictions"
    )
    # Filter early only if a broadcast join is possible: a shuffle on the few, hot search ids
    # would cost more than it saves.
    if is_small(searches_df):
        predictions_df = predictions_df.join(
            broadcast(searches_df.select(SEARCH)), SEARCH, "semi"
        )
    return Predictions.from_log(predictions_df, MODEL)


def _rank_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    searches_df = _read_ablation_searches(spark, data_dir)
    metrics_df = (
        _read_search_predictions(searches_df, data_dir)
        .metrics()
        .join(searches_df, SEARCH)
    )
    return comparison.rank_models(
        metrics_df, _read_candidates(spark, data_dir), within="experiment_id"
    )


def _publish_ranking(ranking_df: DataFrame, folder: str, group_col: str) -> DataFrame:
    return publish_report(
        ranking_df,
        folder,
        lambda df, path: write_csv(df.orderBy(group_col, "rank"), path),
    )
