"""Verify that each job with an equivalent reference SQL query returns the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from latecast.plans import (
    datasets,
    datasets_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    searches,
    searches_sql,
)
from latecast.sources.tables import SCHEMAS
from latecast.streaming import jobs, jobs_sql
from tests.helpers import (
    add_table_file,
    assert_same_rows,
    generate_learnable_trips,
    run_sql,
)

REFERENCE_SQL_BY_JOB = {
    ingest.trip_csv_ingest: ingest_sql.INGESTED_TRIPS,
    ingest.trip_csv_validation: ingest_sql.FILE_CHECKS,
    ingest.csv_column_types: ingest_sql.COLUMN_KINDS,
    datasets.prepare_features: datasets_sql.PREPARED_TRIPS,
    datasets.feature_set_projection: datasets_sql.TRIPS_WITHOUT_PLACES,
    datasets.stratified_cv_folds: datasets_sql.ORDERED_FOLDS,
    datasets.balanced_row_weights: datasets_sql.BALANCED_WEIGHTS,
    exploration.class_balance: exploration_sql.LABEL_SHARES,
    exploration.delay_share_by_condition: exploration_sql.DELAY_SHARES,
    exploration.event_attendance_audit: exploration_sql.ATTENDANCE_REPAIRS,
    exploration.leakage_auc_check: exploration_sql.SINGLE_COLUMN_AUC,
    features.numeric_fit_statistics: features_sql.NUMERIC_STATISTICS,
    features.fold_fit_statistics: features_sql.FOLD_STATISTICS,
    features.fill_missing_features: features_sql.FILLED_FORECASTS,
    features.standardize_numeric_features: features_sql.STANDARDISED_TRIPS,
    features.feature_slot_table: features_sql.SLOT_TABLE,
    features.one_hot_encode: features_sql.ONE_HOT_ROWS,
    features.encode_feature_vectors: features_sql.FEATURE_VECTORS,
    features.unseen_category_report: features_sql.UNSEEN_CATEGORIES,
    features.preprocessing_summary: features_sql.ENCODING_WIDTHS,
    features.variance_filter: features_sql.SLOT_VARIANCES,
    features.anova_f_scores: features_sql.ANOVA_SCORES,
    features.select_k_best: features_sql.BEST_SLOTS_PER_SET,
    features.fold_select_k_best: features_sql.BEST_SLOTS_PER_FOLD,
    models.most_frequent_baseline: models_sql.MAJORITY_FOLD_METRICS,
    quality.confusion_matrices: quality_sql.CONFUSION_CELLS,
    quality.holdout_metrics: quality_sql.HOLDOUT_METRICS,
    quality.metric_chart_series: quality_sql.METRIC_SERIES,
    quality.classification_report: quality_sql.REPORT_LINES,
    quality.prediction_diagnostics: quality_sql.PREDICTED_CLASSES,
    quality.quality_gate: quality_sql.QUALITY_CHECKS,
    quality.holdout_metrics_by_route: quality_sql.ROUTE_METRICS,
    quality.cv_fold_metrics: quality_sql.FOLD_METRICS,
    quality.out_of_fold_roc_auc: quality_sql.POOLED_ROC_AUC,
    searches.cv_mean_metrics: searches_sql.MEAN_METRICS,
    searches.best_candidate_per_family: searches_sql.FAMILY_WINNERS,
    searches.selector_benefit: searches_sql.SELECTION_GAINS,
    searches.model_comparison_table: searches_sql.RANKED_COMPARISON,
    searches.lift_over_baseline: searches_sql.LIFT_OVER_BASELINES,
    searches.search_restart_plan: searches_sql.FIT_PROGRESS,
    searches.ablation_ranking: searches_sql.RANKED_ABLATIONS,
    searches.ablation_best_feature_set: searches_sql.BEST_FEATURE_SETS,
    searches.ablation_effects: searches_sql.ABLATION_EFFECTS,
    history.publish_comparison_runs: history_sql.COMPARISON_ENTRIES,
    history.run_history_upsert: history_sql.CURRENT_ENTRIES,
    history.run_numeric_metrics: history_sql.NUMERIC_METRICS,
    history.flatten_comparison_metrics: history_sql.FLAT_METRICS,
    history.model_leaderboard: history_sql.LEADERBOARD,
    history.forward_selection_replay: history_sql.SELECTION_STEPS,
    history.forward_selection_outcomes: history_sql.SELECTION_OUTCOMES,
    history.resource_usage_summary: history_sql.LOAD_PER_RUN,
    jobs.stream_csv_ingest: jobs_sql.TRAINING_ROWS,
    jobs.stream_prepare_pending_trips: jobs_sql.PREPARED_MESSAGES,
    jobs.stream_daily_class_balance: jobs_sql.DAILY_BALANCE,
    jobs.stream_holdout_quality: jobs_sql.HOLDOUT_QUALITY,
    jobs.stream_resource_windows: jobs_sql.LOAD_PER_MINUTE,
}

# One job per operator that takes a different code path when its input is not known to be small.
SIZE_DEPENDENT_JOBS = [
    exploration.class_balance,
    exploration.leakage_auc_check,
    features.fold_fit_statistics,
    features.feature_slot_table,
    features.one_hot_encode,
    features.encode_feature_vectors,
    quality.cv_fold_metrics,
    searches.ablation_effects,
]


def parametrize_jobs(selected_jobs):
    return pytest.mark.parametrize(
        "job", list(selected_jobs), ids=lambda job: job.__name__
    )


def assert_job_matches_sql(spark, job, data_dir):
    assert_same_rows(
        job(spark, data_dir).toArrow(), run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_table_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected ``test_job`` cases concurrently to save time and return their futures."""
    items = (item for item in request.session.items if item.function is test_job)
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in items
    ]

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
            for job, tables in cases
        }


@parametrize_jobs(REFERENCE_SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_job(request, results, job, tables):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], request.getfixturevalue(tables))
    assert_same_rows(results[job, tables].result(), expected)


@parametrize_jobs(SIZE_DEPENDENT_JOBS)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_table_code_path_matches_sql(spark, awkward_dir, job):
    assert_job_matches_sql(spark, job, awkward_dir)


@parametrize_jobs(
    [features.anova_f_scores, features.variance_filter, models.most_frequent_baseline]
)
@pytest.mark.parametrize(
    "labels", [[1], [0, 1], [1, 1, 1, 1], [0, 0, 1, 1, 1]], ids=str
)
def test_minimal_input_matches_sql(spark, tmp_path, job, labels):
    trips = [
        trip | {"delayed": label, "peak_hour": label, "season": f"class {label}"}
        for trip, label in zip(generate_learnable_trips(len(labels)), labels)
    ]
    assert_job_matches_sql(spark, job, add_table_file(tmp_path, "trips", trips))
