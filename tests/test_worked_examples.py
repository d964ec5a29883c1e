"""Tests on small synthetic tables with hand-computed results: ties, nulls, duplicates and early stopping."""

import math
from datetime import datetime, timezone

import pytest

from latecast.plans import features, history, ingest, quality, searches
from tests.helpers import add_table_file

# Scores for two on-time trips followed by two delayed trips, keyed by the resulting ROC AUC.
SCORES_BY_AUC = {
    1.0: (0.1, 0.2, 0.8, 0.9),
    0.75: (0.1, 0.7, 0.6, 0.9),
    0.5: (0.6, 0.6, 0.6, 0.6),
    None: (0.1, math.nan, 0.8, 0.9),
}


def table(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_predictions(auc: float | None, threshold: float = 0.5, **keys) -> list[dict]:
    first_row_id = 4 * keys.get("fold", 0)
    return [
        dict(
            keys,
            row_id=first_row_id + i,
            label=i // 2,
            predicted=int(score > threshold),
            score=score,
        )
        for i, score in enumerate(SCORES_BY_AUC[auc])
    ]


def run_job(spark, job, data_dir, columns: str, **tables) -> list[tuple]:
    for table_name, rows in tables.items():
        add_table_file(data_dir, table_name, rows)
    rows = job(spark, str(data_dir)).select(*columns.split()).collect()
    rounded_rows = (
        [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
    )
    return sorted(map(tuple, rounded_rows), key=repr)


def timestamp_at_second(second: int) -> datetime:
    return datetime(2024, 1, 1, 0, 0, second, tzinfo=timezone.utc)


def test_forward_selection_continues_on_equal_score_and_stops_on_drop_or_gap(
    spark, tmp_path
):
    trials = [
        # The lower feature position breaks the tie; the higher-scoring trial is excluded by its NaN fold.
        *[(1, 1, "a", 2, [0.6] * 3), (1, 1, "b", 1, [0.5, 0.6, 0.7])],
        (1, 1, "c", 3, [0.9, 0.9, math.nan]),
        # "b" is already selected; "a" is accepted because it matches the previous score.
        *[(1, 2, "b", 1, [0.8] * 3), (1, 2, "a", 2, [0.6] * 3)],
        # Selection stops when the score drops, so the later, higher-scoring step is ignored.
        *[(1, 3, "c", 3, [0.59] * 3), (1, 4, "d", 4, [0.9] * 3)],
        # Any first score is accepted, and a missing step ends the run.
        *[(2, 1, "a", 1, [-0.25] * 3), (2, 3, "b", 2, [0.9] * 3)],
    ]
    rows = [
        (*trial, fold, score)
        for *trial, scores in trials
        for fold, score in enumerate(scores)
    ]
    trial_rows = table("run_id step feature feature_pos fold score", rows + rows[3:4])
    columns = "run_id step selected_features cv_score gain is_last"
    actual = run_job(
        spark,
        history.forward_selection_replay,
        tmp_path,
        columns,
        selection_trials=trial_rows,
    )
    assert actual == [
        (1, 1, "b", 0.6, 0.6, False),
        (1, 2, "b, a", 0.6, 0.0, True),
        (2, 1, "a", -0.25, -0.25, True),
    ]


def test_leaderboard_uses_latest_valid_score_and_counts_tied_child_runs_as_wins(
    spark, tmp_path
):
    runs = [(1, None, "train", "FINISHED"), (2, None, "train", "FINISHED")]
    runs += [
        (3, None, "train", "FAILED"),
        (31, 3, "A", "FINISHED"),
        (13, 1, "A", "RUNNING"),
    ]
    runs += [
        (run_id, run_id // 10, "BA"[run_id % 2], "FINISHED")
        for run_id in (11, 12, 21, 22)
    ]
    entries = [
        (1, 11, "0.9", 1),
        (2, 11, "0.6", 1),
        (3, 11, "0.1", 0),
        (4, 11, '"0.7"', 2),
    ]
    entries += [
        (5, 12, "0.6", 0),
        (6, 13, "1", 0),
        (7, 21, "0.5", 0),
        (8, 22, "0.8", 0),
    ]
    entries += [(9, 31, "1", 0)]
    log_rows = [
        (entry_id, run_id, "metric", "roc_auc", value, timestamp_at_second(second))
        for entry_id, run_id, value, second in entries
    ]
    assert run_job(
        spark,
        history.model_leaderboard,
        tmp_path,
        "run_name run_count mean_roc_auc best_roc_auc wins below_floor",
        runs=table("run_id parent_run_id run_name run_status", runs),
        run_log=table(
            "entry_id run_id entry_kind entry_name entry_value logged_at", log_rows * 2
        ),
    ) == [("A", 2, 0.55, 0.6, 1, 1), ("B", 2, 0.7, 0.8, 2, 0)]


def test_selector_benefit_excludes_incomplete_candidates(spark, tmp_path):
    candidates = [
        ("A", None, [1.0, 0.75, 0.5]),
        ("A", "5", [1.0, 1.0]),
        ("A", "all", [0.5, 0.5, 0.5]),
        ("B", None, [1.0, None, 1.0]),
        ("B", "10", [0.75, 0.75, 0.75]),
    ]
    candidate_rows = [
        (1, index, name, selector_k)
        for index, (name, selector_k, _) in enumerate(candidates)
    ]
    assert run_job(
        spark,
        searches.selector_benefit,
        tmp_path,
        "model_name without_selection with_selection gain",
        search_candidates=table(
            "search_id grid_index model_name selector_k", candidate_rows
        ),
        cv_predictions=[
            row
            for index, (_, _, fold_aucs) in enumerate(candidates)
            for fold, auc in enumerate(fold_aucs)
            for row in make_predictions(auc, search_id=1, grid_index=index, fold=fold)
        ],
    ) == [("A", 0.75, 0.5, -0.25), ("B", None, 0.75, None)]


@pytest.fixture
def ablation() -> dict:
    search_rows = [
        (1, 7, "ablation", "all_features", ["x", "y"]),
        (2, 7, "ablation", "fewer", ["x"]),
        (3, 7, "ablation", "all_features", ["x", "y"]),
        (4, 7, "ablation", "never run", ["y"]),
        (5, 8, "train", None, ["x"]),
    ]
    # The first model also has a perfect ROC AUC, but predicts a single class and so loses on macro F1.
    models = [
        (1, "A", 1.0, 0.0),
        (1, "B", None, 0.5),
        (2, "A", 0.75, 0.5),
        (2, "B", 1.0, 0.5),
    ]
    models += [(2, "C", 1.0, 0.5), (3, "A", 1.0, 0.5), (5, "A", 1.0, 0.5)]
    return {
        "searches": table(
            "search_id experiment_id run_mode feature_set features", search_rows
        ),
        "search_candidates": table(
            "search_id grid_index model_name", [(2, 0, "C"), (2, 1, "B")]
        ),
        "holdout_predictions": [
            row
            for search_id, name, auc, threshold in models
            for row in make_predictions(
                auc, threshold, search_id=search_id, model_name=name
            )
        ],
    }


def test_ablation_effects_use_first_all_features_search_as_baseline(
    spark, tmp_path, ablation
):
    columns = "search_id model_name full_roc_auc roc_auc_change"
    assert run_job(spark, searches.ablation_effects, tmp_path, columns, **ablation) == [
        (1, "A", 1.0, 0.0),
        (1, "B", None, None),
        (2, "A", 1.0, -0.25),
        (2, "B", None, None),
        (2, "C", None, None),
        (3, "A", 1.0, 0.0),
    ]


def test_best_feature_set_breaks_ties_by_search_id_then_grid_index(
    spark, tmp_path, ablation
):
    columns = "run_name feature_set_count best_feature_set best_feature_count f1_macro"
    actual = run_job(
        spark, searches.ablation_best_feature_set, tmp_path, columns, **ablation
    )
    assert actual == [("ablation - C", 2, "fewer", 1, 1.0)]


def test_unmatched_trip_and_null_route_are_grouped_as_unknown_route(spark, tmp_path):
    assert run_job(
        spark,
        quality.holdout_metrics_by_route,
        tmp_path,
        "route_id trip_count accuracy balanced_accuracy precision f1_macro roc_auc",
        holdout_predictions=make_predictions(0.75, search_id=1, model_name="A") * 2,
        trips=table(
            "row_id route_id delayed", [(0, "r1", 1), (1, None, 1), (3, "R1", 0)]
        ),
    ) == [
        ("R1", 1, 1.0, 1.0, 1.0, 1.0, None),
        ("r1", 1, 1.0, 1.0, 0.0, 1.0, None),
        ("unknown", 2, 0.5, 0.5, 0.5, 0.333333333, 0.0),
    ]


def test_single_text_value_makes_column_categorical_unless_line_is_malformed(
    spark, tmp_path
):
    csv_text = 'a,b,a\r\n-1.5,nan,None\n+2, 3,\n\nx,y\n"4",n/a,1e3\n"x,1,1\n'
    files = table("file_id csv_text", [(1, csv_text), (2, '"a,b\n1,2'), (3, None)])
    columns = "column_pos column_name number_count missing_count text_count column_kind"
    assert run_job(
        spark, ingest.csv_column_types, tmp_path, columns, trip_files=files
    ) == [
        (1, "a", 3, 0, 0, "numeric"),
        (2, "b", 0, 2, 1, "categorical"),
        (3, "a", 0, 1, 2, "categorical"),
    ]


def test_category_only_in_unlabelled_trip_or_other_feature_is_unseen(spark, tmp_path):
    trips = [(1, "R1", "Winter", 1), (2, "R2", "Winter", None)]
    messages = [
        (1, "T", "R2"),
        (1, "T", "R2"),
        (2, "T", "R2"),
        (3, None, "Winter"),
        (4, "U", "R1"),
    ]
    assert run_job(
        spark,
        features.unseen_category_report,
        tmp_path,
        "feature category message_count trip_count share",
        trips=table("row_id route_id season delayed", trips),
        pending_trips=table("message_id trip_id route_id", messages),
    ) == [
        ("route_id", "R2", 2, 1, 0.5),
        ("route_id", "Winter", 1, 0, 0.25),
        ("season", "unknown", 4, 2, 1.0),
    ]


def test_resource_usage_ignores_duplicates_and_non_finite_readings(spark, tmp_path):
    samples = [(1, 0, 10.0, math.nan), (1, 0, 10.0, math.nan), (1, 1, 40.0, None)]
    samples += [(1, 2, math.inf, None), (3, 0, 99.0, 99.0), (4, 0, 99.0, 99.0)]
    samples = [
        (run_id, timestamp_at_second(second), *readings)
        for run_id, second, *readings in samples
    ]
    assert run_job(
        spark,
        history.resource_usage_summary,
        tmp_path,
        "run_id sample_count cpu_percent_mean cpu_percent_max memory_percent_max",
        runs=table("run_id parent_run_id", [(1, None), (2, None), (3, 1)]),
        resource_samples=table("run_id sampled_at cpu_percent memory_percent", samples),
    ) == [(1, 3, 25.0, 40.0, 0.0), (2, 0, 0.0, 0.0, 0.0)]
