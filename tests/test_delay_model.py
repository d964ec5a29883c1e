"""Tests for model saving, loading and scoring, and for the training jobs."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from latecast.columns import FEATURES
from latecast.models import families, training_data
from latecast.models.delay_model import DelayModel
from latecast.operators.prepare import prepare_trips, training_rows
from latecast.plans import datasets, models
from latecast.sources.outputs import read_published
from latecast.sources.tables import read_table
from tests import by_hand
from tests.helpers import (
    add_table_file,
    collect_column,
    create_table_df,
    generate_learnable_trips,
    pairwise_auc,
    collect_dicts,
)

TRIPS = generate_learnable_trips(300)
NEW_TRIPS = [
    *generate_learnable_trips(40, seed=2),
    {"row_id": -1},
    {"row_id": -2, "route_id": "new"},
]


@pytest.mark.parametrize(
    "settings",
    [
        families.STRATIFIED.settings(),
        families.RANDOM_FOREST.settings(trees=3, max_depth=3),
        families.HISTOGRAM_BOOSTING.settings(trees=2, learning_rate=0.1),
    ],
    ids=lambda settings: settings.family.name,
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, settings):
    fitted = DelayModel.fit(
        training_rows(create_table_df(spark, "trips", TRIPS)), settings
    )
    version_dir = fitted.save(str(tmp_path))
    loaded = DelayModel.load(spark, str(tmp_path))
    trips_df = prepare_trips(create_table_df(spark, "trips", NEW_TRIPS))
    scores = collect_column(loaded.score(trips_df), "score")
    assert np.array_equal(scores, collect_column(fitted.score(trips_df), "score"))
    assert len(set(scores)) > 1
    assert loaded.params == settings.as_text()

    summary = json.loads(Path(version_dir, "preprocessing.json").read_text())
    assert sorted(
        summary["numeric_features"] + summary["categorical_features"]
    ) == sorted(FEATURES)
    assert summary["selector"] == {"name": "passthrough"}


def test_pending_trip_scores_match_reference_model(spark, awkward_dir, tmp_path):
    for _ in range(2):
        scored_df = models.score_pending_trips(spark, awkward_dir, str(tmp_path))
    training = collect_dicts(
        read_table(spark, awkward_dir, "trips").where("delayed IN (0, 1)")
    )
    pending = collect_dicts(
        read_table(spark, awkward_dir, "pending_trips").distinct().sort("message_id")
    )
    expected = by_hand.logistic_scores(training, pending)
    assert collect_column(scored_df, "score", "message_id") == pytest.approx(
        expected, abs=1e-4
    )
    assert np.array_equal(
        collect_column(scored_df, "predicted", "message_id"), expected > 0.5
    )
    assert read_published(spark, f"{tmp_path}/scores").count() == len(pending)


def test_coefficients_match_reference_by_slot_name(spark, awkward_dir):
    trips = collect_dicts(
        read_table(spark, awkward_dir, "trips").where("delayed IN (0, 1)")
    )
    x = by_hand.matrix(trips, trips)
    y = by_hand.get_labels(trips)
    names = ["intercept", *by_hand.encode(trips, trips)]
    expected = {
        (c, name): weight
        for c in (0.1, 1.0, 10.0)
        for name, weight in zip(names, by_hand.fit_logistic(x, y, c), strict=True)
    }
    actual = models.logistic_coefficients(spark, awkward_dir).collect()
    assert {(c, name): weight for c, name, weight in actual} == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize(
    ("job", "balanced"),
    [
        (models.logistic_regression_holdout, True),
        (models.decision_tree_holdout, True),
        (models.random_forest_holdout, True),
        (models.extra_trees_holdout, True),
        (models.gradient_boosting_holdout, False),
        (models.histogram_boosting_holdout, False),
    ],
)
def test_each_model_family_meets_holdout_auc_threshold(
    spark, medium_dir, job, balanced
):
    scored = job(spark, medium_dir).toPandas()
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert len(test) == math.ceil(len(scored) / 5)
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score > 0.5)).all()
    assert pairwise_auc(test.delayed, test.score) > 0.7
    if balanced:
        assert train.groupby("delayed").score.mean().mean() == pytest.approx(
            0.5, abs=0.01
        )
    else:
        assert train.score.mean() == pytest.approx(train.delayed.mean(), abs=0.01)


def test_holdout_does_not_leak_into_training(spark, tmp_path):
    original_dir = add_table_file(tmp_path / "original", "trips", TRIPS)
    is_test = (
        collect_column(datasets.stratified_holdout_split(spark, original_dir), "split")
        == "test"
    )
    perturbed_trips = [
        (
            trip | {"route_id": "A first", "temperature_c": 1e6, "holiday": 1}
            if in_holdout
            else trip
        )
        for trip, in_holdout in zip(TRIPS, is_test, strict=True)
    ]
    before, after = (
        collect_column(
            models.extra_trees_holdout(spark, data_dir, trees=4, max_depth=4), "score"
        )
        for data_dir in (
            original_dir,
            add_table_file(tmp_path / "tampered", "trips", perturbed_trips),
        )
    )
    assert np.array_equal(before[~is_test], after[~is_test])
    assert not np.array_equal(before[is_test], after[is_test])


def test_training_loss_decreases_with_boosting_rounds(spark, small_dir):
    curve = (
        models.boosting_rounds_curve(spark, small_dir, (1, 4, 12))
        .sort("rounds")
        .toPandas()
    )
    assert curve.rounds.tolist() == [1, 4, 12]
    assert (curve.train_log_loss.diff().dropna() < 0).all()

    scored = models.gradient_boosting_holdout(
        spark, small_dir, trees=4, max_depth=2
    ).toPandas()
    test = scored[scored.split == "test"]
    row = curve.iloc[1]
    assert row.test_rows == len(test)
    assert row.test_roc_auc == pytest.approx(pairwise_auc(test.delayed, test.score))
    assert row.test_log_loss == pytest.approx(
        -np.log(abs(1 - test.delayed - test.score)).mean()
    )


def test_congestion_has_highest_feature_importance(spark, tmp_path):
    importances_df = models.top_feature_importances(
        spark, add_table_file(tmp_path, "trips", TRIPS)
    )
    ranked = importances_df.sort("rank").toPandas()
    assert ranked["rank"].tolist() == [*range(1, 21)]
    assert ranked.slot_name[0] == "traffic_congestion_index"
    assert ranked.slot_name.is_unique and ranked.importance.is_monotonic_decreasing
    assert 0.5 < ranked.importance.sum() <= 1


@pytest.mark.parametrize("count", [0, 6])
def test_handles_empty_or_single_class_training_data(spark, tmp_path, count):
    data_dir = add_table_file(
        tmp_path, "trips", [trip | {"delayed": 1} for trip in TRIPS[:count]]
    )
    assert (
        collect_column(
            models.gradient_boosting_holdout(spark, data_dir), "score"
        ).tolist()
        == [1] * count
    )
    assert models.logistic_coefficients(spark, data_dir).isEmpty()


def test_balanced_model_scores_one_half_with_constant_features(spark, tmp_path):
    trips = [{"row_id": index, "delayed": int(index > 2)} for index in range(10)]
    data_dir = add_table_file(tmp_path, "trips", trips)
    assert set(
        collect_column(models.random_forest_holdout(spark, data_dir), "score")
    ) == {0.5}
    assert models.top_feature_importances(spark, data_dir).isEmpty()
    assert models.logistic_coefficients(spark, data_dir, [1.0]).collect() == [
        (1.0, "intercept", 0.0)
    ]


def test_fit_rejects_high_cardinality_id_column(spark):
    session = spark.newSession()
    session.conf.set(training_data.MAX_SLOTS_SETTING, 100)
    with pytest.raises(ValueError, match="trip_id"):
        DelayModel.fit(
            create_table_df(session, "trips", TRIPS),
            families.DEFAULT_MODEL,
            ["trip_id"],
        )
