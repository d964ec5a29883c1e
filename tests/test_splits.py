"""Test size guarantees and determinism of holdout splits, folds and the random baseline."""

import math
from collections import Counter

import pytest

from latecast.columns import FEATURES
from latecast.operators.splits import with_holdout_and_folds, with_stable_holdout
from latecast.plans import datasets, models
from latecast.session import create_local_df
from latecast.sources.outputs import VersionedFolder
from latecast.sources.tables import read_table
from tests.helpers import collect_dicts


def make_labeled_df(spark, num_on_time: int, num_late: int):
    labels = [0] * num_on_time + [1] * num_late + [None, 2]
    return create_local_df(spark, enumerate(labels), "row_id bigint, delayed int")


def parts(df) -> dict:
    return {row["row_id"]: (row["split"], row.get("fold")) for row in collect_dicts(df)}


@pytest.mark.parametrize(
    ("on_time", "late"), [(501, 1499), (0, 0), (0, 1), (1, 1), (2, 13), (7, 0), (5, 30)]
)
def test_splits_and_folds_have_exact_sizes(spark, on_time, late):
    rows = collect_dicts(with_holdout_and_folds(make_labeled_df(spark, on_time, late)))
    sizes = Counter((row["delayed"], row["split"], row["fold"]) for row in rows)
    test_size = -(-(on_time + late) // 5)
    assert sizes[0, "test", None] + sizes[1, "test", None] == test_size
    assert (
        abs(sizes[1, "test", None] - test_size * late / max(on_time + late, 1)) <= 0.5
    )
    for label, class_size in enumerate((on_time, late)):
        fold_sizes = [sizes[label, "train", fold] for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(fold_sizes) + sizes[label, "test", None] == class_size
    assert sizes[None, "unlabelled", None] == sizes[2, "unlabelled", None] == 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labeled_df(spark, 60, 140)
    assignments = parts(with_holdout_and_folds(df))
    assert parts(with_holdout_and_folds(df.repartition(5))) == assignments
    reseeded_assignments = parts(with_holdout_and_folds(df, seed=7))
    assert reseeded_assignments != assignments
    assert Counter(reseeded_assignments.values()) == Counter(assignments.values())


@pytest.mark.parametrize(
    "settings", [{"folds": 1}, {"test_share": 0}, {"test_share": 1.0}]
)
def test_rejects_invalid_split_settings(spark, settings):
    with pytest.raises(ValueError):
        with_holdout_and_folds(make_labeled_df(spark, 3, 3), **settings)


def test_holdout_is_uniform_across_ids_and_feature_values(spark, medium_dir):
    split_df = datasets.stratified_holdout_split(spark, medium_dir).drop("delayed")
    trips = split_df.join(read_table(spark, medium_dir, "trips"), "row_id").toPandas()
    for group_key in (
        trips.row_id // 500,
        trips.row_id % 10,
        trips.route_id,
        trips.weekday,
    ):
        for _, is_test in (trips.split == "test").groupby(group_key):
            assert (
                abs(is_test.sum() - len(is_test) / 5) <= 3 * math.sqrt(len(is_test)) + 1
            )


def test_experiment_dataset_is_partitioned_by_split(spark, awkward_dir, tmp_path):
    for _ in range(2):
        dataset_df = datasets.experiment_dataset(spark, awkward_dir, str(tmp_path))
    assert dataset_df.columns == ["row_id", *FEATURES, "delayed", "split", "fold"]
    prepared_df = datasets.feature_set_projection(spark, awkward_dir, "all_features")
    expected_df = prepared_df.join(
        datasets.stratified_holdout_split(spark, awkward_dir).drop("delayed"), "row_id"
    )
    assert set(dataset_df.drop("fold").collect()) == set(expected_df.collect())

    version_dir = VersionedFolder(spark, str(tmp_path)).latest()
    split_counts = {
        split: spark.read.parquet(f"{version_dir}/split={split}").count()
        for split in ("train", "test", "unlabelled")
    }
    assert (
        split_counts["train"] + split_counts["test"]
        == dataset_df.count()
        == prepared_df.count()
    )
    assert sum(split_counts.values()) == read_table(spark, awkward_dir, "trips").count()


def test_stable_split_groups_by_trip_id_and_is_unaffected_by_new_rows(
    spark, medium_dir
):
    full_df = datasets.stable_holdout_split(spark, medium_dir)
    trips = full_df.toPandas()
    assert trips.groupby("trip_id").split.nunique().max() == 1
    assert trips[trips.trip_id.isna()].split.nunique() == 2
    for _, is_test in (trips.split == "test").groupby(trips.delayed):
        assert abs(is_test.mean() - 0.2) <= 2 / math.sqrt(len(is_test))
    subset_df = with_stable_holdout(
        full_df.drop("split").where("row_id < 3000").repartition(3)
    )
    assert parts(subset_df).items() <= parts(full_df).items()


def test_stratified_baseline_samples_independently_from_class_priors(spark, medium_dir):
    predictions_df = models.stratified_baseline(spark, medium_dir)
    split_df = datasets.stratified_holdout_split(spark, medium_dir).drop("delayed")
    trips = predictions_df.join(split_df, "row_id").toPandas()
    assert (trips.score == trips.predicted).all()
    for group_key in (trips.delayed, trips.split, trips.row_id // 1000):
        for _, predicted in trips.predicted.groupby(group_key):
            assert abs(predicted.mean() - trips.delayed.mean()) <= 4 / math.sqrt(
                len(predicted)
            )
    assert collect_dicts(
        models.stratified_baseline(spark, medium_dir)
    ) == collect_dicts(predictions_df)
