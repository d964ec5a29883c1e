"""Jobs that prepare the trips and create train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.columns import (
    FOLD,
    FOLDS,
    LABEL,
    ROW_ID,
    SEED,
    SPLIT,
    TEST_FRACTION,
    TRIP_ID,
)
from latecast.operators import splits
from latecast.operators.balance import count_classes, weight_by_label
from latecast.operators.prepare import (
    filter_labelled,
    prepare_trips,
    project_features,
    training_rows,
)
from latecast.sources.outputs import publish_table
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and prepare the labelled trips in ``data_dir``."""
    return training_rows(read_table(spark, data_dir, "trips"))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all trips: drop the trip id, raw times, actual delays and label; repair attendance."""
    return prepare_trips(read_table(spark, data_dir, "trips"))


def feature_set_projection(
    spark: SparkSession,
    data_dir: str,
    feature_set: str | Sequence[str] = "without_route_and_stations",
) -> DataFrame:
    """Project the prepared, labelled trips onto a named feature set or a list of columns."""
    return project_features(read_training_rows(spark, data_dir), feature_set)


def experiment_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write the prepared trips with ``split`` and ``fold``, and return the labelled ones.

    The table is partitioned by split, so the training set, the test set and the unlabelled trips
    can each be read independently.
    """
    trips = prepare_trips(read_table(spark, data_dir, "trips"), keep=[LABEL])
    split_df = splits.with_holdout_and_folds(trips, seed=seed)
    published_df = publish_table(
        split_df,
        resolve_output_folder(spark, output_dir, "experiment_dataset"),
        [SPLIT],
    )
    return published_df.filter(col(SPLIT) != splits.UNLABELLED)


def stratified_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of the labelled trips for testing, stratified by label."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    return splits.with_holdout_and_folds(trips, test_share, seed=seed).select(
        ROW_ID, LABEL, SPLIT
    )


def stable_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out about ``test_share`` of the labelled trips, with stable assignments as data grows."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    return splits.with_stable_holdout(trips, test_share, seed).select(
        ROW_ID, TRIP_ID, LABEL, SPLIT
    )


def stratified_cv_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign the labelled trips to equal stratified folds in row id order, without randomization."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    return splits.with_ordered_folds(trips, folds).select(ROW_ID, LABEL, FOLD)


def balanced_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled trip a sample weight so that both classes have equal total weight."""
    trips = filter_labelled(read_table(spark, data_dir, "trips"))
    weight = weight_by_label(count_classes(trips).balanced_weights)
    return trips.select(ROW_ID, LABEL, weight.alias("weight"))
