"""Jobs that fit feature preprocessing on the labelled trips, apply it, and select features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, get

from latecast.columns import (
    FEATURE_SETS,
    FEATURES,
    FOLD,
    FOLDS,
    LABEL,
    MESSAGE_ID,
    ROW_ID,
    FeatureKinds,
)
from latecast.functions.values import array_literal, as_category
from latecast.models.grid import SELECTION_SIZES
from latecast.operators import encoding, profiling
from latecast.operators.encoding import Vocabulary, fit_scalers
from latecast.operators.prepare import (
    deduplicate_messages,
    prepare_trips,
    training_rows,
)
from latecast.operators.splits import with_ordered_folds
from latecast.operators.statistics import ValueCounts, select_top_slots
from latecast.plans.datasets import read_training_rows
from latecast.sources.outputs import publish_report, write_json
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table

_SCALER_STATISTICS = ("missing_count", "median", "mean", "std", "scale")


def numeric_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact median, and its mean and scale after imputation."""
    stats_df = _count_numeric_values(
        read_training_rows(spark, data_dir)
    ).numeric_statistics()
    return stats_df.selectExpr(
        "feature", "trip_count AS present_count", *_SCALER_STATISTICS
    )


def fold_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics per validation fold, using only the other folds."""
    train_df = with_ordered_folds(read_training_rows(spark, data_dir))
    counts = ValueCounts.of(
        train_df, FeatureKinds(FeatureKinds.of(train_df).numeric), range(FOLDS)
    )
    return counts.numeric_statistics().select(
        FOLD, "feature", "train_rows", *_SCALER_STATISTICS
    )


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in pending forecasts: training medians if numeric, otherwise ``unknown``."""
    scalers = fit_scalers(_count_numeric_values(read_training_rows(spark, data_dir)))
    imputed_cols = {name: as_category(name) for name in FEATURES}
    imputed_cols.update((scaler.feature, scaler.filled()) for scaler in scalers)
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))
    messages_df = deduplicate_messages(
        read_table(spark, data_dir, "pending_trips"), FEATURES
    )
    return messages_df.withColumn("filled_count", null_count).withColumns(imputed_cols)


def standardize_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the numeric features of all trips, fitting on labelled trips only."""
    trips_df = read_table(spark, data_dir, "trips")
    scalers = fit_scalers(_count_numeric_values(training_rows(trips_df)))
    return prepare_trips(trips_df).select(
        ROW_ID, *(s.standardised().alias(s.feature) for s in scalers)
    )


def feature_slot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature vector's slots: numeric features first, then one slot per category."""
    return encoding.build_slot_table(
        _count_all_values(read_training_rows(spark, data_dir))
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode pending forecasts, one row per active slot; unseen categories get no row."""
    counts = _count_categorical_values(read_training_rows(spark, data_dir))
    features = counts.kinds.categorical
    messages_df = deduplicate_messages(
        read_table(spark, data_dir, "pending_trips"), features
    )
    return encoding.one_hot_rows(
        messages_df, Vocabulary.fit(counts), features, MESSAGE_ID
    )


def encode_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix, with one sparse feature vector per labelled trip."""
    train_df = read_training_rows(spark, data_dir)
    vectors_df = encoding.sparse_vectors(train_df, _count_all_values(train_df), ROW_ID)
    return vectors_df.select(ROW_ID, LABEL, "slot_count", "slot_indexes", "slot_values")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending forecast categories unseen in training, which models silently ignore."""
    counts = _count_categorical_values(read_training_rows(spark, data_dir))
    forecasts_df = read_table(spark, data_dir, "pending_trips")
    return encoding.find_unseen_categories(
        forecasts_df, Vocabulary.fit(counts), counts.kinds.categorical
    )


def preprocessing_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each feature set's encoded width and write it as JSON with the preprocessing steps."""

    def write_summary(summary_df: DataFrame, path: str) -> None:
        steps = profiling.PREPROCESSING_STEPS.items()
        write_json(
            summary_df.withColumns({k: array_literal(v, "string") for k, v in steps}),
            path,
        )

    widths_df = profiling.encoding_widths(
        read_training_rows(spark, data_dir), FEATURE_SETS
    )
    return publish_report(
        widths_df,
        resolve_output_folder(spark, output_dir, "preprocessing_summary"),
        write_summary,
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validation fold, return each slot's training variance and whether the filter keeps it."""
    slots_df = _count_values_per_fold(
        read_training_rows(spark, data_dir)
    ).slot_statistics()
    return slots_df.selectExpr(FOLD, "slot_name", "variance", "varies AS kept")


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ANOVA F-score of each non-constant slot against the delay label."""
    slots_df = _count_all_values(read_training_rows(spark, data_dir)).slot_statistics()
    return slots_df.filter("varies").select("slot_name", "feature", "f_score")


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 5 and top 10 slots by ANOVA F-score within each feature set."""
    counts = _count_all_values(read_training_rows(spark, data_dir))
    sets_by_position = [
        [name for name, features in FEATURE_SETS.items() if feature in features]
        for feature in counts.kinds.in_slot_order
    ]
    feature_sets_col = get(array_literal(sets_by_position, "array<string>"), "position")
    slots_df = counts.slot_statistics().withColumn(
        "feature_set", explode(feature_sets_col)
    )
    return (
        select_top_slots(slots_df, ["feature_set"], max(SELECTION_SIZES))
        .withColumn("k", explode(array_literal(SELECTION_SIZES, "int")))
        .filter("rank <= k")
        .select("feature_set", "k", "rank", "slot_name", "f_score")
    )


def fold_select_k_best(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Select the top ``k`` slots per cross-validation fold, to assess selection stability."""
    slots_df = _count_values_per_fold(
        read_training_rows(spark, data_dir)
    ).slot_statistics()
    return select_top_slots(slots_df, [FOLD], k).select(
        FOLD, "rank", "slot_name", "f_score"
    )


def _count_all_values(df: DataFrame) -> ValueCounts:
    return ValueCounts.of(df, FeatureKinds.of(df))


def _count_numeric_values(df: DataFrame) -> ValueCounts:
    return ValueCounts.of(df, FeatureKinds(numeric=FeatureKinds.of(df).numeric))


def _count_categorical_values(df: DataFrame) -> ValueCounts:
    return ValueCounts.of(df, FeatureKinds(categorical=FeatureKinds.of(df).categorical))


def _count_values_per_fold(df: DataFrame) -> ValueCounts:
    return ValueCounts.of(with_ordered_folds(df), FeatureKinds.of(df), range(FOLDS))
