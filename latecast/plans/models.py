"""Jobs that each fit one model and then score trips with it or inspect it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from latecast.columns import (
    FEATURES,
    FOLD,
    LABEL,
    MESSAGE_ID,
    ROW_ID,
    SEED,
    SPLIT,
    TRIP_ID,
)
from latecast.functions.confusion import COUNT_COLUMNS, ROW_COUNT, count_metric_columns
from latecast.models import families
from latecast.models.delay_model import DelayModel
from latecast.models.evaluation import evaluate, log_loss, predict
from latecast.models.fitting import fit_models
from latecast.models.settings import Fit, ModelSettings
from latecast.models.training_data import baseline_random_value, training_data
from latecast.operators.balance import count_classes, majority_baseline_by_fold
from latecast.operators.prepare import deduplicate_messages
from latecast.operators.splits import (
    TEST,
    TRAIN,
    with_holdout_and_folds,
    with_ordered_folds,
)
from latecast.plans.datasets import read_training_rows
from latecast.session import create_local_df
from latecast.sources.outputs import publish_table
from latecast.sources.storage import resolve_output_folder
from latecast.sources.tables import read_table


def most_frequent_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the majority-class baseline, which every real model should outperform."""
    counts_df = majority_baseline_by_fold(
        with_ordered_folds(read_training_rows(spark, data_dir))
    )
    # A constant score ties every positive/negative pair, so ROC AUC is 0.5 if both classes occur.
    roc_auc = expr("if(tn + fp > 0 AND fn + tp > 0, 0.5D, NULL) AS roc_auc")
    trip_count = expr(f"{ROW_COUNT} AS trip_count")
    return counts_df.select(
        FOLD, "majority", trip_count, *count_metric_columns(), roc_auc
    )


def stratified_baseline(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample predictions from the class distribution, deterministically for a given seed."""
    train_df = read_training_rows(spark, data_dir)
    predicts_delay = (
        baseline_random_value(seed, ROW_ID) < count_classes(train_df).late_share
    )
    return train_df.select(
        ROW_ID,
        LABEL,
        predicts_delay.cast("int").alias("predicted"),
        predicts_delay.cast("double").alias("score"),
    )


def holdout_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings, seed: int = SEED
) -> DataFrame:
    """Fit one model on the training split, and score both the training and test splits."""
    trips_df = with_holdout_and_folds(
        read_training_rows(spark, data_dir), seed=seed
    ).drop(FOLD)
    model = DelayModel.fit(trips_df.filter(col(SPLIT) == TRAIN), settings, seed=seed)
    return model.score(trips_df).select(ROW_ID, LABEL, SPLIT, "score", "predicted")


def logistic_regression_holdout(
    spark: SparkSession, data_dir: str, c: float = 1.0
) -> DataFrame:
    """Run ``holdout_scores`` with class-balanced logistic regression."""
    return holdout_scores(spark, data_dir, families.LOGISTIC.settings(c=c))


def decision_tree_holdout(
    spark: SparkSession, data_dir: str, max_depth: int | None = 8
) -> DataFrame:
    """Run ``holdout_scores`` with a class-balanced decision tree."""
    return holdout_scores(
        spark, data_dir, families.DECISION_TREE.settings(max_depth=max_depth)
    )


def random_forest_holdout(
    spark: SparkSession, data_dir: str, trees: int = 50, max_depth: int | None = 8
) -> DataFrame:
    """Run ``holdout_scores`` with a class-balanced random forest."""
    settings = families.RANDOM_FOREST.settings(trees=trees, max_depth=max_depth)
    return holdout_scores(spark, data_dir, settings)


def extra_trees_holdout(
    spark: SparkSession, data_dir: str, trees: int = 50, max_depth: int | None = 8
) -> DataFrame:
    """Run ``holdout_scores`` with class-balanced extremely randomised trees."""
    settings = families.EXTRA_TREES.settings(trees=trees, max_depth=max_depth)
    return holdout_scores(spark, data_dir, settings)


def gradient_boosting_holdout(
    spark: SparkSession,
    data_dir: str,
    trees: int = 30,
    learning_rate: float = 0.1,
    max_depth: int = 3,
) -> DataFrame:
    """Run ``holdout_scores`` with shallow gradient-boosted trees."""
    settings = families.GRADIENT_BOOSTING.settings(
        trees=trees, learning_rate=learning_rate, max_depth=max_depth
    )
    return holdout_scores(spark, data_dir, settings)


def histogram_boosting_holdout(
    spark: SparkSession, data_dir: str, trees: int = 30, learning_rate: float = 0.1
) -> DataFrame:
    """Run ``holdout_scores`` with boosted trees grown leaf-wise to at most 31 leaves."""
    settings = families.HISTOGRAM_BOOSTING.settings(
        trees=trees, learning_rate=learning_rate
    )
    return holdout_scores(spark, data_dir, settings)


def boosting_rounds_curve(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = families.ENSEMBLE_SIZES,
    learning_rate: float = 0.1,
    max_depth: int = 2,
) -> DataFrame:
    """Compute gradient boosting log loss and ROC AUC at each ensemble size from a single fit."""
    trips_df = with_holdout_and_folds(read_training_rows(spark, data_dir)).drop(FOLD)
    hyperparams = {"learning_rate": learning_rate, "max_depth": max_depth}
    with training_data(trips_df.filter(col(SPLIT) == TRAIN)) as data:
        candidates = (
            families.GRADIENT_BOOSTING.settings(trees=size, **hyperparams)
            for size in sizes
        )
        models = fit_models(
            data, [Fit(data.design(), settings) for settings in candidates]
        )
        holdout = data.code_holdout(trips_df.filter(col(SPLIT) == TEST))
        losses = [
            log_loss(predict(split, models, data.row_count))
            for split in (data.coded, holdout)
        ]
        test_metrics = evaluate(holdout, models, data.row_count)
    curve_rows = [
        (
            spec.settings.trees,
            *(split_losses.get(model_index) for split_losses in losses),
            test_metrics[spec].roc_auc if test_metrics else None,
            (
                sum(test_metrics[spec][column] for column in COUNT_COLUMNS)
                if test_metrics
                else 0
            ),
        )
        for model_index, spec in enumerate(models)
    ]
    metrics_schema = "train_log_loss double, test_log_loss double, test_roc_auc double"
    return create_local_df(
        spark, curve_rows, f"rounds int, {metrics_schema}, test_rows bigint"
    )


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = families.LOGISTIC.choices["c"],
) -> DataFrame:
    """Return each non-constant slot's logistic regression coefficient per regularisation ``c``."""
    coefficient_dfs = [
        create_local_df(spark, [], "c double, slot_name string, coefficient double")
    ]
    with training_data(read_training_rows(spark, data_dir)) as data:
        specs = [Fit(data.design(), families.LOGISTIC.settings(c=c)) for c in strengths]
        for spec, model in fit_models(
            data, specs if data.smaller_class else []
        ).items():
            delay_model = DelayModel(
                data.coder, spec.design, model, spec.settings.as_text()
            )
            coefficient_dfs.append(
                delay_model.coefficients().withColumn("c", lit(float(spec.settings.c)))
            )
    return reduce(DataFrame.unionByName, coefficient_dfs)


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 slots by feature importance in a class-balanced random forest."""
    settings = families.RANDOM_FOREST.settings(trees=50, max_depth=8)
    return DelayModel.fit(read_training_rows(spark, data_dir), settings).importances()


def score_pending_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = families.DEFAULT_MODEL,
) -> DataFrame:
    """Fit and save a model on all labelled trips, then reload it and score pending forecasts."""
    folder = resolve_output_folder(spark, output_dir, "score_pending_trips")
    messages_df = deduplicate_messages(
        read_table(spark, data_dir, "pending_trips"), [TRIP_ID, *FEATURES]
    )
    DelayModel.fit(read_training_rows(spark, data_dir), settings).save(
        f"{folder}/model"
    )
    scored_df = DelayModel.load(spark, f"{folder}/model").score(messages_df, MESSAGE_ID)
    predictions_df = scored_df.select(MESSAGE_ID, TRIP_ID, "score", "predicted")
    return publish_table(predictions_df, f"{folder}/scores")
