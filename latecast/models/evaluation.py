"""Score multiple fitted models on their held-out rows, producing one table of predictions.

Each model scores its held-out fold. Rows without a fold, such as the holdout set, are scored by
the models trained on all folds. Results identify each model by its index in the input order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, expr

from latecast.columns import SEED
from latecast.functions.values import array_literal
from latecast.models import score_runs
from latecast.models.baselines import Baseline
from latecast.models.boosting import BoostedTrees
from latecast.models.design import Design, get_input_columns
from latecast.models.fitting import Model
from latecast.models.forests import Forest, score_forest_variants
from latecast.models.logistic import sigmoid
from latecast.models.passes import coalesce_batches, warm_up_allocator
from latecast.models.score_runs import CHUNK_ROWS, Scored, Scorer
from latecast.models.settings import Fit
from latecast.models.spark_ml import with_features, with_score
from latecast.models.training_data import rows_per_task
from latecast.operators.predictions import Predictions
from latecast.session import cached, is_small

# A trip is predicted late if its score exceeds this threshold.
_DECISION_THRESHOLD = 0.5
PREDICTION_EXPR = f"int(score > {_DECISION_THRESHOLD}) AS predicted"
_MIN_PROBABILITY = 1e-15
# Number of scores that fit in the task memory used by one training row.
_SCORES_PER_ROW = 4
_SAMPLE_ROWS_PER_BAND = 500


class _IndexedModel(NamedTuple):
    number: int
    design: Design
    model: Model


def evaluate(
    coded: DataFrame, models: Mapping[Fit, Model], rows: int
) -> dict[Fit, Row]:
    """Return confusion counts and metrics, keyed by fit, for every model with rows to score."""
    with ExitStack() as cache_stack:
        if is_small(coded):
            metrics_df = Predictions(
                predict(coded, models, rows), ("model",), scored=coded
            ).metrics()
        else:
            metrics_df = score_runs.metrics_of_runs(
                _build_sorted_score_runs(coded, models, rows, cache_stack)
            )
        fits = list(models)
        return {fits[row.model]: row for row in metrics_df.collect()}


def log_loss(predictions: DataFrame) -> dict[int, float]:
    """Return the mean log loss (natural logarithm) of each model, keyed by model index."""
    loss = expr(
        f"avg(-ln(greatest(if(label = 1, score, 1 - score), {_MIN_PROBABILITY})))"
    )
    return dict(predictions.groupBy("model").agg(loss).collect())


def predict(coded: DataFrame, models: Mapping[Fit, Model], rows: int) -> DataFrame:
    """Return ``model``, ``label``, ``score`` and ``predicted`` for each model's held-out rows.

    ``rows`` is the approximate row count of ``coded``.
    """
    prediction_dfs = (
        score_fn(fold_df, group, rows)
        for score_fn, fold_df, group in _group_by_scorer(coded, models)
    )
    return reduce(DataFrame.union, prediction_dfs)


def _build_sorted_score_runs(
    coded: DataFrame, models: Mapping[Fit, Model], rows: int, cache_stack: ExitStack
) -> DataFrame:
    """Return all scores as sorted runs, range-partitioned into bands of bounded size.

    Band boundaries are estimated from a sample and do not affect the resulting metrics.
    """
    num_bands, boundaries = (
        math.ceil(rows / (_SCORES_PER_ROW * rows_per_task(coded.sparkSession))),
        {},
    )
    scoring_groups = list(_group_by_scorer(coded, models))
    for i, (score_fn, fold_df, group) in enumerate(scoring_groups):
        if score_fn is _score_forest:
            scored_df = _with_forest_scores(fold_df, group, rows)
            if num_bands > 1:
                # Even a small sample would grow or read every forest patch, so score all rows
                # once and cache the result.
                scored_df = cache_stack.enter_context(
                    cached(scored_df, StorageLevel.DISK_ONLY)
                )
            scoring_groups[i] = _explode_scores, scored_df, group
    if num_bands > 1:
        sample_size = min(rows, num_bands * _SAMPLE_ROWS_PER_BAND)
        sample_dfs = (
            score_fn(df.sample(sample_size / rows, SEED), group, sample_size)
            for score_fn, df, group in scoring_groups
        )
        boundaries = score_runs.band_cuts(
            reduce(DataFrame.union, sample_dfs), num_bands
        )
    scorer_builders = {
        _score_small_models: _build_small_model_scorer,
        _explode_scores: _build_array_scorer,
    }
    sources = (
        (
            scorer_builders[score_fn](fold_df, group)
            if score_fn in scorer_builders
            else (score_fn(fold_df, group, rows), score_runs.listed_scores)
        )
        for score_fn, fold_df, group in scoring_groups
    )
    return reduce(
        DataFrame.union,
        (score_runs.sorted_runs(*source, boundaries) for source in sources),
    )


def _group_by_scorer(
    coded: DataFrame, models: Mapping[Fit, Model]
) -> Iterator[tuple[Callable, DataFrame, list[_IndexedModel]]]:
    """Yield the scoring function, held-out rows and models of each group scored together."""
    groups = defaultdict(list)
    for model_index, (fit, fitted_model) in enumerate(models.items()):
        model = (
            fitted_model.for_scoring()
            if isinstance(fitted_model, Forest)
            else fitted_model
        )
        if isinstance(model, Forest):
            scorer_key = _score_forest, id(model.top)
        elif isinstance(model, Transformer):
            scorer_key = _score_spark_ml, model_index
        else:
            scorer_key = (
                _score_baselines if isinstance(model, Baseline) else _score_small_models
            ), None
        groups[(fit.design.fold, *scorer_key)].append(
            _IndexedModel(model_index, fit.design, model)
        )
    for (fold, scorer_key, _), group in groups.items():
        yield scorer_key, coded.filter(f"fold = {fold}"), group


def _score_baselines(
    coded: DataFrame, group: Sequence[_IndexedModel], rows: int
) -> DataFrame:
    scores = array(*(entry.model.score(col("draw")) for entry in group))
    return _explode_scores(coded.withColumn("scores", scores), group, rows)


def _score_forest(
    coded: DataFrame, group: Sequence[_IndexedModel], rows: int
) -> DataFrame:
    return _explode_scores(_with_forest_scores(coded, group, rows), group, rows)


def _with_forest_scores(
    coded: DataFrame, group: Sequence[_IndexedModel], rows: int
) -> DataFrame:
    return score_forest_variants(
        coded, group[0].design, [entry.model for entry in group], rows
    )


def _score_spark_ml(
    coded: DataFrame, group: Sequence[_IndexedModel], _rows: int
) -> DataFrame:
    [(model_index, design, model)] = group
    scored_df = with_score(
        with_features(coded, design).select("label", "features"), model
    )
    return scored_df.selectExpr(
        f"{model_index} AS model", "label", "score", "predicted"
    )


def _score_small_models(
    coded: DataFrame, group: Sequence[_IndexedModel], _rows: int
) -> DataFrame:
    input_df, scorer = _build_small_model_scorer(coded, group)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, CHUNK_ROWS):
            for model_index, labels, scores, _ in scorer(chunk):
                model_indices = np.full(len(scores), model_index, np.int32)
                yield pa.record_batch(
                    {"model": model_indices, "label": labels, "score": scores}
                )

    return input_df.mapInArrow(
        score_batches, "model int, label int, score double"
    ).selectExpr("*", PREDICTION_EXPR)


def _build_small_model_scorer(
    coded: DataFrame, group: Sequence[_IndexedModel]
) -> tuple[DataFrame, Scorer]:
    """Return the required input columns and a batch scorer for in-memory models.

    A boosted model that extends the previous one reuses its margins and adds only the extra trees.
    """
    models_by_design = defaultdict(list)
    previous_boosted = {}
    for model_index, design, model in group:
        extra_trees = None
        if isinstance(model, BoostedTrees):
            extra_trees = (
                model.beyond(previous_boosted[design])
                if design in previous_boosted
                else None
            )
            previous_boosted[design] = model
        models_by_design[design].append(
            (model_index, extra_trees or model, extra_trees is not None)
        )

    def score_batch(batch: pa.RecordBatch) -> Iterator[Scored]:
        warm_up_allocator()
        labels = batch["label"].to_numpy()
        column_cache = {}
        for design, indexed_models in models_by_design.items():
            matrix = design.encode(batch, column_cache)
            margins = 0.0
            for model_index, model, extends_previous in indexed_models:
                if isinstance(model, BoostedTrees):
                    margins = model.margins(
                        matrix, margins if extends_previous else 0.0
                    )
                    scores = sigmoid(margins)
                else:
                    scores = model.scores(matrix)
                yield Scored(model_index, labels, scores, scores > _DECISION_THRESHOLD)

    return coded.select("label", *get_input_columns(models_by_design)), score_batch


def _build_array_scorer(
    scored: DataFrame, group: Sequence[_IndexedModel]
) -> tuple[DataFrame, Scorer]:
    """Return the input columns and a scorer that reads the ``scores`` array without exploding it."""
    model_indices = [entry.number for entry in group]

    def read_scores(batch: pa.RecordBatch) -> Iterator[Scored]:
        labels = batch["label"].to_numpy()
        flat_scores = batch["scores"].flatten().to_numpy()
        for model_index, scores in zip(
            model_indices, flat_scores.reshape(-1, len(model_indices)).T
        ):
            yield Scored(model_index, labels, scores, scores > _DECISION_THRESHOLD)

    return scored.select("label", "scores"), read_scores


def _explode_scores(
    scored: DataFrame, group: Sequence[_IndexedModel], _rows: int
) -> DataFrame:
    model_indices = array_literal([entry.number for entry in group], "int")
    exploded_df = scored.selectExpr("label", "posexplode(scores) AS (at, score)")
    return exploded_df.select(
        model_indices[col("at")].alias("model"), "label", "score", expr(PREDICTION_EXPR)
    )
