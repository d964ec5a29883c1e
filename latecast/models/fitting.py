"""Fit many models at once, sharing training work between them where possible."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Transformer

from latecast.models.baselines import Baseline
from latecast.models.boosting import BoostedTrees
from latecast.models.forests import Forest
from latecast.models.logistic import Linear
from latecast.models.settings import Fit
from latecast.models.training_data import TrainingData
from latecast.session import run_concurrently

Model = Baseline | Linear | Forest | BoostedTrees | Transformer


def fit_models(
    data: TrainingData, fits: Iterable[Fit], lasting: bool = True
) -> dict[Fit, Model]:
    """Return a fitted model for each spec, in input order. Any failed fit fails the whole call.

    When specs differ only in model size, only the largest is trained and the rest are derived by
    truncating it, which gives exactly the same models as training them separately. Pass
    ``lasting=False`` to skip materializing forests that will be scored only once.
    """
    models = dict.fromkeys(fits)
    fit_groups = defaultdict(list)
    for fit in models:
        fit_groups[_size_independent_key(fit)].append(fit)
    fits_by_largest = {_get_largest_fit(group): group for group in fit_groups.values()}
    for largest_fit, model in _train_models(data, [*fits_by_largest], lasting).items():
        is_ensemble = isinstance(model, Forest | BoostedTrees)
        for fit in fits_by_largest[largest_fit]:
            models[fit] = model.cut(fit.settings) if is_ensemble else model
    return models


def _train_models(
    data: TrainingData, fits: Sequence[Fit], lasting: bool
) -> dict[Fit, Model]:
    def train_group(group: Sequence[Fit]) -> list[Model]:
        trained = group[0].settings.family.learn(data, group)
        return [
            model.stored() if lasting and isinstance(model, Forest) else model
            for model in trained
        ]

    models, fits_by_learner = {}, defaultdict(list)
    for fit in fits:
        family = fit.settings.family
        class_sizes = data.class_sizes[fit.design.fold]
        if family.model_type is Baseline or (fit.design.width and min(class_sizes)):
            fits_by_learner[family.learn].append(fit)
        else:
            # With only constant features or a single class, only the class prior can be learned.
            models[fit] = Baseline(
                0.5 if min(class_sizes) and family.balanced else class_sizes.late_share
            )
    actions = [partial(train_group, group) for group in fits_by_learner.values()]
    for group, trained in zip(
        fits_by_learner.values(), run_concurrently(data.spark, actions)
    ):
        models.update(zip(group, trained, strict=True))
    return models


def _size_independent_key(fit: Fit) -> Fit:
    """Return a grouping key shared by specs whose models can be truncated from a single model."""
    design, settings = fit
    if settings.family.model_type is Forest:
        return Fit(design, replace(settings, trees=None, max_depth=None))
    if settings.family.model_type is BoostedTrees:
        return Fit(design, replace(settings, trees=None))
    return fit


def _get_largest_fit(fits: Sequence[Fit]) -> Fit:
    deepest_fit = max(fits, key=lambda fit: fit.settings.max_depth or math.inf)
    max_trees = max(fit.settings.trees or 0 for fit in fits) or None
    return Fit(deepest_fit.design, replace(deepest_fit.settings, trees=max_trees))
