"""Two baseline classifiers that ignore the features and that every real model must outperform."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit

from latecast.models.settings import Fit
from latecast.models.training_data import TrainingData


class Baseline(NamedTuple):
    """Predicts the constant ``share`` or, if ``drawn``, a Bernoulli sample with that probability."""

    share: float
    drawn: bool = False

    def score(self, rand_col: Column) -> Column:
        return (
            (rand_col < self.share).cast("double")
            if self.drawn
            else lit(float(self.share))
        )

    def parameters(self) -> pa.Table:
        return pa.Table.from_pylist([self._asdict()])

    @classmethod
    def from_parameters(cls, parameters: pa.Table) -> Baseline:
        return cls(**parameters.to_pylist()[0])


def fit_most_frequent(data: TrainingData, fits: Sequence[Fit]) -> list[Baseline]:
    """Fit baselines that always predict the majority class."""
    return [Baseline(float(data.class_sizes[fit.design.fold].majority)) for fit in fits]


def fit_stratified(data: TrainingData, fits: Sequence[Fit]) -> list[Baseline]:
    """Fit baselines that predict at random according to the training class distribution."""
    return [
        Baseline(data.class_sizes[fit.design.fold].late_share, drawn=True)
        for fit in fits
    ]
