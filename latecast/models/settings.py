"""Model families, hyperparameter settings and fit specifications used by the model search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from typing import TYPE_CHECKING, NamedTuple

from latecast.models.design import Design
from latecast.session import run_concurrently

if TYPE_CHECKING:
    from latecast.models.training_data import TrainingData

MAX_CONCURRENT_DESIGNS = 3


@dataclass(frozen=True, eq=False)
class ModelFamily:
    """A learning algorithm and its hyperparameter grid, in which later parameters vary fastest.

    ``learn`` trains all fits in one call and returns instances of ``model_type``.
    ``defaults`` holds additional hyperparameters that callers can override but are not searched.
    A ``balanced`` family gives both classes the same total weight.
    """

    name: str
    learn: Callable[[TrainingData, Sequence[Fit]], list] = field(repr=False)
    model_type: type = field(repr=False)
    choices: Mapping[str, Sequence] = field(default_factory=dict, repr=False)
    defaults: Mapping[str, int] = field(default_factory=dict, repr=False)
    balanced: bool = False

    @property
    def short_name(self) -> str:
        """The family name without its variant suffix, as used in run names."""
        return self.name.partition("_")[0]

    @property
    def setting_names(self) -> list[str]:
        return [*{**self.choices, **self.defaults}]

    def settings(self, **params: float | None) -> ModelSettings:
        """Build validated settings for one model. Parameters that can be unlimited are optional."""
        provided = {name: value for name, value in params.items() if value is not None}
        required = {
            name for name, choices in self.choices.items() if None not in choices
        }
        if not required <= set(provided) <= set(self.setting_names):
            raise ValueError(
                f"{self.name} takes {self.setting_names}, not {sorted(provided)}"
            )
        if any(value <= 0 for value in provided.values()):
            raise ValueError(f"Settings must be positive: {params}")
        return ModelSettings(self, **{**self.defaults, **provided})

    def combinations(self) -> list[ModelSettings]:
        grid = product(*self.choices.values())
        return [
            self.settings(**dict(zip(self.choices, values, strict=True)))
            for values in grid
        ]


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for one model. None means unlimited or not applicable to the family.

    Trees discretize each numeric feature into at most ``bins`` bins and split only on bin edges.
    A feature with at most ``bins`` distinct values keeps them all.
    """

    family: ModelFamily
    c: float | None = None
    max_depth: int | None = None
    trees: int | None = None
    learning_rate: float | None = None
    leaves: int | None = None
    min_leaf_rows: int | None = None
    bins: int | None = None

    def as_text(self) -> dict[str, str]:
        """Return the model name and its family's hyperparameters as strings to log and save."""
        names = self.family.setting_names
        values = {name: str(getattr(self, name) or "unlimited") for name in names}
        return {"model": self.family.short_name, **values}


class Fit(NamedTuple):
    """The feature layout and hyperparameters of one model to fit."""

    design: Design
    settings: ModelSettings


def fit_per_design(
    data: TrainingData,
    fits: Sequence[Fit],
    train_fn: Callable[[Design, Sequence[Fit]], list],
) -> list:
    """Train ``fits`` grouped by design, with bounded concurrency. Returns models in input order."""
    fits_by_design = defaultdict(list)
    for fit in fits:
        fits_by_design[fit.design].append(fit)
    jobs = [
        partial(train_fn, design, design_fits)
        for design, design_fits in fits_by_design.items()
    ]
    models_by_design = dict(
        zip(
            fits_by_design,
            map(iter, run_concurrently(data.spark, jobs, MAX_CONCURRENT_DESIGNS)),
        )
    )
    return [next(models_by_design[fit.design]) for fit in fits]
