"""Search grids over each family's hyperparameters, with and without feature selection."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import product
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from latecast.models import families
from latecast.models.families import FAMILIES
from latecast.models.settings import ModelFamily, ModelSettings
from latecast.session import create_local_df

SELECTION_SIZES = (5, 10)
ALL_SLOTS = "all"
NO_SELECTION = "none"

CANDIDATE_TYPES = {
    "model_name": "string",
    "c": "double",
    "max_depth": "int",
    "trees": "int",
    "learning_rate": "double",
    "selector_k": "string",
}


@dataclass(frozen=True)
class Candidate:
    """Model settings with a feature selection size: None, a slot count as a string, or ``all``."""

    grid_index: int
    settings: ModelSettings
    selector_k: str | None = None

    @property
    def slots_kept(self) -> int | None:
        """The number of feature slots to select, or None to keep all of them."""
        return None if self.selector_k in (None, ALL_SLOTS) else int(self.selector_k)

    @property
    def params(self) -> dict[str, str]:
        """The model, its hyperparameters and the feature selection size, as strings."""
        return {
            **self.settings.as_text(),
            "selector_k": self.selector_k or NO_SELECTION,
        }

    @property
    def params_json(self) -> str:
        return json.dumps(self.params)

    @property
    def spelled_out(self) -> tuple:
        """The candidate's values for the ``CANDIDATE_TYPES`` columns, in schema order."""
        get_search_params = attrgetter(
            "family.name", "c", "max_depth", "trees", "learning_rate"
        )
        return *get_search_params(self.settings), self.selector_k


@dataclass(frozen=True)
class Grid:
    """A search grid over ``families``, filtered by ``keep``. Indices are assigned before filtering.

    If ``smaller_selections`` is False, only the largest numeric selection size is tried.
    """

    families: tuple[ModelFamily, ...] = FAMILIES
    keep: Callable[[ModelSettings], bool] | None = None
    smaller_selections: bool = True

    def candidates(self, feature_count: int) -> list[Candidate]:
        """Return the candidates, with feature selection sizes capped at ``feature_count``."""
        sizes = [
            str(size)
            for size in sorted({min(k, feature_count) for k in SELECTION_SIZES})
        ]
        grid_points = [
            pair
            for family in self.families
            for selections in ([None], [*sizes, ALL_SLOTS])
            for pair in product(family.combinations(), selections)
        ]
        skipped_sizes = [] if self.smaller_selections else sizes[:-1]
        return [
            Candidate(index, settings, selector_k)
            for index, (settings, selector_k) in enumerate(grid_points)
            if selector_k not in skipped_sizes
            and (self.keep is None or self.keep(settings))
        ]

    def description(self) -> dict:
        """Return the family names, the candidate count, and a hash of all candidate settings."""
        candidates = self.candidates(max(SELECTION_SIZES))
        settings = [
            (candidate.grid_index, candidate.settings.family.name, candidate.params)
            for candidate in candidates
        ]
        return {
            "families": [family.name for family in self.families],
            "candidates": len(candidates),
            "digest": hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:32],
        }

    def with_installed_boosters(self) -> Grid:
        """Return a copy of this grid with the installed external boosters appended."""
        return replace(
            self, families=(*self.families, *families.get_installed_boosters())
        )


_QUICK_SETTINGS = {
    *(family.settings() for family in families.BASELINES),
    families.LOGISTIC.settings(c=1.0),
    families.DECISION_TREE.settings(max_depth=4),
    families.RANDOM_FOREST.settings(max_depth=8, trees=10),
    families.EXTRA_TREES.settings(max_depth=8, trees=10),
    families.GRADIENT_BOOSTING.settings(learning_rate=0.1, max_depth=3, trees=10),
    families.HISTOGRAM_BOOSTING.settings(learning_rate=0.1, trees=10),
    *(
        settings
        for family in families.EXTERNAL_BOOSTERS
        for settings in family.combinations()
    ),
}

STANDARD_GRID = Grid()
# One cheap configuration per built-in family, tried with no selection, the top 10 slots, and all.
QUICK_GRID = Grid(keep=_QUICK_SETTINGS.__contains__, smaller_selections=False)
GRIDS = {"standard": STANDARD_GRID, "quick": QUICK_GRID}


def expand_grid(searches_df: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Return one row per search and candidate, based on each search's number of ``features``."""
    # Feature counts above the largest selection size all produce the same candidates.
    max_k = max(SELECTION_SIZES)
    candidates_df = create_local_df(
        searches_df.sparkSession,
        [
            (feature_count, candidate.grid_index, *candidate.spelled_out)
            for feature_count in range(max_k + 1)
            for candidate in grid.candidates(feature_count)
        ],
        f"variant int, grid_index int, {', '.join(map(' '.join, CANDIDATE_TYPES.items()))}",
    )
    feature_counts_df = searches_df.selectExpr(
        "search_id", f"least(size(features), {max_k}) AS variant"
    )
    return feature_counts_df.join(broadcast(candidates_df), "variant").drop("variant")
