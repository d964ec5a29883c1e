"""Test hyperparameter grids, cross-validation and forward selection."""

import numpy as np
import pytest

from latecast.columns import FEATURES
from latecast.models import families
from latecast.models.grid import QUICK_GRID, STANDARD_GRID
from latecast.operators.prepare import training_rows
from tests import by_hand
from tests.helpers import add_table_file, generate_learnable_trips, pairwise_auc

TRIPS = generate_learnable_trips(300)


@pytest.fixture(scope="module")
def trips_dir(tmp_path_factory):
    return add_table_file(tmp_path_factory.mktemp("trips"), "trips", TRIPS)


def mean_auc_and_accuracy(features=FEATURES, **model_params) -> np.ndarray:
    fold_metrics = []
    for training, validation in by_hand.ordered_folds(TRIPS):
        scores = by_hand.logistic_scores(training, validation, features, **model_params)
        labels = by_hand.get_labels(validation)
        fold_metrics.append(
            [pairwise_auc(labels, scores), np.mean((scores > 0.5) == labels)]
        )
    return np.mean(fold_metrics, axis=0)


def test_standard_grid_size_and_quick_grid_subset():
    assert [
        len(STANDARD_GRID.candidates(num_features)) for num_features in (16, 6, 5, 1)
    ] == [324, 324, 243, 243]
    quick_candidates = QUICK_GRID.candidates(16)
    assert set(quick_candidates) < set(STANDARD_GRID.candidates(16))
    assert [
        (candidate.settings.family, candidate.selector_k)
        for candidate in quick_candidates
    ] == [
        (family, selector_k)
        for family in families.FAMILIES
        for selector_k in (None, "10", "all")
    ]
