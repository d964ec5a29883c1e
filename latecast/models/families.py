"""Model families and the hyperparameter values that the standard grid search tries."""

from __future__ import annotations

from functools import partial

from latecast.models.baselines import Baseline, fit_most_frequent, fit_stratified
from latecast.models.boosting import BoostedTrees, fit_boosted_trees
from latecast.models.forests import Forest, fit_forests
from latecast.models.logistic import Linear, fit_logistic
from latecast.models.outside import outside_family
from latecast.models.settings import ModelFamily

ENSEMBLE_SIZES = (10, 30, 50, 70, 100, 200)
LEARNING_RATES = (0.05, 0.1)
TREE_DEFAULTS = {"min_leaf_rows": 1, "bins": 255}

# These family names match the ones used in the logged searches and runs.
MOST_FREQUENT = ModelFamily(
    "DummyClassifier_most_frequent", fit_most_frequent, Baseline
)
STRATIFIED = ModelFamily("DummyClassifier_stratified", fit_stratified, Baseline)
LOGISTIC = ModelFamily(
    "LogisticRegression_balanced",
    fit_logistic,
    Linear,
    {"c": (0.1, 1.0, 10.0)},
    balanced=True,
)
DECISION_TREE = ModelFamily(
    "DecisionTreeClassifier_balanced",
    fit_forests,
    Forest,
    {"max_depth": (None, 4, 8, 16)},
    TREE_DEFAULTS,
    balanced=True,
)
RANDOM_FOREST = ModelFamily(
    "RandomForestClassifier_balanced",
    partial(fit_forests, resample=True),
    Forest,
    {"max_depth": (None, 8, 16), "trees": ENSEMBLE_SIZES},
    TREE_DEFAULTS,
    balanced=True,
)
EXTRA_TREES = ModelFamily(
    "ExtraTreesClassifier_balanced",
    partial(fit_forests, random_thresholds=True),
    Forest,
    RANDOM_FOREST.choices,
    TREE_DEFAULTS,
    balanced=True,
)
GRADIENT_BOOSTING = ModelFamily(
    "GradientBoostingClassifier",
    fit_boosted_trees,
    BoostedTrees,
    {"learning_rate": LEARNING_RATES, "max_depth": (2, 3), "trees": ENSEMBLE_SIZES},
    TREE_DEFAULTS,
)
HISTOGRAM_BOOSTING = ModelFamily(
    "HistGradientBoostingClassifier",
    fit_boosted_trees,
    BoostedTrees,
    {"learning_rate": LEARNING_RATES, "trees": ENSEMBLE_SIZES},
    {**TREE_DEFAULTS, "leaves": 31, "min_leaf_rows": 20},
)

BASELINES = (MOST_FREQUENT, STRATIFIED)
FAMILIES = (
    *BASELINES,
    LOGISTIC,
    DECISION_TREE,
    RANDOM_FOREST,
    EXTRA_TREES,
    GRADIENT_BOOSTING,
    HISTOGRAM_BOOSTING,
)

DEFAULT_MODEL = LOGISTIC.settings(c=1.0)

EXTERNAL_BOOSTERS = (
    outside_family(
        "CatBoostClassifier",
        "catboost_spark.CatBoostClassifier",
        {"max_depth": (4, 6), "learning_rate": LEARNING_RATES},
        {"max_depth": "depth", "learning_rate": "learningRate", "seed": "randomSeed"},
    ),
    outside_family(
        "XGBClassifier",
        "xgboost.spark.SparkXGBClassifier",
        {"max_depth": (3, 5), "trees": ENSEMBLE_SIZES},
        {
            "max_depth": "max_depth",
            "trees": "n_estimators",
            "seed": "random_state",
            "workers": "num_workers",
        },
    ),
    outside_family(
        "LGBMClassifier",
        "synapse.ml.lightgbm.LightGBMClassifier",
        {"trees": ENSEMBLE_SIZES, "leaves": (15, 31)},
        {"trees": "numIterations", "leaves": "numLeaves", "seed": "seed"},
    ),
)


def get_installed_boosters() -> tuple[ModelFamily, ...]:
    """Return the external booster families whose libraries can be imported."""
    return tuple(family for family in EXTERNAL_BOOSTERS if family.learn.installed)
