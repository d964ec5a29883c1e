"""Naive reference implementations of the feature encoding and models, used as test oracles."""

import math

import numpy as np

from latecast.columns import FEATURE_TYPES, FEATURES


def number(trip: dict, name: str) -> float:
    """Return a numeric feature, or NaN if missing or non-finite. Attendance is 0 for event "none"."""
    no_event = (trip.get("event_type") or "").strip().lower() == "none"
    value = 0 if name == "event_attendance_est" and no_event else trip.get(name)
    return value if value is not None and math.isfinite(value) else math.nan


def category(trip: dict, name: str) -> str:
    return "unknown" if trip.get(name) is None else trip[name]


def get_labels(trips: list[dict]) -> np.ndarray:
    return np.array([trip["delayed"] for trip in trips])


def encode(
    train_trips: list[dict], trips: list[dict], features=FEATURES
) -> dict[str, np.ndarray]:
    """Return the encoded columns of ``trips`` by name, dropping those constant in ``train_trips``."""
    all_trips = train_trips + trips
    train_slice = slice(len(train_trips))
    columns = {}
    for name in (
        name
        for name in FEATURES
        if name in features and FEATURE_TYPES[name] != "string"
    ):
        values = np.array([number(trip, name) for trip in all_trips], float)
        if not np.isnan(values[train_slice]).all():
            values[np.isnan(values)] = np.nanmedian(values[train_slice])
            columns[name] = (values - values[train_slice].mean()) / (
                values[train_slice].std() or 1
            )
    for name in (
        name
        for name in FEATURES
        if name in features and FEATURE_TYPES[name] == "string"
    ):
        for value in sorted({category(trip, name) for trip in train_trips}):
            columns[f"{name}_{value}"] = np.array(
                [category(t, name) == value for t in all_trips], float
            )
    return {
        name: column[len(train_trips) :]
        for name, column in columns.items()
        if np.ptp(column[train_slice]) > 0
    }


def matrix(train_trips: list[dict], trips: list[dict], features=FEATURES) -> np.ndarray:
    columns = encode(train_trips, trips, features)
    return np.array([*columns.values()]).reshape(len(columns), len(trips)).T


def ordered_folds(trips: list[dict]) -> list[tuple[list[dict], list[dict]]]:
    """Return (training, validation) trips for three stratified folds, split in ``row_id`` order."""
    folds = [[], [], []]
    for label in (0, 1):
        class_trips = sorted(
            (t for t in trips if t["delayed"] == label), key=lambda t: t["row_id"]
        )
        for rank, trip in enumerate(class_trips):
            folds[3 * rank // len(class_trips)].append(trip)
    return [(folds[fold - 1] + folds[fold - 2], folds[fold]) for fold in range(3)]


def balanced_weights(y: np.ndarray) -> np.ndarray:
    return (len(y) / (2 * np.bincount(y)))[y]


def anova_f(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    groups = [x[y == 0], x[y == 1]]
    ss_between = sum(
        len(group) * (group.mean(axis=0) - x.mean(axis=0)) ** 2 for group in groups
    )
    return ss_between / (
        sum(len(group) * group.var(axis=0) for group in groups) / (len(y) - 2)
    )


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    """Return the intercept and coefficients that minimise class-balanced, L2-regularised log loss."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = c * balanced_weights(y)
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    theta = np.zeros(x.shape[1])
    for _ in range(80):
        p = probability(x @ theta)
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        theta -= (
            np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ theta) / 2
        )
    return theta


def logistic_scores(
    train_trips, trips, features=FEATURES, c=1.0, best=None
) -> np.ndarray:
    x = matrix(train_trips, train_trips, features)
    y = get_labels(train_trips)
    ranking = np.argsort([-float(f"{f:.8e}") for f in anova_f(x, y)], kind="stable")
    theta = fit_logistic(x[:, ranking[:best]], y, c)
    margins = (
        theta[0] + matrix(train_trips, trips, features)[:, ranking[:best]] @ theta[1:]
    )
    return probability(margins).round(10)


def best_first_leaves(
    x, targets, weights, max_depth, max_leaves=math.inf, min_rows=1
) -> list:
    """Grow a best-first tree with exhaustive split search and return each leaf's row indices."""

    def node_score(rows: np.ndarray) -> float:
        return targets[rows].sum() ** 2 / weights[rows].sum()

    def build_leaf(rows: np.ndarray, depth: int) -> tuple:
        splits = [
            (
                round(node_score(left) + node_score(right) - node_score(rows), 9),
                left,
                right,
            )
            for column in (x[rows].T if depth < max_depth else [])
            for threshold in np.unique(column)[:-1]
            for left, right in [(rows[column <= threshold], rows[column > threshold])]
            if min(len(left), len(right)) >= min_rows
        ]
        return (
            *max(splits, key=lambda split: split[0], default=(0, None, None)),
            rows,
            depth,
        )

    leaves = [build_leaf(np.arange(len(x)), 0)]
    while len(leaves) < max_leaves and max(gains := [leaf[0] for leaf in leaves]) > 0:
        _, left, right, _, depth = leaves.pop(np.argmax(gains))
        leaves += [build_leaf(left, depth + 1), build_leaf(right, depth + 1)]
    return [rows for *_, rows, _ in leaves]


def boosted_scores(
    x, y, trees, learning_rate, second_order, **tree_params
) -> np.ndarray:
    margins = np.full(len(y), math.log(y.mean() / (1 - y.mean())))
    for _ in range(trees):
        p = probability(margins)
        residuals, hessians = y - p, p * (1 - p)
        weights = hessians if second_order else np.ones(len(y))
        for rows in best_first_leaves(x, residuals, weights, **tree_params):
            margins[rows] += (
                learning_rate * residuals[rows].sum() / hessians[rows].sum()
            )
    return probability(margins)
