"""Metrics derived from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

Class 1 (delayed) is the positive class, and division by zero returns 0. The formulas are SQL
expression strings so that reports can compose them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The (label, predicted) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
COUNT_COLUMNS = tuple(CONFUSION_CELLS)


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator`` that evaluates to 0 on division by zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


@dataclass(frozen=True)
class ClassCounts:
    """SQL expressions for the confusion counts and metrics of a single class."""

    correct: str
    support: str
    predicted: str

    @property
    def occurs(self) -> str:
        return f"({self.support} + {self.predicted} > 0)"

    @property
    def precision(self) -> str:
        return safe_divide(self.correct, self.predicted)

    @property
    def recall(self) -> str:
        return safe_divide(self.correct, self.support)

    @property
    def f1(self) -> str:
        return safe_divide(f"2 * {self.correct}", f"{self.support} + {self.predicted}")


ON_TIME = ClassCounts(correct="tn", support="(tn + fp)", predicted="(tn + fn)")
LATE = ClassCounts(correct="tp", support="(tp + fn)", predicted="(tp + fp)")

ROW_COUNT = "(tn + fp + fn + tp)"
CLASS_SIZES = (f"{LATE.support} AS positives", f"{ON_TIME.support} AS negatives")
NUM_LABELLED_CLASSES = f"(sign({ON_TIME.support}) + sign({LATE.support}))"
NUM_OBSERVED_CLASSES = f"(int({ON_TIME.occurs}) + int({LATE.occurs}))"
PREDICTS_ONE_CLASS = f"(({ON_TIME.predicted} > 0) != ({LATE.predicted} > 0))"

# Metrics computed from counts alone, without prediction scores. Macro averages skip absent classes.
COUNT_METRICS = {
    "accuracy": safe_divide("tn + tp", ROW_COUNT),
    "balanced_accuracy": safe_divide(
        f"{ON_TIME.recall} + {LATE.recall}", NUM_LABELLED_CLASSES
    ),
    "precision": LATE.precision,
    "recall": LATE.recall,
    "f1": LATE.f1,
    "f1_macro": safe_divide(f"{ON_TIME.f1} + {LATE.f1}", NUM_OBSERVED_CLASSES),
}
METRICS = (*COUNT_METRICS, "roc_auc")
CV_METRICS = tuple(f"best_cv_{name}" for name in METRICS)
# Metrics that do not reward ignoring the minority class, in priority order.
RANKING_METRICS = ("roc_auc", "f1_macro", "balanced_accuracy")


def confusion_count_aggregates() -> list[Column]:
    """Return aggregates that compute the four confusion counts from ``label`` and ``predicted``."""
    return [
        expr(f"count_if(label = {label} AND predicted = {predicted}) AS {cell}")
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def count_metric_columns() -> list[Column]:
    """Return the six count-based metrics as columns aliased by metric name."""
    return [expr(f"{formula} AS {name}") for name, formula in COUNT_METRICS.items()]
