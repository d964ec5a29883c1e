"""Evaluation of predictions from any number of models in a single grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from latecast.columns import ROW_ID
from latecast.functions.confusion import (
    CLASS_SIZES,
    COUNT_COLUMNS,
    confusion_count_aggregates,
    count_metric_columns,
)
from latecast.functions.values import as_category
from latecast.operators import roc
from latecast.session import is_small


@dataclass(frozen=True)
class Predictions:
    """Rows with ``label``, ``predicted`` and ``score`` columns, grouped by ``keys``."""

    rows: DataFrame
    keys: tuple[str, ...]
    # Used to estimate the score distribution without triggering a shuffle.
    scored: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Predictions:
        """Wrap predictions that are already validated and deduplicated."""
        return cls(df, tuple(keys), df)

    @classmethod
    def from_log(
        cls,
        log_df: DataFrame,
        keys: Sequence[str],
        binary_cols: Sequence[str] = ("label", "predicted"),
    ) -> Predictions:
        """Keep log rows whose ``binary_cols`` are 0 or 1, and drop duplicates caused by retries."""
        valid_df = log_df.filter(
            " AND ".join(f"{name} IN (0, 1)" for name in binary_cols)
        )
        optional_cols = [name for name in ("score",) if name in log_df.columns]
        return cls(
            valid_df.select(*keys, ROW_ID, *binary_cols, *optional_cols).distinct(),
            tuple(keys),
            valid_df,
        )

    def by(self, trips_df: DataFrame, condition: str) -> Predictions:
        """Add a trip column as a grouping key; unmatched trips and nulls become ``unknown``."""
        lookup_df = trips_df.select(ROW_ID, condition)
        # Spark would otherwise broadcast millions of trips, as the two columns compress well.
        joined_df = self.rows.join(
            lookup_df if is_small(trips_df) else lookup_df.hint("merge"), ROW_ID, "left"
        )
        categorised_df = joined_df.withColumn(condition, as_category(condition))
        return replace(self, rows=categorised_df, keys=(*self.keys, condition))

    def counts(self) -> DataFrame:
        """Return the four confusion matrix counts for each group."""
        return self.rows.groupBy(*self.keys).agg(*confusion_count_aggregates())

    def metrics(self) -> DataFrame:
        """Return the confusion counts and the seven metrics for each group."""
        counts_df = self.rows.groupBy(*self.keys, "score").agg(
            *confusion_count_aggregates()
        )
        bucketed_df = roc.with_score_bucket(
            counts_df.selectExpr("*", *CLASS_SIZES), self.scored
        )
        return _select_metrics(
            roc.auc_from_score_counts(bucketed_df, self.keys, COUNT_COLUMNS), self.keys
        )

    def roc_auc(self) -> DataFrame:
        """Return the class counts and exact ROC AUC for each group."""
        return roc.roc_auc(self.rows, self.keys, self.scored)

    def estimated_roc_auc(self, tolerance: float = roc.ESTIMATE_TOLERANCE) -> DataFrame:
        """Return the class counts and ROC AUC, accurate to ``tolerance``, for each group."""
        return roc.estimate_roc_auc(self.rows, self.keys, tolerance)


def metrics_from_buckets(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``Predictions.metrics`` from bucket confusion counts, ``wins`` and ``unscored``."""
    counts_df = buckets_df.selectExpr("*", *CLASS_SIZES)
    return _select_metrics(roc.auc_from_buckets(counts_df, keys, COUNT_COLUMNS), keys)


def _select_metrics(auc_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return auc_df.select(*keys, *COUNT_COLUMNS, *count_metric_columns(), "roc_auc")
