"""Class distributions, overall and by condition, and balanced class weights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from latecast.columns import FOLD, LABEL, require_columns
from latecast.functions.values import as_category, name_at
from latecast.operators.ordering import with_row_index
from latecast.sources.storage import checkpoint

log = logging.getLogger(__name__)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class ClassSizes(NamedTuple):
    """Trip counts per class, indexed by label."""

    on_time: int = 0
    late: int = 0

    @property
    def total(self) -> int:
        return self.on_time + self.late

    @property
    def late_share(self) -> float:
        return self.late / self.total if self.total else 0.0

    @property
    def majority(self) -> int:
        """The majority class label, or 0 on a tie."""
        return int(self.late > self.on_time)

    @property
    def balanced_weights(self) -> tuple[float, ...]:
        """Sample weights by label that give each non-empty class an equal share of ``total``."""
        num_classes = sum(size > 0 for size in self)
        return tuple(
            self.total / (num_classes * size) if size else 0.0 for size in self
        )


def label_counts() -> list[Column]:
    """Return aggregate expressions that count delayed, on-time and unlabelled trips."""
    return [
        expr(f"count_if({LABEL} = 1) AS delayed_count"),
        expr(f"count_if({LABEL} = 0) AS on_time_count"),
        expr(f"count(*) - count_if({LABEL} IN (0, 1)) AS unlabelled_count"),
    ]


def count_classes(trips_df: DataFrame) -> ClassSizes:
    """Count on-time and delayed trips."""
    require_columns(trips_df, [LABEL])
    [counts] = trips_df.agg(*label_counts()).collect()
    return ClassSizes(counts.on_time_count, counts.delayed_count)


def log_class_balance(sizes: ClassSizes, unlabelled_count: int) -> None:
    """Log the class counts and shares, and the number of trips without a valid label."""
    for label, size in enumerate(sizes):
        log.info(
            "%s = %d: %d trips, share %.4f",
            LABEL,
            label,
            size,
            size / max(sizes.total, 1),
        )
    log.info("Set aside without a usable label: %d trips", unlabelled_count)


def weight_by_label(weights: Sequence[float]) -> Column:
    """Return a column with each row's class weight."""
    return when(col(LABEL) == 1, weights[1]).otherwise(weights[0])


def majority_baseline_by_fold(df: DataFrame) -> DataFrame:
    """Compute each fold's confusion counts for predicting the other folds' ``majority`` label."""
    fold_counts_df = checkpoint(df.groupBy(FOLD).agg(*label_counts()))
    count_diff = expr("delayed_count - on_time_count")
    majority = (fold_counts_df.agg(F.sum(count_diff)).scalar() > count_diff).cast("int")
    return fold_counts_df.withColumn("majority", majority).selectExpr(
        FOLD,
        "majority",
        "(1 - majority) * on_time_count AS tn",
        "majority * on_time_count AS fp",
        "(1 - majority) * delayed_count AS fn",
        "majority * delayed_count AS tp",
    )


def label_shares(trips_df: DataFrame) -> DataFrame:
    """Return each non-null label's count, share and rank, keeping invalid labels visible."""
    require_columns(trips_df, [LABEL])
    counts_df = trips_df.filter(col(LABEL).isNotNull()).groupBy(LABEL).count()
    ranked_df = with_row_index(counts_df, [desc("count"), LABEL], "position")
    return ranked_df.select(
        LABEL,
        col("count").alias("trip_count"),
        (col("count") / ranked_df.agg(F.sum("count")).scalar()).alias("share"),
        expr("int(position + 1) AS rank"),
    )


def delay_shares(df: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Compute labelled rows' delay rate per condition value, and its lift over the overall rate."""
    exploded = posexplode(array(*map(as_category, conditions))).alias(
        "position", "category"
    )
    counts_df = (
        df.select(LABEL, exploded)
        .groupBy("position", "category")
        .agg(
            expr("count(*) AS trip_count"),
            expr(f"count_if({LABEL} = 1) AS delayed_count"),
        )
    )
    delay_rate = expr("delayed_count / trip_count")
    lift = try_divide(delay_rate, df.agg(avg(LABEL)).scalar())
    return counts_df.select(
        name_at(conditions, "position").alias("feature"),
        "category",
        "trip_count",
        "delayed_count",
        delay_rate.alias("delayed_share"),
        coalesce(lift, lit(0.0)).alias("lift"),
    )


def daily_balance(trips_df: DataFrame) -> DataFrame:
    """Compute class counts and the delay rate per service day, for valid yyyy-MM-dd dates only."""
    raw_date = col("trip_date")
    parsed_date = when(raw_date.rlike(_ISO_DATE), raw_date.try_cast("date"))
    delay_rate = expr("try_divide(delayed_count, delayed_count + on_time_count)")
    return (
        trips_df.select(parsed_date.alias("trip_day"), LABEL)
        .dropna(subset="trip_day")
        .groupBy("trip_day")
        .agg(*label_counts())
        .withColumn("delayed_share", delay_rate)
    )
