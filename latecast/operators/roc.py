"""Distributed ROC AUC for any number of groups of any size.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting as half. Pairs are never materialized. Each score range (a slice) is summarized by its
class counts and its ``wins``, the number of correctly ordered pairs within it. Summaries of
adjacent slices are mergeable, so equal scores are aggregated before the shuffle, and each group is
sorted in many narrow buckets (the ``band`` column) instead of in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from latecast.operators.ordering import (
    MIN_BUCKETS,
    quantile_boundaries,
    cumulative_window,
    with_bucket,
)
from latecast.session import is_small

ESTIMATE_TOLERANCE = 0.005

# Count pairs as doubles because the count can overflow a bigint in large groups.
_PAIR_COUNT_SQL = "(double(positives) * negatives)"
_AUC_SQL = f"if(unscored, NULL, try_divide(wins, {_PAIR_COUNT_SQL}))"
_TIED_WINS_SQL = f"{_PAIR_COUNT_SQL} / 2 AS wins"
_IS_UNSCORED_SQL = "(score IS NULL OR isnan(score))"


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` from ``label``."""
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def with_score_bucket(
    df: DataFrame, scores_df: DataFrame, num_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Add the bucket column ``band`` to ``df``, using the ``score`` quantiles of ``scores_df``.

    Small inputs do not justify the extra pass and use equal-width buckets from 0 to 1 instead.
    """
    if is_small(scores_df):
        return df.withColumn("band", expr(f"width_bucket(score, 0, 1, {num_buckets})"))
    return with_bucket(
        df, "score", quantile_boundaries(scores_df, "score", num_buckets)
    )


def auc_from_score_counts(
    score_counts: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` for each group.

    ``score_counts`` has one row per group and ``score``, with its class counts and ``band``. The
    AUC is null if a group has only one class or contains a null or NaN score.
    """
    slices = score_counts.selectExpr(
        "*", _TIED_WINS_SQL, f"{_IS_UNSCORED_SQL} AS unscored"
    )
    return auc_from_buckets(
        _merge_slices(slices, [*keys, "band"], "score", sum_cols), keys, sum_cols
    )


def auc_from_buckets(
    buckets: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's AUC from its class counts, ``wins`` and ``unscored`` per ``band``."""
    groups = _merge_slices(buckets, keys, "band", sum_cols)
    return groups.selectExpr(
        *keys, *sum_cols, "positives", "negatives", f"{_AUC_SQL} AS roc_auc"
    )


def roc_auc(
    df: DataFrame, keys: Sequence[str], scores_df: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ROC AUC per group from the ``label`` and ``score`` columns.

    ``scores_df`` is an optional cheaper source of the same scores, such as the pre-shuffle input.
    """
    score_counts = df.groupBy(*keys, "score").agg(*class_count_aggregates())
    return auc_from_score_counts(
        with_score_bucket(score_counts, df if scores_df is None else scores_df), keys
    )


def estimate_roc_auc(
    df: DataFrame, keys: Sequence[str], tolerance: float = ESTIMATE_TOLERANCE
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance``, using one quantile sketch per group and class.

    Each class is represented by evenly spaced quantiles of its scores, regardless of ties or skew.
    The AUC error is bounded by the combined error of the two CDFs. Each contributes half the
    quantile spacing plus the sketch's rank error; all four terms get a quarter of the tolerance.
    """
    num_quantiles = math.ceil(2 / tolerance)
    probabilities = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    # Adding zero normalizes -0.0 to 0.0 so that the two count as a tie.
    class_quantiles = df.groupBy(*keys, "label").agg(
        expr("count(*) AS size"),
        expr(f"bool_or({_IS_UNSCORED_SQL}) AS unscored"),
        expr(
            f"percentile_approx(score + 0D, array({probabilities}), {2 * num_quantiles}) AS quantiles"
        ),
    )
    groups = class_quantiles.groupBy(*keys).agg(
        expr("sum(size * label) AS positives"),
        expr("sum(size * (1 - label)) AS negatives"),
        expr("bool_or(unscored) AS unscored"),
        expr("max_by(quantiles, label) || min_by(quantiles, label) AS scores"),
    )

    def rank_sum_sql(positive_tag: int) -> str:
        """Build SQL for the positives' rank sum among all quantiles; the tag's sign breaks ties."""
        tags = f"array_repeat({positive_tag}, {num_quantiles}) || array_repeat(0, {num_quantiles})"
        sorted_tags = f"sort_array(arrays_zip(scores, {tags}))['1']"
        ranks = f"transform({sorted_tags}, (mark, place) -> abs(mark) * place)"
        return f"aggregate({ranks}, 0L, (total, place) -> total + place)"

    wins = f"({rank_sum_sql(1)} + {rank_sum_sql(-1)} - {num_quantiles * (num_quantiles - 1)}) / 2"
    auc = f"if(unscored OR least(positives, negatives) = 0, NULL, {wins} / {num_quantiles**2})"
    return groups.selectExpr(*keys, "positives", "negatives", f"{auc} AS roc_auc")


def _merge_slices(
    slices: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive slices; a slice's positives outrank all negatives in earlier slices."""
    preceding_negatives = (
        f"sum(negatives) {cumulative_window(keys, order_col)} - negatives AS beaten"
    )
    return (
        slices.selectExpr("*", preceding_negatives)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in (*sum_cols, "positives", "negatives")
            ),
            expr("sum(wins + double(positives) * beaten) AS wins"),
            expr("bool_or(unscored) AS unscored"),
        )
    )
