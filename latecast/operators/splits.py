"""Deterministic train/test splits and cross-validation folds for labelled trips.

Row ids must be unique. An exact split needs per-class ranks only at its few boundaries. These are
computed on a two-column projection, and each trip is then assigned by comparing its sort key with
them, so the full table is never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright, when

from latecast.columns import (
    FOLD,
    FOLDS,
    LABEL,
    ROW_ID,
    SEED,
    SPLIT,
    TEST_FRACTION,
    TRIP_ID,
    require_columns,
)
from latecast.functions.values import deterministic_uniform
from latecast.operators.balance import ClassSizes, log_class_balance
from latecast.operators.ordering import (
    estimate_bucket_count,
    quantile_boundaries,
    with_bucket,
)
from latecast.operators.prepare import has_label

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
_NO_CLASS = -1


def with_ordered_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` in row id order: rank r in a class of m rows gets ``floor(folds * r / m)``."""
    _validate_folds(folds)
    keys_df = _select_label_and_sort_key(rows, ROW_ID)
    lookup = _ClassRankLookup(
        with_bucket(keys_df, "value", quantile_boundaries(keys_df, "value")), ROW_ID
    )
    fold_boundaries = [_fold_starts(size, folds)[1:] for size in lookup.sizes]
    return rows.withColumn(
        FOLD, _last_matching_index(["true", *lookup.reached(fold_boundaries)])
    )


def with_holdout_and_folds(
    rows: DataFrame,
    test_share: float = TEST_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add exactly stratified ``split`` and ``fold`` columns, assigned in pseudo-random order.

    Each class is ordered by a seeded hash of the row id. Its first rows form the test set, where
    ``fold`` is null, and the rest are divided into equal folds. Rows without a valid label are
    excluded from the ranking and assigned to the ``unlabelled`` split.
    """
    _validate_folds(folds)
    _validate_test_share(test_share)
    # For a fixed seed, xxhash64 is a bijection on 64-bit integers, so the sort key has no ties.
    # The hashes are also uniformly distributed, so their leading bits give balanced buckets.
    sort_key = f"xxhash64({seed:d}, bigint({ROW_ID}))"
    keys_df = _select_label_and_sort_key(rows, sort_key)
    bucket = shiftright("value", 64 - estimate_bucket_count(keys_df).bit_length())
    lookup = _ClassRankLookup(keys_df.withColumn("band", bucket), sort_key)
    log_class_balance(lookup.sizes, lookup.unlabelled)
    start_ranks = [
        [test_size + start for start in _fold_starts(size - test_size, folds)]
        for size, test_size in zip(
            lookup.sizes, allocate_holdout_sizes(lookup.sizes, test_share), strict=True
        )
    ]
    conditions = lookup.reached(start_ranks)
    split = f"if({LABEL} IN (0, 1), if({conditions[0]}, '{TRAIN}', '{TEST}'), '{UNLABELLED}')"
    fold = when(has_label(), _last_matching_index(conditions))
    return rows.withColumns({SPLIT: expr(split), FOLD: fold})


def with_stable_holdout(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing the trip id, so duplicates share a split that never changes."""
    _validate_test_share(test_share)
    trip_sample = deterministic_uniform("holdout by trip", seed, TRIP_ID)
    row_sample = deterministic_uniform("holdout by row", seed, ROW_ID)
    sample = when(col(TRIP_ID).isNull(), row_sample).otherwise(trip_sample)
    return rows.withColumn(SPLIT, when(sample < test_share, TEST).otherwise(TRAIN))


def allocate_holdout_sizes(sizes: ClassSizes, test_share: float) -> ClassSizes:
    """Allocate ``ceil(test_share * n)`` test rows to the classes in proportion to their sizes."""
    test_size = math.ceil(sizes.total * Fraction(str(test_share)))
    late_count = (
        round(Fraction(test_size * sizes.late, sizes.total)) if sizes.total else 0
    )
    return ClassSizes(test_size - late_count, late_count)


def _select_label_and_sort_key(rows: DataFrame, sort_key: str) -> DataFrame:
    require_columns(rows, [ROW_ID, LABEL])
    label = f"if({LABEL} IN (0, 1), int({LABEL}), {_NO_CLASS}) AS label"
    return rows.selectExpr(label, f"{sort_key} AS value")


def _fold_starts(size: int, folds: int) -> list[int]:
    return [math.ceil(Fraction(fold * size, folds)) for fold in range(folds)]


def _last_matching_index(conditions: Sequence[str]) -> Column:
    cases = [
        f"WHEN {condition} THEN {index}" for index, condition in enumerate(conditions)
    ]
    return expr(f"CASE {' '.join(reversed(cases))} END")


class _ClassRankLookup:
    """Looks up the sort key at given ranks within each class, using per-bucket row counts.

    Collects the bucket counts to the driver and sorts only the buckets with a requested rank.
    """

    def __init__(self, bucketed_df: DataFrame, sort_key: str) -> None:
        self.banded, self.order = bucketed_df, sort_key
        self.bands = defaultdict(list)
        self.starts = defaultdict(lambda: [0])
        for label, bucket, size in sorted(
            bucketed_df.groupBy("label", "band").count().collect()
        ):
            self.bands[label].append(bucket)
            self.starts[label].append(self.starts[label][-1] + size)
        self.sizes = ClassSizes(self.starts[0][-1], self.starts[1][-1])
        self.unlabelled = self.starts[_NO_CLASS][-1]

    def reached(self, ranks_by_label: Sequence[Sequence[int]]) -> list[str]:
        """Return one SQL predicate per pair of zero-based ranks (one rank per class).

        A predicate is true for rows at or after the rank given for their class.
        """
        locations = {
            (label, rank): self._place(label, rank)
            for label, ranks in enumerate(ranks_by_label)
            for rank in ranks
            if rank < self.sizes[label]
        }
        values = self._values_at([*locations.values()]) if locations else {}

        def boundary_sql(label: int, rank: int) -> str:
            return (
                f"{values[locations[label, rank]]}L"
                if (label, rank) in locations
                else "NULL"
            )

        return [
            f"{self.order} >= if({LABEL} = 1, {boundary_sql(1, late_rank)}, {boundary_sql(0, on_time_rank)})"
            for on_time_rank, late_rank in zip(*ranks_by_label, strict=True)
        ]

    def _place(self, label: int, rank: int) -> tuple[int, int, int]:
        """Convert a rank to its location: (label, bucket, row number within the bucket)."""
        index = bisect_right(self.starts[label], rank) - 1
        return label, self.bands[label][index], rank - self.starts[label][index] + 1

    def _values_at(self, locations: Sequence[tuple[int, int, int]]) -> dict[tuple, int]:
        row_number = (
            "row_number() OVER (PARTITION BY label, band ORDER BY value) AS number"
        )
        predicates = (
            "(label = {} AND band = {} AND number = {})".format(*loc)
            for loc in locations
        )
        matched_df = (
            self.banded.filter(col("band").isin({bucket for _, bucket, _ in locations}))
            .selectExpr("label", "band", row_number, "value")
            .filter(" OR ".join(predicates))
        )
        return {tuple(loc): value for *loc, value in matched_df.collect()}


def _validate_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")


def _validate_test_share(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
