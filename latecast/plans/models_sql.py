"""DuckDB reference query for the majority-class baseline in ``models``."""

from latecast.plans.shared_sql import TRIPS_WITH_FOLDS, ALL_METRIC_LIST, metrics

_MAJORITY_PREDICTIONS = f"""(
    SELECT fold, delayed AS label, majority, majority AS predicted, majority::DOUBLE AS score
    FROM (
        SELECT *, (sum(vote) OVER () > sum(vote) OVER (PARTITION BY fold))::INT AS majority
        FROM (SELECT *, 2 * delayed - 1 AS vote FROM {TRIPS_WITH_FOLDS})
    )
)"""

MAJORITY_FOLD_METRICS = f"""
SELECT fold, majority, positives + negatives AS trip_count, {ALL_METRIC_LIST}
FROM {metrics(_MAJORITY_PREDICTIONS, "fold, majority")}
"""
