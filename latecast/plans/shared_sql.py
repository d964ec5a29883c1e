"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favors readability over scalability and shares no formulas with the Spark jobs.
"""

from latecast.columns import FEATURE_TYPES

NUMERIC = [name for name, data_type in FEATURE_TYPES.items() if data_type != "string"]
CATEGORICAL = [name for name in FEATURE_TYPES if name not in NUMERIC]
FEATURE_LIST = ", ".join(FEATURE_TYPES)
CONFUSION_METRIC_LIST = "accuracy, balanced_accuracy, precision, recall, f1, f1_macro"
ALL_METRIC_LIST = f"{CONFUSION_METRIC_LIST}, roc_auc"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NO_EVENT = f"coalesce(regexp_full_match(lower(event_type), '{_WHITESPACE_PATTERN}*none{_WHITESPACE_PATTERN}*'), false)"
REPAIRED_ATTENDANCE = f"CASE WHEN {NO_EVENT} THEN 0 ELSE event_attendance_est END"


def prepared_table_sql(table: str) -> str:
    """Build a subquery that zeroes attendance when there is no event and nulls non-finite values."""
    double_cols = [
        name for name, data_type in FEATURE_TYPES.items() if data_type == "double"
    ]
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in double_cols
    )
    return f"""(
        SELECT * REPLACE ({REPAIRED_ATTENDANCE} AS event_attendance_est, {finite_exprs}) FROM {table}
    )"""


LABELLED_TRIPS = (
    f"(SELECT * FROM {prepared_table_sql('trips')} WHERE delayed IN (0, 1))"
)
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {prepared_table_sql('pending_trips')})"
TRIPS_WITH_FOLDS = f"""(
    SELECT *, (3 * (row_number() OVER (PARTITION BY delayed ORDER BY row_id) - 1)
               // count(*) OVER (PARTITION BY delayed))::INT AS fold
    FROM {LABELLED_TRIPS}
)"""


def distinct_predictions(
    table: str, predicate: str = "label IN (0, 1) AND predicted IN (0, 1)"
) -> str:
    """Build a subquery that selects the valid, deduplicated rows of a prediction log."""
    return f"(SELECT DISTINCT * FROM {table} WHERE {predicate})"


def metrics(predictions: str, keys: str) -> str:
    """Build a subquery for confusion counts and the seven metrics per group.

    ROC AUC is computed from the rank-sum statistic.
    """
    return f"""(
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM {predictions}
    ), counted AS (
        SELECT {keys},
               count(*) FILTER (label = 0 AND predicted = 0) AS tn,
               count(*) FILTER (label = 0 AND predicted = 1) AS fp,
               count(*) FILTER (label = 1 AND predicted = 0) AS fn,
               count(*) FILTER (label = 1 AND predicted = 1) AS tp,
               count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               sum(mid_rank) FILTER (label = 1) AS rank_sum,
               bool_or(score IS NULL OR isnan(score)) AS unscored
        FROM ranked GROUP BY {keys}
    ), by_class AS (
        SELECT *, tn / nullif(tn + fp, 0) AS recall_0, tp / nullif(tp + fn, 0) AS recall_1,
               2 * tn / nullif(2 * tn + fp + fn, 0) AS f1_0,
               2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_1
        FROM counted
    )
    SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
           list_avg([recall_0, recall_1]) AS balanced_accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(recall_1, 0) AS recall,
           coalesce(f1_1, 0) AS f1,
           list_avg([f1_0, f1_1]) AS f1_macro,
           CASE WHEN NOT unscored THEN (rank_sum - positives * (positives + 1) / 2)
                                       / nullif(positives * negatives, 0) END AS roc_auc
    FROM by_class
)"""


HOLDOUT_METRICS_SUBQUERY = metrics(
    distinct_predictions("holdout_predictions"), "search_id, model_name"
)
CV_METRICS_SUBQUERY = metrics(
    distinct_predictions("cv_predictions"), "search_id, grid_index, fold"
)

LOAD_SUMMARY = ", ".join(
    f"coalesce({agg_func}({column}) FILTER (isfinite({column})), 0) AS {column}_{suffix}"
    for column in ("cpu_percent", "memory_percent")
    for suffix, agg_func in (("mean", "avg"), ("max", "max"))
)
