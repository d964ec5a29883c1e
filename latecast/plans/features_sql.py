"""DuckDB reference queries for the jobs in ``features``."""

from latecast.columns import FEATURE_SETS, FEATURES
from latecast.plans.shared_sql import (
    CATEGORICAL,
    TRIPS_WITH_FOLDS,
    LABELLED_TRIPS,
    DISTINCT_MESSAGES,
    NUMERIC,
    prepared_table_sql,
)


def _unpivot_categories(table: str, id_columns: str) -> str:
    values = ", ".join(f"coalesce({name}, 'unknown')" for name in CATEGORICAL)
    return f"""(
        SELECT {id_columns}, unnest({CATEGORICAL}) AS feature, unnest([{values}]) AS category
        FROM {table}
    )"""


def _build_fit_ctes(train_sql: str, fit_ids: str) -> str:
    """Build the statistics and slot CTEs per fit ID; ``train_sql`` must have a ``fit`` column."""
    return f"""
WITH fitted AS {train_sql}, numbers AS (
    SELECT fit, row_id, delayed, unnest({NUMERIC}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC)}]) AS raw
    FROM fitted
), filled AS (
    SELECT *, coalesce(raw, median(raw) OVER (PARTITION BY fit, feature)) AS x FROM numbers
), scaling AS (
    SELECT fit, feature, count(row_id) AS train_rows, count(raw) AS present_count,
           count(row_id) - count(raw) AS missing_count, median(raw) AS median,
           CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean,
           CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
    FROM (SELECT fit, unnest({NUMERIC}) AS feature FROM (SELECT unnest({fit_ids}) AS fit))
    LEFT JOIN filled USING (fit, feature) GROUP BY fit, feature
), categories AS {_unpivot_categories("fitted", "fit, row_id, delayed")}, slots AS (
    SELECT *, concat_ws('_', feature, category) AS slot_name, (row_number() OVER (
        PARTITION BY fit ORDER BY list_position({NUMERIC + CATEGORICAL}, feature), category
    ) - 1)::INT AS slot_index
    FROM (
        SELECT fit, feature, NULL AS category, present_count AS trip_count
        FROM scaling WHERE present_count > 0
        UNION ALL SELECT fit, feature, category, count(*) FROM categories GROUP BY ALL
    )
), by_class AS (
    SELECT fit, feature AS slot_name, count(*) AS n, avg(x) AS mean, min(x) AS low, max(x) AS high,
           CASE WHEN min(x) = max(x) THEN 0 ELSE var_pop(x) END AS spread
    FROM filled GROUP BY fit, feature, delayed
    UNION ALL
    SELECT fit, slot_name, n, coalesce(ones, 0) / n AS share, floor(share), ceil(share),
           share * (1 - share)
    FROM slots
    JOIN (SELECT fit, delayed, count(*) AS n FROM fitted GROUP BY ALL) USING (fit)
    LEFT JOIN (
        SELECT fit, delayed, feature, category, count(*) AS ones FROM categories GROUP BY ALL
    ) USING (fit, delayed, feature, category)
    WHERE category IS NOT NULL
), anova AS (
    SELECT fit, slot_name, feature, slot_index,
           CASE WHEN count(*) < 2 OR sum(n) < 3 THEN NULL
                WHEN sum(spread) = 0 THEN 'inf'::DOUBLE
                ELSE sum(n * (mean - grand) ** 2) / (sum(n * spread) / (sum(n) - 2)) END AS f_score
    FROM (
        SELECT *, sum(n * mean) OVER slot / sum(n) OVER slot AS grand
        FROM by_class WINDOW slot AS (PARTITION BY fit, slot_name)
    ) JOIN slots USING (fit, slot_name)
    GROUP BY fit, slot_name, feature, slot_index HAVING min(low) < max(high)
)"""


_FULL_FIT_CTES = _build_fit_ctes(f"(SELECT 0 AS fit, * FROM {LABELLED_TRIPS})", "[0]")
_FOLD_FIT_CTES = _build_fit_ctes(
    f"(SELECT * FROM (SELECT unnest([0, 1, 2]) AS fit, * FROM {TRIPS_WITH_FOLDS}) WHERE fit != fold)",
    "[0, 1, 2]",
)
_FEATURE_SET_VALUES = f"""(
    VALUES {", ".join(f"('{name}', {list(features)})" for name, features in FEATURE_SETS.items())}
) sets(feature_set, features)"""
_F_SCORE_ORDER = "printf('%.8e', f_score)::DOUBLE DESC, slot_index"


def _fitted_statistic_sql(statistic: str, feature: str) -> str:
    return f"(SELECT {statistic} FROM scaling WHERE feature = '{feature}')"


def _impute_sql(name: str) -> str:
    return f"coalesce({name}, {_fitted_statistic_sql('median', name) if name in NUMERIC else repr('unknown')})"


def _standardise_sql(name: str) -> str:
    return f"({_impute_sql(name)} - {_fitted_statistic_sql('mean', name)}) / {_fitted_statistic_sql('scale', name)} AS {name}"


NUMERIC_STATISTICS = f"""{_FULL_FIT_CTES}
SELECT feature, present_count, missing_count, median, mean, std, scale FROM scaling
"""

FOLD_STATISTICS = f"""{_FOLD_FIT_CTES}
SELECT fit AS fold, feature, train_rows, missing_count, median, mean, std, scale FROM scaling
"""

FILLED_FORECASTS = f"""{_FULL_FIT_CTES}
SELECT message_id, {", ".join(f"{_impute_sql(name)} AS {name}" for name in FEATURES)},
       {" + ".join(f"(messages.{name} IS NULL)::INT" for name in FEATURES)} AS filled_count
FROM {DISTINCT_MESSAGES} messages
"""

STANDARDISED_TRIPS = f"""{_FULL_FIT_CTES}
SELECT row_id, {", ".join(map(_standardise_sql, NUMERIC))} FROM {prepared_table_sql("trips")}
"""

SLOT_TABLE = f"{_FULL_FIT_CTES} SELECT slot_index, slot_name, feature, category, trip_count FROM slots"

ONE_HOT_ROWS = f"""{_FULL_FIT_CTES}
SELECT message_id, feature, category_index, slot_name
FROM {_unpivot_categories(DISTINCT_MESSAGES, "message_id")}
JOIN (
    SELECT *, slot_index - min(slot_index) OVER (PARTITION BY feature) AS category_index FROM slots
) USING (feature, category)
"""

FEATURE_VECTORS = f"""{_FULL_FIT_CTES}
SELECT row_id, delayed, (SELECT count(*)::INT FROM slots) AS slot_count,
       list(slot_index ORDER BY slot_index) AS slot_indexes,
       list(cell ORDER BY slot_index) AS slot_values
FROM (
    SELECT row_id, delayed, slot_index, (x - mean) / scale AS cell
    FROM filled JOIN scaling USING (feature) JOIN slots USING (feature)
    UNION ALL
    SELECT row_id, delayed, slot_index, 1 FROM categories JOIN slots USING (feature, category)
)
GROUP BY row_id, delayed
"""

UNSEEN_CATEGORIES = f"""{_FULL_FIT_CTES}
SELECT feature, category, count(*) AS message_count, count(DISTINCT trip_id) AS trip_count,
       count(*) / (SELECT count(*) FROM {DISTINCT_MESSAGES}) AS share
FROM {_unpivot_categories(DISTINCT_MESSAGES, "trip_id")} ANTI JOIN slots USING (feature, category)
GROUP BY feature, category
"""

ENCODING_WIDTHS = f"""{_FULL_FIT_CTES}, gaps AS (
    SELECT unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(f"{name} IS NULL" for name in FEATURES)}]) AS is_gap
    FROM fitted
)
SELECT feature_set,
       [name FOR name IN features IF name IN {NUMERIC}] AS numeric_features,
       [name FOR name IN features IF name IN {CATEGORICAL}] AS categorical_features,
       (SELECT (count(*) - count(category))::INT FROM slots WHERE feature IN features)
           AS numeric_slots,
       (SELECT count(category)::INT FROM slots WHERE feature IN features) AS categorical_slots,
       (SELECT count(*) FROM gaps WHERE is_gap AND feature IN features) AS filled_cells
FROM {_FEATURE_SET_VALUES}
"""

SLOT_VARIANCES = f"""{_FOLD_FIT_CTES}
SELECT fit AS fold, feature AS slot_name, coalesce(std ** 2, 0) AS variance, variance > 0 AS kept
FROM scaling
UNION ALL
SELECT fit, slot_name, coalesce(trip_count / n * (1 - trip_count / n), 0) AS variance, variance > 0
FROM (
    SELECT DISTINCT unnest([0, 1, 2]) AS fit, feature || '_' || category AS slot_name
    FROM {_unpivot_categories(LABELLED_TRIPS, "row_id")}
)
LEFT JOIN slots USING (fit, slot_name)
LEFT JOIN (SELECT fit, count(*) AS n FROM fitted GROUP BY fit) USING (fit)
"""

ANOVA_SCORES = f"{_FULL_FIT_CTES} SELECT slot_name, feature, f_score FROM anova"

BEST_SLOTS_PER_SET = f"""{_FULL_FIT_CTES}
SELECT feature_set, k,
       (row_number() OVER (PARTITION BY feature_set, k ORDER BY {_F_SCORE_ORDER}))::INT AS rank,
       slot_name, f_score
FROM anova JOIN (
    SELECT feature_set, k, unnest(features) AS feature
    FROM (SELECT *, unnest([5, 10]) AS k FROM {_FEATURE_SET_VALUES})
) USING (feature)
WHERE f_score IS NOT NULL QUALIFY rank <= k
"""

BEST_SLOTS_PER_FOLD = f"""{_FOLD_FIT_CTES}
SELECT fit AS fold, (row_number() OVER (PARTITION BY fit ORDER BY {_F_SCORE_ORDER}))::INT AS rank,
       slot_name, f_score
FROM anova WHERE f_score IS NOT NULL QUALIFY rank <= 10
"""
