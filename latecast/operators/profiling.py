"""Data profiling and quality checks to run on the trips before training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, posexplode, when

from latecast.columns import FeatureKinds
from latecast.functions.values import UNKNOWN, as_category, as_number, name_at, quoted
from latecast.operators import roc
from latecast.operators.prepare import ATTENDANCE, EVENT_TYPE, is_no_event
from latecast.operators.statistics import ValueCounts
from latecast.session import create_local_df

# The relative rank error of percentile_approx is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 2000
# An HLL sketch with 2**14 registers has a standard error under 1% and is exact at low cardinality.
SKETCH_BITS = 14

PREPROCESSING_STEPS = {
    "numeric_steps": (
        "fill with the training median",
        "scale to mean 0 and deviation 1",
    ),
    "categorical_steps": (
        f"fill with '{UNKNOWN}'",
        "one-hot encode, unseen values as all zeros",
    ),
}


def summarize_attendance_repairs(trips: DataFrame) -> DataFrame:
    """Summarize the effect of the attendance repair for each raw event type value."""
    event_totals = trips.groupBy(as_category(EVENT_TYPE).alias(EVENT_TYPE)).agg(
        expr("count(*) AS trip_count"),
        expr(f"count_if({ATTENDANCE} IS DISTINCT FROM 0) AS not_zero"),
        expr(f"coalesce(sum({ATTENDANCE}), 0) AS attendance_before"),
    )
    return event_totals.withColumn("no_event", is_no_event()).selectExpr(
        EVENT_TYPE,
        "no_event",
        "trip_count",
        "if(no_event, not_zero, 0) AS changed_rows",
        "attendance_before",
        "if(no_event, 0, attendance_before) AS attendance_after",
    )


def single_column_auc(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric column, ignoring its missing values."""
    counts = ValueCounts.of(df, FeatureKinds(numeric=tuple(columns)))
    score_counts = counts.table.filter("value IS NOT NULL").selectExpr(
        "position", "value AS score", "n1 AS positives", "n0 AS negatives"
    )
    auc_df = roc.auc_from_score_counts(
        roc.with_score_bucket(score_counts, score_counts), ["position"]
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(auc_df, "position", "left").selectExpr(
        "column_name",
        "coalesce(positives, 0) AS delayed_rows",
        "coalesce(negatives, 0) AS on_time_rows",
        "roc_auc",
    )


def estimate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate each numeric feature's median with a mergeable sketch, in one pass with no sort."""
    numeric_df = df.select(*map(as_number, features)).toDF(*features)
    agg_exprs = [f"""struct(
            count({name}) AS present_count,
            percentile_approx({name}, 0.5, {MEDIAN_ACCURACY}) AS approx_median
        )""" for name in map(quoted, features)]
    return _summarize_columns(numeric_df, features, agg_exprs, "feature")


def estimate_slot_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and approximate number of one-hot slots."""

    def summary_sql(name: str) -> str:
        # Hash the values because the HLL sketch ignores empty strings. Union the sketch with
        # itself because the estimate of an unmerged sketch depends on row order.
        sketch = (
            f"hll_sketch_agg(xxhash64(coalesce({name}, '{UNKNOWN}')), {SKETCH_BITS})"
        )
        cardinality = f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
        return f"struct(count_if({name} IS NULL) AS null_count, {cardinality} AS approx_slots)"

    agg_exprs = [summary_sql(quoted(name)) for name in columns]
    return _summarize_columns(df, columns, agg_exprs, "column_name")


def encoding_widths(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each feature set's features by type, slot counts and number of values to impute."""
    groups_by_set = {
        name: FeatureKinds.of(df, features) for name, features in feature_sets.items()
    }
    all_features = FeatureKinds.of(
        df, list(dict.fromkeys(chain(*feature_sets.values())))
    )
    # For numeric features only nullness matters, so all non-null values map to one placeholder.
    value_exprs = [
        *(when(as_number(name).isNotNull(), "") for name in all_features.numeric),
        *(expr(f"string({quoted(name)})") for name in all_features.categorical),
    ]
    is_numeric = f"position < {len(all_features.numeric)}"
    slot = expr(f"if({is_numeric}, cell, coalesce(cell, '{UNKNOWN}'))")
    widths = (
        df.select(posexplode(array(*value_exprs)).alias("position", "cell"))
        .groupBy("position", slot.alias("slot"))
        .agg(expr("count_if(cell IS NULL) AS gaps"))
        .groupBy("position")
        .agg(count("slot").alias("slots"), F.sum("gaps").alias("gaps"))
    )
    feature_positions = create_local_df(
        df.sparkSession,
        [
            (
                name,
                groups.numeric,
                groups.categorical,
                all_features.in_slot_order.index(feature),
            )
            for name, groups in groups_by_set.items()
            for feature in groups.in_slot_order
        ],
        "feature_set string, numeric_features array<string>, categorical_features array<string>, "
        "position int",
    )
    return (
        feature_positions.join(widths, "position", "left")
        .fillna(0, ["slots", "gaps"])
        .groupBy("feature_set", "numeric_features", "categorical_features")
        .agg(
            expr(f"int(sum(if({is_numeric}, slots, 0))) AS numeric_slots"),
            expr(f"int(sum(if({is_numeric}, 0, slots))) AS categorical_slots"),
            expr("sum(gaps) AS filled_cells"),
        )
    )


def _summarize_columns(
    df: DataFrame, columns: Sequence[str], agg_exprs: Sequence[str], name_col: str
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column."""
    aggregated = df.agg(expr(f"array({', '.join(agg_exprs)}) AS summaries"))
    exploded = aggregated.selectExpr("posexplode(summaries) AS (position, summary)")
    return exploded.select(name_at(columns, "position").alias(name_col), "summary.*")
