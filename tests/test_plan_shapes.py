"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from latecast.columns import FeatureKinds
from latecast.operators.encoding import Vocabulary
from latecast.operators.roc import with_score_bucket
from latecast.operators.statistics import ValueCounts
from latecast.plans import datasets, features, history, models, quality, searches
from latecast.streaming.copies import deduplicate_stream


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_group_fraction(df, group_expr: str) -> float:
    """Return the fraction of rows in the largest group."""
    sizes = [
        size
        for _, size in df.selectExpr(f"{group_expr} AS g")
        .groupBy("g")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job",
    [
        datasets.stratified_holdout_split,
        datasets.stratified_cv_folds,
        datasets.balanced_row_weights,
        features.standardize_numeric_features,
        features.encode_feature_vectors,
        models.logistic_regression_holdout,
    ],
)
def test_splitting_encoding_and_linear_scoring_avoid_shuffles_windows_and_udfs(
    spark, small_dir, capsys, job
):
    assert not re.search(
        "Exchange|Window|Python", get_query_plan(job(spark, small_dir), capsys)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    split_plan = get_query_plan(
        datasets.stratified_holdout_split(spark, small_dir), capsys
    )
    assert "ReadSchema: struct<row_id:bigint,delayed:int>" in split_plan
    assert "In(delayed, [0,1])" in split_plan
    assert "score" not in get_query_plan(
        quality.confusion_matrices(spark, small_dir), capsys
    )
    leaderboard_plan = get_query_plan(
        history.model_leaderboard(spark, small_dir), capsys
    )
    assert "EqualTo(entry_name,roc_auc)" in leaderboard_plan


@pytest.mark.parametrize(
    "job",
    [
        features.select_k_best,
        quality.holdout_metrics_by_route,
        searches.best_candidate_per_family,
        history.forward_selection_replay,
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_tables_avoid_cross_joins_and_single_partition_stages(
    spark, small_dir, capsys, job
):
    forbidden = "Cartesian|NestedLoop|SinglePartition|Coalesce|Python"
    assert not re.search(forbidden, get_query_plan(job(spark, small_dir), capsys))


@pytest.mark.usefixtures("nothing_is_small")
def test_tightly_clustered_scores_are_spread_across_buckets(spark):
    scores_df = spark.range(20_000).selectExpr("0.5 + id * 1e-13 AS score")
    assert (
        largest_group_fraction(with_score_bucket(scores_df, scores_df), "band") < 0.05
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "trained_on", ["true", "stop != 'hub'"], ids=["seen", "unseen"]
)
def test_vocabulary_join_spreads_skewed_category_across_partitions(spark, trained_on):
    stop_expr = "if(id % 2 = 0, 'hub', string(id)) AS stop"
    df = spark.range(4000).selectExpr("id", stop_expr, "1 AS delayed")
    vocabulary = Vocabulary.fit(
        ValueCounts.of(df.filter(trained_on), FeatureKinds((), ("stop",)))
    )
    encoded_df, _ = vocabulary.look_up(df, ["stop"], "id")
    assert largest_group_fraction(encoded_df, "spark_partition_id()") < 0.2


def test_feature_with_empty_vocabulary_skips_join(spark, capsys):
    df = spark.range(10).selectExpr(
        "id", "string(id) AS stop", "'Bus' AS kind", "1 AS delayed"
    )
    vocabulary = Vocabulary.fit(ValueCounts.of(df, FeatureKinds((), ("stop",))))
    encoded_df, code_cols = vocabulary.look_up(df, ["stop", "kind"], "id")
    assert "Join" not in get_query_plan(encoded_df.select(*code_cols), capsys)
    assert encoded_df.select(*code_cols).collect() == [
        (code, None) for code in range(10)
    ]


def test_approx_roc_auc_uses_single_scan_and_no_window(spark, small_dir, capsys):
    plan = get_query_plan(quality.approx_roc_auc(spark, small_dir), capsys)
    assert plan.count("ReadSchema") == 1 and not re.search(
        "Window|Join|ExistingRDD", plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, capsys):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id % 2 AS key", "double('nan') AS value"
    )
    plan = get_query_plan(deduplicate_stream(df), capsys)
    assert (
        plan.index("partial_min") < plan.index("hashpartitioning")
        and "Arrow" not in plan
    )
    assert deduplicate_stream(df).count() == 2
