"""Test each learner against a reference implementation on the same few hundred trips."""

import math
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from latecast.models import boosting, evaluation, families, forests, growing, logistic
from latecast.models.blocks import BinnedRows
from latecast.models.delay_model import DelayModel
from latecast.models.design import Design, SlotMatrix
from latecast.models.fitting import fit_models
from latecast.models.settings import Fit
from latecast.models.spark_ml import with_features
from latecast.models.training_data import ROWS_PER_TASK_SETTING, training_data
from latecast.models.trees import LEAF, Nodes, BitmapRouter
from latecast.operators.prepare import training_rows
from tests import by_hand
from tests.helpers import (
    collect_column,
    create_table_df,
    generate_learnable_trips,
    pairwise_auc,
)

# Keep the cardinality low enough that each distinct value gets its own bin.
TRIPS = [
    trip | {"temperature_c": trip.get("temperature_c", 0) // 1}
    for trip in generate_learnable_trips(240)
]
X = by_hand.matrix(TRIPS, TRIPS)
Y = by_hand.get_labels(TRIPS)
CLASS_WEIGHTS = by_hand.balanced_weights(Y)
# Dense encoding of the same rows, for applying trees without Spark. Bin edges are actual data
# values, so subtract an epsilon to keep floating-point error from pushing a value above its edge.
DENSE_MATRIX = SlotMatrix(X.T.copy() - 1e-12, X.shape[1], np.arange(X.shape[1]))

LOGISTIC_SETTINGS = families.LOGISTIC.settings(c=1.0)
RANDOM_FOREST_SETTINGS = families.RANDOM_FOREST.settings(trees=3, max_depth=3)
EXTRA_TREES_SETTINGS = families.EXTRA_TREES.settings(trees=3, max_depth=3)
GRADIENT_BOOSTING_SETTINGS = families.GRADIENT_BOOSTING.settings(
    trees=2, learning_rate=0.1, max_depth=2
)
HISTOGRAM_BOOSTING_SETTINGS = families.HISTOGRAM_BOOSTING.settings(
    trees=2, learning_rate=0.1
)
MODEL_SETTINGS = [
    LOGISTIC_SETTINGS,
    RANDOM_FOREST_SETTINGS,
    EXTRA_TREES_SETTINGS,
    GRADIENT_BOOSTING_SETTINGS,
]


@pytest.fixture(scope="module")
def data(spark):
    with training_data(
        training_rows(create_table_df(spark, "trips", TRIPS).coalesce(2))
    ) as dataset:
        yield dataset


@contextmanager
def tasks_of(spark, rows: int):
    spark.conf.set(ROWS_PER_TASK_SETTING, rows)
    try:
        yield
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)


def fit(data, *settings) -> list:
    specs = [Fit(data.design(), params) for params in settings]
    models = fit_models(data, specs)
    return [models[spec] for spec in specs]


def scores(data, model, rows=None) -> np.ndarray:
    rows = (
        training_rows(create_table_df(data.spark, "trips", TRIPS).coalesce(2))
        if rows is None
        else rows
    )
    return collect_column(
        DelayModel(data.coder, data.design(), model, {}).score(rows), "score"
    )


def coefficients(model) -> np.ndarray:
    return np.append(model.intercept, model.weights)


def get_single_patch_nodes(forest) -> Nodes:
    [patch] = forest.patches.drop("patch").collect()
    return Nodes(*map(np.array, patch))


def test_logistic_regression_matches_reference_coefficients(data):
    c_values = families.LOGISTIC.choices["c"]
    for c, model in zip(
        c_values, fit(data, *families.LOGISTIC.combinations()), strict=True
    ):
        assert coefficients(model) == pytest.approx(
            by_hand.fit_logistic(X, Y, c), abs=1e-4
        )


def test_logistic_regression_matches_reference_above_full_hessian_limit(
    data, monkeypatch
):
    monkeypatch.setattr(logistic, "FULL_CURVATURE_SLOTS", 5)
    [model] = fit(data, families.LOGISTIC.settings(c=0.1))
    assert coefficients(model) == pytest.approx(
        by_hand.fit_logistic(X, Y, 0.1), abs=1e-3
    )


def test_logistic_fits_on_same_fold_standardize_each_column_once(data, monkeypatch):
    designs = [
        data.design(["temperature_c", feature])
        for feature in ("route_id", "wind_speed_kmh")
    ]
    designs.append(data.design())
    requests = [
        logistic._Solver(data, Fit(design, LOGISTIC_SETTINGS)).request()
        for design in designs
    ]
    [batch] = data.coded.toArrow().combine_chunks().to_batches()
    expected = [
        sums
        for request in requests
        for _, sums in logistic._compute_batch_derivatives([request], batch)
    ]
    original_standardised = Design.standardised
    calls = []
    monkeypatch.setattr(
        Design,
        "standardised",
        lambda *args: calls.append(1) or original_standardised(*args),
    )
    actual = dict(logistic._compute_batch_derivatives(requests, batch))
    assert len(calls) == data.design().numeric
    assert all(
        np.array_equal(actual[index], sums) for index, sums in enumerate(expected)
    )


def test_logistic_regression_raises_on_non_convergence(data, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit(data, LOGISTIC_SETTINGS)


def test_logistic_regression_converges_on_separable_rows_with_outliers(spark):
    trips = [
        trip
        | {
            "wind_speed_kmh": (trip["delayed"] - 0.5) * 1.1**index,
            "season": f"{index % 90}",
        }
        for index, trip in enumerate(TRIPS[:120])
    ]
    with training_data(
        training_rows(create_table_df(spark, "trips", trips).coalesce(2))
    ) as data:
        [model] = fit(data, families.LOGISTIC.settings(c=1000.0))
    expected = by_hand.fit_logistic(
        by_hand.matrix(trips, trips), by_hand.get_labels(trips), 1000.0
    )
    assert coefficients(model) == pytest.approx(expected, abs=1e-3)


def test_decision_tree_matches_greedy_gini_reference(data):
    limits = [{"max_depth": 3}, {"max_depth": 3, "min_leaf_rows": 25}, {}]
    *shallow_trees, unbounded_tree = fit(
        data, *(families.DECISION_TREE.settings(**params) for params in limits)
    )
    for tree, min_rows in zip(shallow_trees, (1, 25)):
        actual = scores(data, tree)
        for leaf_rows in by_hand.best_first_leaves(
            X, CLASS_WEIGHTS * Y, CLASS_WEIGHTS, 3, min_rows=min_rows
        ):
            positive_rate = np.average(Y[leaf_rows], weights=CLASS_WEIGHTS[leaf_rows])
            assert actual[leaf_rows] == pytest.approx(positive_rate, abs=1e-5)
    assert scores(data, unbounded_tree) == pytest.approx(Y)


def test_unbounded_tree_isolates_single_row_in_large_table(spark):
    df = spark.range(70_000, numPartitions=2).selectExpr(
        "id AS row_id", "id % 50 AS a", "id DIV 50 % 40 AS b", "id DIV 2000 AS c"
    )
    df = df.selectExpr("*", "int(row_id != 33333) AS delayed")
    with training_data(df, ["a", "b", "c"]) as data:
        [tree] = fit(data, families.DECISION_TREE.settings())
        assert np.array_equal(scores(data, tree, df), np.arange(70_000) != 33_333)


def test_unbounded_extra_trees_reach_pure_leaves_on_high_cardinality_feature(spark):
    df = spark.range(600, numPartitions=2).selectExpr(
        "id AS row_id", "string(id % 300) AS stop", "int(id % 2) AS delayed"
    )
    with training_data(df, ["stop"]) as data:
        [forest] = fit(data, families.EXTRA_TREES.settings(trees=3))
        assert np.array_equal(scores(data, forest, df), np.arange(600) % 2)
    assert get_single_patch_nodes(forest).level.max() >= 150


def test_gradient_boosting_matches_exhaustive_search(data):
    settings = families.GRADIENT_BOOSTING.settings(
        trees=5, learning_rate=0.3, max_depth=2
    )
    [model] = fit(data, settings)
    expected = by_hand.boosted_scores(X, Y, 5, 0.3, second_order=False, max_depth=2)
    assert model.scores(DENSE_MATRIX) == pytest.approx(expected, abs=1e-5)


def test_histogram_boosting_grows_best_first_within_leaf_limits(data):
    [model] = fit(
        data, replace(HISTOGRAM_BOOSTING_SETTINGS, trees=4, learning_rate=0.3, leaves=6)
    )
    limits = {"max_depth": math.inf, "max_leaves": 6, "min_rows": 20}
    expected = by_hand.boosted_scores(X, Y, 4, 0.3, second_order=True, **limits)
    assert model.scores(DENSE_MATRIX) == pytest.approx(expected, abs=1e-5)
    assert np.bincount(model.nodes.tree[model.nodes.left == LEAF]).tolist() == [
        1,
        6,
        6,
        6,
        6,
    ]


def test_leaf_wise_tree_has_no_depth_limit(spark):
    trips = [
        {
            "row_id": 100 * route + index,
            "route_id": f"R{route}",
            "delayed": int(index < route * 7 % 23),
        }
        for route in range(40)
        for index in range(24 + route)
    ]
    df = training_rows(create_table_df(spark, "trips", trips).coalesce(2))
    with training_data(df, ["route_id"]) as data:
        [model] = fit(data, HISTOGRAM_BOOSTING_SETTINGS)
        actual = scores(data, model, df)
    x = by_hand.matrix(trips, trips, ["route_id"])
    y = by_hand.get_labels(trips)
    limits = {"max_depth": math.inf, "max_leaves": 31, "min_rows": 20}
    assert actual == pytest.approx(
        by_hand.boosted_scores(x, y, 2, 0.1, True, **limits), abs=1e-5
    )
    assert model.nodes.level.max() == 30


@pytest.mark.parametrize("rare", [0, 1])
def test_both_boosters_split_on_rare_value(spark, rare):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS row_id",
        f"if(id % 400 = 0, {rare}, {1 - rare}) AS flag",
        "int(id % 400 > 0) AS delayed",
    )
    with training_data(df, ["flag"]) as data:
        for model in fit(data, GRADIENT_BOOSTING_SETTINGS, HISTOGRAM_BOOSTING_SETTINGS):
            actual = scores(data, model, df).reshape(-1, 400)
            assert actual[:, 0].max() < 0.5 < actual[:, 1:].min()


def test_extra_trees_use_all_rows_and_random_thresholds(data):
    [forest] = fit(data, families.EXTRA_TREES.settings(trees=12))
    nodes = get_single_patch_nodes(forest)
    for tree, leaves in enumerate(nodes.route(DENSE_MATRIX, range(12))):
        assert set(leaves) == set(
            np.flatnonzero((nodes.left == LEAF) & (nodes.tree == tree))
        )
        for leaf in set(leaves):
            positive_rate = np.average(
                Y[leaves == leaf], weights=CLASS_WEIGHTS[leaves == leaf]
            )
            assert nodes.value[leaf] == pytest.approx(positive_rate)
        leaf_impurity = 2 * CLASS_WEIGHTS @ (Y - nodes.value[leaves]) ** 2
        assert nodes.gain[nodes.tree == tree].sum() == pytest.approx(
            len(Y) / 2 - leaf_impurity
        )
    thresholds = nodes.threshold[
        (nodes.left != LEAF) & (nodes.slot < data.design().numeric)
    ]
    assert len(set(thresholds)) == len(thresholds) > 50
    assert np.array_equal(scores(data, forest), Y)


def test_thresholds_never_fall_inside_a_bin(data):
    [forest] = fit(data, families.EXTRA_TREES.settings(trees=4, max_depth=5, bins=4))
    nodes = get_single_patch_nodes(forest)
    for leaves in nodes.route(DENSE_MATRIX, range(4)):
        positive_rates = (
            np.bincount(leaves, CLASS_WEIGHTS * Y)[leaves]
            / np.bincount(leaves, CLASS_WEIGHTS)[leaves]
        )
        assert nodes.value[leaves] == pytest.approx(positive_rates)
    assert len(set(nodes.threshold[(nodes.left != LEAF) & (nodes.slot == 0)])) <= 3


def test_random_forest_bootstraps_rows_per_tree(data):
    [forest] = fit(data, families.RANDOM_FOREST.settings(trees=40))
    nodes = get_single_patch_nodes(forest)
    is_correct = nodes.value[nodes.route(DENSE_MATRIX, range(40))] == Y
    # Each tree correctly predicts its in-bag rows (about 63%) and some of its out-of-bag rows.
    assert 0.75 < is_correct.mean() < 0.95 and not is_correct.all(axis=1).any()
    assert len(set(nodes.value[:40])) > 30
    assert nodes.value[:40].mean() == pytest.approx(0.5, abs=0.02)


def test_distinct_row_ids_handle_rows_too_wide_for_one_integer():
    binned = np.tile(255 * np.eye(30, dtype=int), 2)
    row_ids = growing.distinct_row_ids(binned)
    assert len(set(row_ids)) == 30 and np.array_equal(row_ids[:30], row_ids[30:])


def test_bootstrap_counts_are_poisson_distributed_and_use_one_byte_per_row():
    sample_counts = growing.bootstrap_copies(42, 3, np.arange(200_000))
    expected = [math.exp(-1) / math.factorial(count) for count in range(7)]
    assert np.bincount(sample_counts)[:7] / len(sample_counts) == pytest.approx(
        expected, abs=0.003
    )
    assert sample_counts.nbytes == len(sample_counts)


@pytest.mark.parametrize(
    ("small", "large"),
    [
        (
            RANDOM_FOREST_SETTINGS,
            replace(RANDOM_FOREST_SETTINGS, trees=5, max_depth=None),
        ),
        (EXTRA_TREES_SETTINGS, replace(EXTRA_TREES_SETTINGS, trees=5, max_depth=5)),
        (GRADIENT_BOOSTING_SETTINGS, replace(GRADIENT_BOOSTING_SETTINGS, trees=4)),
    ],
)
def test_truncated_model_matches_standalone_fit(data, small, large):
    [standalone], (truncated, _) = fit(data, small), fit(data, small, large)
    assert np.array_equal(scores(data, truncated), scores(data, standalone))
    assert np.array_equal(truncated.gains(X.shape[1]), standalone.gains(X.shape[1]))


def test_models_are_independent_of_row_order_and_partitioning(spark, data):
    reordered_df = training_rows(
        create_table_df(spark, "trips", TRIPS[::-1]).repartition(5)
    )
    with training_data(reordered_df) as reordered_data:
        for first, second in zip(
            fit(data, *MODEL_SETTINGS),
            fit(reordered_data, *MODEL_SETTINGS),
            strict=True,
        ):
            assert scores(data, first) == pytest.approx(
                scores(reordered_data, second), abs=1e-9
            )


def test_distributed_forest_fit_matches_single_task_fit(spark, data):
    settings = [
        families.DECISION_TREE.settings(),
        replace(RANDOM_FOREST_SETTINGS, max_depth=6),
        EXTRA_TREES_SETTINGS,
    ]
    expected = [scores(data, forest) for forest in fit(data, *settings)]
    with tasks_of(spark, 70):
        for forest, expected_scores in zip(fit(data, *settings), expected, strict=True):
            assert forest.top.nodes.level.max() > 1
            assert np.array_equal(scores(data, forest), expected_scores)


@pytest.mark.parametrize("settings", [EXTRA_TREES_SETTINGS, RANDOM_FOREST_SETTINGS])
def test_shallow_forests_avoid_row_shuffle_on_large_table(
    spark, data, settings, tmp_path, capsys
):
    settings = replace(settings, max_depth=8, bins=6)
    [expected] = fit(data, settings)
    with tasks_of(spark, 70):
        [forest] = fit(data, settings)
    assert forest.patches.isEmpty() and forest.top.nodes.level.max() == 8
    assert np.array_equal(forest.gains(X.shape[1]), expected.gains(X.shape[1]))
    DelayModel(data.coder, data.design(), forest, settings.as_text()).save(
        str(tmp_path)
    )
    df = training_rows(create_table_df(spark, "trips", TRIPS))
    scored_df = DelayModel.load(spark, str(tmp_path)).score(df)
    assert np.array_equal(collect_column(scored_df, "score"), scores(data, expected))
    scored_df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_deep_forest_shuffles_rows_to_patches_in_blocks(data, monkeypatch):
    settings = replace(EXTRA_TREES_SETTINGS, max_depth=None, bins=6)
    expected = scores(data, *fit(data, settings))
    original_task_per_group = forests.task_per_group
    row_counts = []

    def spy_task_per_group(rows, group_id, num_groups):
        row_counts.append(rows.count())
        return original_task_per_group(rows, group_id, num_groups)

    monkeypatch.setattr(forests, "task_per_group", spy_task_per_group)
    with tasks_of(data.spark, len(TRIPS)):
        assert np.array_equal(scores(data, *fit(data, settings)), expected)
    assert 0 < max(row_counts) <= 2 * settings.trees


def test_forest_variants_are_scored_with_one_sum_per_depth(data, capsys):
    settings = [
        replace(RANDOM_FOREST_SETTINGS, trees=n, max_depth=d)
        for n in (3, 1, 2)
        for d in (None, 1, 4)
    ]
    [full_forest] = fit(data, settings[0])
    nodes = get_single_patch_nodes(full_forest)
    encoded = data.coded.toArrow().sort_by("key")
    matrix = data.design().encode(encoded)
    with tasks_of(data.spark, 100):
        _, *variants = fit(data, replace(settings[0], trees=4), *settings)
        scored_df = forests.score_forest_variants(
            data.coded, data.design(), variants, data.row_count
        )
    for params, actual in zip(
        settings, np.stack(collect_column(scored_df, "scores", "key")).T, strict=True
    ):
        roots, rows = np.indices((params.trees, matrix.rows)).reshape(2, -1)
        values = nodes.value[nodes.descend(matrix, rows, roots, params.max_depth)]
        assert actual == pytest.approx(
            values.reshape(params.trees, -1).mean(axis=0), abs=1e-12
        )
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "sum_2#" in plan and "sum_3#" not in plan


def test_level_histograms_use_only_nodes_of_same_tree(data, monkeypatch):
    settings = replace(RANDOM_FOREST_SETTINGS, trees=6, max_depth=1)
    [expected] = fit(data, settings)
    original_tally = growing.TreeBuilder.tally

    def tally_single_root(self, leaves, binned, samples):
        if len(leaves.node) != 1:
            raise ValueError("Nodes of other trees")
        return original_tally(self, leaves, binned, samples)

    monkeypatch.setattr(growing.TreeBuilder, "tally", tally_single_root)
    with tasks_of(data.spark, 70):
        [forest] = fit(data, settings)
    assert np.array_equal(forest.gains(X.shape[1]), expected.gains(X.shape[1]))


def test_bitmap_routing_matches_per_row_traversal(data):
    [forest] = fit(data, replace(EXTRA_TREES_SETTINGS, max_depth=None))
    nodes = get_single_patch_nodes(forest)
    large_matrix = SlotMatrix(
        np.tile(DENSE_MATRIX.cells, 70)[:, 3:].copy(), *DENSE_MATRIX[1:]
    )
    router = BitmapRouter(nodes, large_matrix)
    actual = [router.look_up(tree, np.arange(nodes.size)) for tree in range(3)]
    assert np.array_equal(actual, nodes.route(large_matrix, range(3)))


def test_distributed_boosting_is_unaffected_by_cache_eviction(spark, data, monkeypatch):
    expected = fit(data, GRADIENT_BOOSTING_SETTINGS, HISTOGRAM_BOOSTING_SETTINGS)
    original_sum = boosting.sum_per_model
    pass_results = []

    def sum_with_cache_eviction(rows, measure):
        if len(pass_results) % 2:
            spark.catalog.clearCache()
        pass_results.append(original_sum(rows, measure))
        return pass_results[-1]

    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 3)
    monkeypatch.setattr(boosting, "sum_per_model", sum_with_cache_eviction)
    with tasks_of(spark, 70):
        for model, expected_model in zip(
            fit(data, GRADIENT_BOOSTING_SETTINGS, HISTOGRAM_BOOSTING_SETTINGS),
            expected,
            strict=True,
        ):
            assert model.parameters().equals(expected_model.parameters())
    assert len(pass_results[0]) == 2


def test_distributed_boosting_reads_blocks_and_matches_single_task_fit_across_bin_counts(
    data, monkeypatch
):
    settings = [GRADIENT_BOOSTING_SETTINGS, replace(GRADIENT_BOOSTING_SETTINGS, bins=4)]
    expected = fit(data, *settings)
    original_sum = boosting.sum_per_model
    row_counts = []

    def spy_sum_per_model(rows, measure):
        row_counts.append(rows.count())
        return original_sum(rows, measure)

    monkeypatch.setattr(boosting, "sum_per_model", spy_sum_per_model)
    with tasks_of(data.spark, 70):
        for model, expected_model in zip(fit(data, *settings), expected, strict=True):
            assert model.parameters().equals(expected_model.parameters())
    assert 0 < max(row_counts) <= data.coded.rdd.getNumPartitions()


def test_non_root_histogram_pass_scores_only_rows_in_requested_leaves(
    data, monkeypatch
):
    [model] = fit(data, HISTOGRAM_BOOSTING_SETTINGS)
    design = data.design()
    encoded = data.coded.toArrow()
    binned = BinnedRows.of(
        design, data.bins(Fit(design, HISTOGRAM_BOOSTING_SETTINGS)), encoded
    )
    partial_tree = Nodes.leaves(3, 0, [0]).split(np.array([0]), 0, 0.5, 0, [0, 0])
    scored_margins = []
    monkeypatch.setattr(
        boosting,
        "sigmoid",
        lambda margins: scored_margins.extend(margins) or 0 * margins,
    )
    request = boosting._HistogramRequest(model, partial_tree, [2])
    request.histograms(binned, encoded["label"].to_numpy(), np.zeros(binned.rows))
    matrix = design.encode(encoded)
    assert scored_margins == model.margins(matrix)[matrix.cells[0] > 0.5].tolist()
    assert 0 < len(scored_margins) < binned.rows


def test_large_batch_margins_avoid_per_row_traversal(data, monkeypatch):
    [model] = fit(data, GRADIENT_BOOSTING_SETTINGS)
    small_matrix = SlotMatrix(DENSE_MATRIX.cells[:, :9].copy(), *DENSE_MATRIX[1:])
    expected = model.margins(small_matrix)
    monkeypatch.delattr(Nodes, "descend")
    assert np.array_equal(model.margins(DENSE_MATRIX)[:9], expected)


def test_boosting_stages_are_scored_incrementally(data, monkeypatch):
    settings = [
        replace(GRADIENT_BOOSTING_SETTINGS, learning_rate=r, trees=n)
        for r in (0.1, 0.3)
        for n in (1, 3, 4)
    ]
    settings += [
        replace(GRADIENT_BOOSTING_SETTINGS, trees=5),
        replace(GRADIENT_BOOSTING_SETTINGS, trees=2),
    ]
    models = fit(data, *settings)
    design = data.design()
    [batch] = data.coded.toArrow().combine_chunks().to_batches()
    expected = [model.scores(design.encode(batch)) for model in models]
    original_margins = boosting.BoostedTrees.margins
    tree_counts = []

    def spy_margins(self, *args):
        tree_counts.append(np.count_nonzero(self.nodes.level == 0))
        return original_margins(self, *args)

    monkeypatch.setattr(boosting.BoostedTrees, "margins", spy_margins)
    indexed_models = [
        evaluation._IndexedModel(index, design, model)
        for index, model in enumerate(models)
    ]
    _, scorer = evaluation._build_small_model_scorer(data.coded, indexed_models)
    assert np.array_equal([result.scores for result in scorer(batch)], expected)
    assert tree_counts == [2, 2, 1, 2, 2, 1, 6, 3]


def test_training_scan_prunes_columns_and_pushes_down_fold_filter(spark, capsys):
    df = training_rows(create_table_df(spark, "trips", TRIPS)).selectExpr(
        "*", "int(row_id % 3) AS fold"
    )
    with training_data(df, folds=3) as data:
        data.training_rows([data.design(["route_id"], fold=1)]).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<x10:int,label:int,fold:int>" in plan
    assert "Not(EqualTo(fold,1))" in plan and "Exchange" not in plan


def test_spark_ml_vectors_are_built_without_python_udfs(data, capsys):
    vectors_df = with_features(data.coded, data.design()).select("features")
    actual = [row.features.toArray().round(9).tolist() for row in vectors_df.collect()]
    assert np.array(sorted(actual)) == pytest.approx(
        np.array(sorted(X.round(9).tolist()))
    )
    vectors_df.explain()
    assert "Arrow" not in capsys.readouterr().out


@pytest.mark.parametrize("large", [False, True])
def test_evaluation_metrics_are_exact(data, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    settings = [
        families.MOST_FREQUENT.settings(),
        LOGISTIC_SETTINGS,
        EXTRA_TREES_SETTINGS,
        replace(EXTRA_TREES_SETTINGS, trees=2),
    ]
    models = fit_models(data, [Fit(data.design(), params) for params in settings])
    results = evaluation.evaluate(data.coded, models, data.row_count)
    losses = evaluation.log_loss(evaluation.predict(data.coded, models, data.row_count))
    for index, (spec, model) in enumerate(models.items()):
        y_score = scores(data, model)
        result = results[spec]
        counts = np.bincount(2 * Y + (y_score > 0.5), minlength=4)
        assert [result.tn, result.fp, result.fn, result.tp] == counts.tolist()
        assert result.roc_auc == pytest.approx(pairwise_auc(Y, y_score), abs=1e-12)
        assert losses[index] == pytest.approx(
            -np.log(abs(1 - Y - y_score).clip(1e-15)).mean()
        )


@pytest.mark.parametrize(
    ("family", "values"),
    [
        (families.LOGISTIC, {}),
        (families.LOGISTIC, {"c": 0}),
        (families.LOGISTIC, {"c": 1, "min_leaf_rows": 5}),
        (families.DECISION_TREE, {"trees": 5}),
        (families.RANDOM_FOREST, {"max_depth": 4}),
        (families.GRADIENT_BOOSTING, {"trees": 5, "learning_rate": 0.1}),
    ],
)
def test_rejects_invalid_hyperparameters(family, values):
    with pytest.raises(ValueError):
        family.settings(**values)
