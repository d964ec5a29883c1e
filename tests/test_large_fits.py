"""Tests that training on data too large for one task avoids redundant work and yields the same models."""

from dataclasses import replace

import numpy as np
import pytest

from latecast.columns import NO_FOLD
from latecast.models import boosting, families, forests
from latecast.models.blocks import BinnedRows, RowCodec, decode_blocks, cached_blocks
from latecast.models.delay_model import DelayModel
from latecast.models.evaluation import evaluate
from latecast.models.fitting import fit_models
from latecast.models.growing import Samples, bootstrap_copies
from latecast.models.passes import sum_per_model
from latecast.models.settings import Fit
from latecast.models.training_data import training_data
from tests.helpers import collect_column
from tests.test_learners import (
    GRADIENT_BOOSTING_SETTINGS,
    HISTOGRAM_BOOSTING_SETTINGS,
    tasks_of,
)

NUM_ROWS = 3000
NARROW_FEATURES = ["load", "line"]
DEEP_TREE_SETTINGS = [
    families.DECISION_TREE.settings(),
    families.RANDOM_FOREST.settings(trees=9),
    families.EXTRA_TREES.settings(trees=9, bins=4, min_leaf_rows=30),
]


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic trips with nulls and a `load` value that appears in only one fold."""
    return spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "id AS row_id",
        "CASE WHEN id = 4 THEN 2.5d WHEN id % 17 > 0 THEN pmod(hash(id, 1), 6) END AS load",
        "if(id % 19 > 0, string(pmod(hash(id, 2), 4)), NULL) AS line",
        "pmod(hash(id, 3), 200) AS wind",
        "int(pmod(hash(id, 4), 500) < pmod(hash(id, 3), 200) + 50 * pmod(hash(id, 1), 6)) delayed",
        "int(id DIV 1500) AS fold",
    )


@pytest.fixture(scope="module")
def data(rows):
    with training_data(rows, [*NARROW_FEATURES, "wind"], folds=2) as prepared_data:
        yield prepared_data


def assert_same_trees(actual: dict, expected: dict) -> None:
    assert list(actual) == list(expected)
    assert all(
        actual[spec].parameters().equals(expected[spec].parameters())
        for spec in expected
    )


def test_sums_over_many_partitions_are_exact(spark):
    vectors = np.random.default_rng(0).integers(0, 9, (7, 20_000)).astype(float)
    df = spark.range(7, numPartitions=7)
    sums = sum_per_model(df, lambda batch: [(3, vectors[batch["id"][0].as_py()])])
    assert np.array_equal(sums[3], vectors.sum(axis=0))


@pytest.mark.parametrize(("designs_per_pass", "fits_per_pass"), [(9, 12), (2, 4)])
def test_boosting_passes_are_shared_across_fold_designs(
    data, monkeypatch, designs_per_pass, fits_per_pass
):
    designs = [
        data.design(fold=fold, best=k)
        for fold in (*data.folds, NO_FOLD)
        for k in (None, 3)
    ]
    specs = [
        Fit(design, settings)
        for settings in (GRADIENT_BOOSTING_SETTINGS, HISTOGRAM_BOOSTING_SETTINGS)
        for design in designs
    ]
    expected, fit_counts = fit_models(data, specs), []

    def spy_sum_per_model(rows, batch_fn):
        sums = sum_per_model(rows, batch_fn)
        fit_counts.append(len(sums))
        return sums

    monkeypatch.setattr(boosting, "sum_per_model", spy_sum_per_model)
    monkeypatch.setattr(boosting, "DESIGNS_PER_PASS", designs_per_pass, raising=False)
    with tasks_of(data.spark, 300):
        actual = fit_models(data, specs)
    assert max(fit_counts) == fits_per_pass
    assert_same_trees(actual, expected)


def test_narrow_design_is_boosted_from_counts_without_per_level_passes(
    data, monkeypatch
):
    designs = [
        data.design(NARROW_FEATURES),
        data.design(NARROW_FEATURES, 0, best=3),
        data.design(["line"], 1),
    ]
    specs = [
        Fit(design, settings)
        for design in designs
        for settings in (GRADIENT_BOOSTING_SETTINGS, HISTOGRAM_BOOSTING_SETTINGS)
    ]
    expected = fit_models(data, specs)
    monkeypatch.delattr(boosting, "sum_per_model")
    with tasks_of(data.spark, 300):
        assert_same_trees(fit_models(data, specs), expected)


@pytest.mark.parametrize("settings", DEEP_TREE_SETTINGS)
def test_narrow_forest_is_validated_without_shuffling_duplicate_rows(
    data, monkeypatch, settings
):
    specs = [
        Fit(data.design(NARROW_FEATURES, 0), settings),
        Fit(data.design(NARROW_FEATURES, 1, best=3), settings),
    ]
    expected = evaluate(data.coded, fit_models(data, specs, lasting=False), NUM_ROWS)
    original_send = forests._send_to_patches
    sent_row_counts = []

    def spy_send_to_patches(rows, *args):
        sent_row_counts.append(rows.count())
        return original_send(rows, *args)

    monkeypatch.setattr(forests, "_send_to_patches", spy_send_to_patches)
    with tasks_of(data.spark, 300):
        models = fit_models(data, specs, lasting=False)
    with tasks_of(data.spark, 300 if settings.trees else 20):
        assert evaluate(data.coded, models, NUM_ROWS) == expected
    assert 0 < max(sent_row_counts) <= 40


def test_forest_fit_on_aggregated_rows_scores_the_same_after_saving(
    data, rows, tmp_path
):
    spec = Fit(data.design(NARROW_FEATURES), families.RANDOM_FOREST.settings(trees=9))
    unseen_df = rows.withColumn("load", rows.load + rows.row_id % 5 / 5)

    def fit_delay_model() -> DelayModel:
        forest = fit_models(data, [spec])[spec]
        return DelayModel(data.coder, spec.design, forest, spec.settings.as_text())

    baseline_model = fit_delay_model()
    with tasks_of(data.spark, 300):
        aggregated_model = fit_delay_model()
    assert aggregated_model.model.top.nodes.size == spec.settings.trees
    assert np.array_equal(
        *(
            delay_model.model.gains(spec.design.width)
            for delay_model in (baseline_model, aggregated_model)
        )
    )
    aggregated_model.save(str(tmp_path))
    expected = collect_column(baseline_model.score(unseen_df), "score")
    for model in (aggregated_model, DelayModel.load(data.spark, str(tmp_path))):
        assert np.array_equal(collect_column(model.score(unseen_df), "score"), expected)


@pytest.mark.parametrize(
    ("family", "row_bytes"), [(families.EXTRA_TREES, 4), (families.RANDOM_FOREST, 12)]
)
def test_tree_receives_only_sampled_rows_and_keys_only_when_bootstrapping(
    data, family, row_bytes
):
    spec = Fit(data.design(), family.settings(trees=1))
    with tasks_of(data.spark, 1000):
        forest = fit_models(data, [spec], lasting=False)[spec]
    num_sampled = np.count_nonzero(
        bootstrap_copies(data.coder.seed, 0, collect_column(data.coded, "key", "x0"))
    )
    expected_row_count = num_sampled if family is families.RANDOM_FOREST else NUM_ROWS
    assert (
        sum(len(record.rows) for record in forest.ungrown.table.collect())
        == expected_row_count * row_bytes
    )


@pytest.mark.parametrize(("stops", "bin_bytes"), [(255, 1), (256, 2)])
def test_cached_bins_use_smallest_sufficient_byte_width(spark, stops, bin_bytes):
    # Synthetic trips where the second fold contains a stop that is absent from the first.
    trips_df = spark.range(600, numPartitions=1).selectExpr(
        "id AS row_id",
        "id % 200 AS wind",
        f"string(if(id = 599, -1, id % {stops})) AS stop",
        "int(id % 2) AS delayed",
        "int(id DIV 300) AS fold",
    )
    with training_data(trips_df, ["wind", "stop"], folds=2) as data:
        spec = Fit(data.design(fold=1), GRADIENT_BOOSTING_SETTINGS)
        design = replace(spec.design, fold=NO_FOLD)
        bins = data.bins(spec)
        expected = BinnedRows.of(design, bins, data.coded.toArrow()).cells
        with cached_blocks(
            data.coded, [RowCodec(design, bins)], forests._extract_keys
        ) as blocks_df:
            [batch] = blocks_df.toArrow().to_batches()
    [block] = decode_blocks(batch, [RowCodec(design, bins)])
    assert np.array_equal(block.binned.cells, expected) and expected.max() == len(
        bins.slot
    )
    assert len(batch["binned"][0].as_py()) == expected.size * bin_bytes


def test_sample_weight_can_exceed_32_bits():
    samples = Samples(np.array([0]), np.array([0]), np.array([2**33 + 1]))
    assert samples.by_node(1).code.tolist() == [2**33 + 1]
