"""Test approximate statistics and bin edges, which have no exact SQL reference."""

import numpy as np
import pytest

from latecast.columns import FEATURES, FeatureKinds
from latecast.operators.encoding import Vocabulary
from latecast.operators.profiling import estimate_slot_counts
from latecast.operators.statistics import ValueCounts
from latecast.plans import exploration
from latecast.sources.tables import read_table
from tests import by_hand
from tests.helpers import collect_dicts


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_medians_are_within_rank_error(spark, data_dir):
    trips = collect_dicts(
        read_table(spark, data_dir, "trips").filter("delayed IN (0, 1)")
    )
    estimates = exploration.approx_numeric_medians(spark, data_dir).collect()
    assert len(estimates) == 9
    for feature, valid_count, median in estimates:
        values = np.array([by_hand.number(trip, feature) for trip in trips])
        assert valid_count == np.isfinite(values).sum()
        assert (median is None) == (valid_count == 0)
        if valid_count:
            assert (
                max((values < median).sum(), (values > median).sum())
                <= 0.501 * valid_count + 1
            )


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    trips = collect_dicts(read_table(spark, data_dir, "trips"))
    estimates = exploration.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 12
    for name, is_feature, null_count, cardinality in estimates:
        assert is_feature == (name in FEATURES)
        assert null_count == sum(trip[name] is None for trip in trips)
        assert cardinality == pytest.approx(
            len({by_hand.category(t, name) for t in trips}), rel=0.05
        )


def test_approx_cardinality_ignores_duplicates_and_row_order(spark, medium_dir):
    trips_df = read_table(spark, medium_dir, "trips")
    columns = ["trip_id", "scheduled_arrival"]
    expected = estimate_slot_counts(trips_df, columns).drop("null_count").collect()
    for variant_df in (
        trips_df.union(trips_df).repartition(7),
        trips_df.sortWithinPartitions("route_id"),
    ):
        assert (
            estimate_slot_counts(variant_df, columns).drop("null_count").collect()
            == expected
        )


@pytest.mark.parametrize("large", [False, True])
def test_quantile_bin_edges_stay_distinct_with_tied_values(spark, large, request):
    if large:
        request.getfixturevalue("nothing_is_small")
    columns = ["id AS x", "greatest(id, 900) AS y", "least(id, 4) AS z", "1 AS delayed"]
    df = spark.range(1, 1001).selectExpr(*columns)
    edges = sorted(
        ValueCounts.of(df, FeatureKinds(("x", "y", "z"))).bin_edges(4).collect()
    )
    edges_by_column = [
        [row.value for row in edges if row.position == position]
        for position in range(3)
    ]
    assert edges_by_column == [[250, 500, 750], [900, 934, 967], [1, 2, 3]]


def test_stddev_is_numerically_stable_for_large_values(spark):
    df = spark.range(1000).selectExpr("1e12 + id % 4 AS x", "int(id % 2) AS delayed")
    stats = ValueCounts.of(df, FeatureKinds(("x",))).numeric_statistics().first()
    assert (stats["median"], stats["std"]) == (
        1e12 + 1.5,
        pytest.approx(np.std([0, 1, 2, 3])),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_vocabulary_lookup_handles_frequent_rare_and_unseen_categories(spark):
    stop_expr = "if(id % 3 = 0, 'hub', concat('stop ', id)) AS stop"
    df = spark.range(300).selectExpr("id", stop_expr, "1 AS delayed")
    train_df = df.filter("id < 200")
    vocabulary = Vocabulary.fit(ValueCounts.of(train_df, FeatureKinds((), ("stop",))))
    assert not vocabulary.listed

    encoded_df, [code_col] = vocabulary.look_up(df, ["stop"], "id")
    categories = sorted({row.stop for row in train_df.collect()})
    expected_codes = {category: code for code, category in enumerate(categories)}
    actual = encoded_df.select("stop", code_col).collect()
    assert len(actual) == 300
    assert all(code == expected_codes.get(category) for category, code in actual)
