import random

from pyspark.sql.functions import col, floor, lit, spark_partition_id

from latecast.llm.components import connected_components
from latecast.llm.skew import replicate_to_tiles, salted_join, with_group_summary
from latecast.llm.staging import staging
from latecast.session import create_local_df
from latecast.sources.storage import exists
from tests.llm.helpers import reference_connected_components


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark,
):
    rng = random.Random(3)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (7, 7),
        (500, 500),
    ]
    edges_df = create_local_df(spark, [*edges, *edges[:5], (3, None)], "a long, b long")
    with staging(spark, "test") as store:
        components_df = connected_components(edges_df, store)
        actual = dict(components_df.collect())
        staged_files = components_df.inputFiles()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
    assert staged_files and not any(exists(spark, file) for file in staged_files)


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = session.range(5, 4005).withColumn("key", floor(col("id") / 10_000))
    summary_df = with_group_summary(skewed_df, ["key"], "id")
    assert summary_df.select("first", "size").distinct().collect() == [(5, 4000)]
    for result_df in (
        summary_df,
        salted_join(skewed_df, session.range(1).toDF("key"), "key", "id"),
    ):
        partition_sizes = [
            row["count"]
            for row in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1400


def test_each_slice_pair_is_assigned_to_exactly_one_tile(spark):
    tile_rows = replicate_to_tiles(spark.range(4), col("id"), lit(4)).collect()
    pairs = [
        (left.id, right.id)
        for left in tile_rows
        for right in tile_rows
        if left.held
        and right.probe
        and (left.low, left.high) == (right.low, right.high)
    ]
    assert sorted(pairs) == [(low, high) for low in range(4) for high in range(low, 4)]
