import random
from collections import Counter, defaultdict, namedtuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from latecast.llm import jobs
from latecast.llm.mixing import MixtureConfig, mix_sources, plan_mixture, settle_node
from latecast.session import create_local_df
from tests.helpers import collect_dicts

SCHEMA = "doc_id long, text string, source string"
Share = namedtuple("Share", "source_number node id size repeats due")


def assert_near_targets(plan: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        sizes, target = [row["size"] for row in rows], rows[0]["target"]
        assert rows[0]["source_size"] == sum(sizes)
        assert abs(sum(row["taken"] for row in rows) - target) <= max(sizes) / 2 + 1e-6
        assert all(row["taken"] == row["copies"] * row["size"] for row in rows)
        assert all(
            abs(row["copies"] - target / sum(sizes)) < 1 for row in rows if row["size"]
        )


def test_source_shortfall_is_redistributed_by_weight():
    # "Z" is allocated 500 of 1,500 words but capped at 20. Its shortfall pushes null over its 600 cap too.
    sizes = {None: 300, "é": 290, "a": 400, "Z": 10}
    targets = jobs.TRAINING_MIXTURE.targets(sizes)
    assert targets == {"Z": 20, "a": 300, "é": 580, None: 600}
    assert MixtureConfig({"a": 1}, volume=5).targets(sizes) == {
        "Z": 0,
        "a": 800,
        "é": 0,
        None: 0,
    }
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1}).targets(sizes)


def test_settle_node_preserves_total_and_inclusion_probabilities():
    probabilities = {10: 0.2, 3: 0.9, 50: 0.5, 7: 0.35, 20: 0.0}
    shares = [
        Share(0, 0, size, size, 1, size * probability)
        for size, probability in probabilities.items()
    ]
    inclusion_rates = Counter()
    for seed in range(3000):
        rounded_shares = list(settle_node(str(seed), iter(shares)))
        assert sum(share.due for share in rounded_shares) == pytest.approx(
            sum(s.due for s in shares)
        )
        assert (
            len(rounded_shares) == 5
            and sum(0 < share.due < share.size for share in rounded_shares) <= 1
        )
        inclusion_rates.update(
            {share.id: share.due / share.size / 3000 for share in rounded_shares}
        )
    assert dict(inclusion_rates) == pytest.approx(probabilities, abs=0.03)


def test_deep_tree_with_edge_case_rows_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(8)
    sources = ["hot", "hot", "hot", "b", "", None]
    rows = [
        (doc_id, "w " * rng.randrange(1, 40), rng.choice(sources))
        for doc_id in range(200)
    ]
    rows += [
        (300, None, "b"),
        (301, " \n", "silent"),
        (None, "no id", "b"),
        (None, "none", "b"),
    ]
    rows += [(302, "twice", "hot")] * 2 + [(303, "w\t" * 100_000, "unweighted")]
    documents_df = create_local_df(spark, rows, SCHEMA).withColumns(
        {"size": lit(0), "copies": lit(9)}
    )
    config = MixtureConfig(
        {"hot": 4, "b": 1, "": 2, None: 2, "silent": 1}, 0.04, node_documents=5
    )
    plan = collect_dicts(plan_mixture(documents_df, config))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    )
    assert_near_targets(plan)
    assert {row["copies"] for row in plan} == {0, 1, 2}

    mixed_df = mix_sources(documents_df.repartition(3), config)
    assert mixed_df.columns == documents_df.columns
    planned_counts = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_large_duplicate_group_is_split_to_meet_target(spark):
    duplicates_df = spark.range(10_000, numPartitions=4).selectExpr(
        "bigint(NULL) AS doc_id", "'one two' AS text", "'hot' AS source", "id AS rank"
    )
    documents_df = duplicates_df.union(
        create_local_df(spark, [(0, "a b", "hot", -1)], f"{SCHEMA}, rank long")
    )
    for volume, expected_copies in ((1.45, {1, 2}), (0.3, {0, 1})):
        config = MixtureConfig({"hot": 1}, volume)
        plan = collect_dicts(plan_mixture(documents_df, config))
        assert (
            len(plan) == 10_001 and {row["copies"] for row in plan} == expected_copies
        )
        assert sum(row["taken"] for row in plan) == pytest.approx(
            volume * 20_002, abs=1
        )
        copies_by_rank = Counter(
            row["rank"] for row in collect_dicts(mix_sources(documents_df, config))
        )
        assert Counter(copies_by_rank.values()) == Counter(
            row["copies"] for row in plan if row["copies"]
        )


def test_job_targets_one_and_a_half_times_corpus_size(spark, medium_dir):
    plan = collect_dicts(jobs.plan_source_mixture(spark, medium_dir))
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in documents}
    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert_near_targets(plan)


def test_raises_when_max_sources_is_exceeded(spark):
    documents_df = create_local_df(
        spark, [(doc_id, "w", str(doc_id)) for doc_id in range(3)], SCHEMA
    )
    with pytest.raises(ValueError, match="max_sources"):
        plan_mixture(documents_df, MixtureConfig({}, max_sources=2))
