"""Tests for output storage: safe overwrites, idempotent merges and atomic commits."""

import csv
import json
from types import SimpleNamespace

import pytest
from latecast.plans import features, history, searches
from latecast.session import create_local_df
from latecast.sources import outputs
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.outputs import VersionedFolder, publish_table, read_published
from latecast.sources.storage import get_shared_folder

ENTRIES_SCHEMA = "key string, version int, value string"


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that calls a function and interrupts it before it writes its first commit marker."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def call_and_interrupt(func, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(outputs, "write_text", raise_interrupt)
            func(*args)

    return call_and_interrupt


def test_interrupted_write_preserves_previous_version(
    spark, tmp_path, stop_before_commit
):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish_table(spark.range(3), str(tmp_path))
    stop_before_commit(publish_table, spark.range(4), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 3
    publish_table(spark.range(5), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 5


def test_merge_keeps_latest_row_per_key(spark, tmp_path, stop_before_commit):
    batches = [
        [("a", 2, "new"), ("b", 1, "kept"), ("a", 2, "new")],
        [("a", 1, "late"), ("c", 1, "old")],
        [],
        [("c", 2, None)],
        [("c", 2, None)],
    ]
    schema = create_local_df(spark, [], ENTRIES_SCHEMA).schema
    table = KeyedTable(
        VersionedFolder(spark, str(tmp_path)), schema, ["key"], ["version"], 3
    )
    assert table.read().isEmpty()
    for batch in batches:
        table.merge(create_local_df(spark, batch, ENTRIES_SCHEMA))
    stop_before_commit(
        table.merge, create_local_df(spark, [("a", 3, "lost")], ENTRIES_SCHEMA)
    )
    assert sorted(table.read().collect()) == [
        ("a", 2, "new"),
        ("b", 1, "kept"),
        ("c", 2, None),
    ]
    assert len(list(tmp_path.glob("*/snapshot"))) == 1


def test_compaction_rewrites_only_modified_key_ranges(spark, tmp_path, capsys):
    folder = VersionedFolder(spark, str(tmp_path))
    schema = create_local_df(spark, [], ENTRIES_SCHEMA).schema
    table = KeyedTable(
        folder, schema, ["key"], ["version"], 2, key_range="left(key, 1)"
    )
    table.merge(
        create_local_df(spark, [("a1", 1, "idle"), ("b1", 1, "busy")], ENTRIES_SCHEMA)
    )
    for version in (2, 3):
        table.merge(create_local_df(spark, [("b1", version, "busy")], ENTRIES_SCHEMA))
    assert sorted(table.read().collect()) == [("a1", 1, "idle"), ("b1", 3, "busy")]
    [snapshot_path] = tmp_path.glob("*/snapshot")
    assert [row.key for row in spark.read.parquet(str(snapshot_path)).collect()] == [
        "b1"
    ]
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_table_written_without_key_ranges_supports_read_and_merge(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for subdir, row in [("snapshot", ("a", 1, "old")), ("changes", ("a", 2, "new"))]:
        with folder.new_version() as version_path:
            create_local_df(spark, [row], ENTRIES_SCHEMA).write.parquet(
                f"{version_path}/{subdir}"
            )
    table = KeyedTable(
        folder, create_local_df(spark, [], ENTRIES_SCHEMA).schema, ["key"], ["version"]
    )
    assert table.read().collect() == [("a", 2, "new")]
    table.merge(create_local_df(spark, [("b", 1, "added")], ENTRIES_SCHEMA))
    assert sorted(table.read().collect()) == [("a", 2, "new"), ("b", 1, "added")]


def test_listing_versions_checks_only_one_commit_marker(spark, tmp_path, monkeypatch):
    folder = VersionedFolder(spark, str(tmp_path))
    checked_markers = []
    for uncommitted_version in ("v00000001", "v00000005"):
        (tmp_path / uncommitted_version).mkdir()
        for _ in range(3):
            with folder.new_version():
                pass
    monkeypatch.setattr(
        outputs, "exists", lambda _, marker: checked_markers.append(marker) or True
    )
    assert [int(path[-1]) for path in folder.versions()] == [8, 7, 6, 4, 3, 2]
    assert len(checked_markers) == 1


def test_history_upsert_is_idempotent_across_batch_counts(spark, small_dir, tmp_path):
    initial_rows = set(
        history.run_history_upsert(spark, small_dir, str(tmp_path)).collect()
    )
    replayed_rows = history.run_history_upsert(
        spark, small_dir, str(tmp_path), batches=3
    ).collect()
    assert (
        len(replayed_rows) == len(initial_rows) and set(replayed_rows) == initial_rows
    )


def test_ablation_ranking_is_written_in_rank_order(spark, small_dir, tmp_path):
    ranking_df = searches.ablation_ranking(spark, small_dir, str(tmp_path)).sort(
        "experiment_id", "rank"
    )
    files = sorted(tmp_path.glob("*/*.csv"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [
        (int(r["rank"]), r["model_name"], json.loads(r["features"])) for r in csv_rows
    ] == (ranking_df.select("rank", "model_name", "features").collect())


def test_restart_plan_publishes_only_unfinished_fits(spark, awkward_dir, tmp_path):
    fits = searches.search_restart_plan(spark, awkward_dir, str(tmp_path)).collect()
    assert {fit.fit_state for fit in fits} == {"done", "partial", "missing"}
    published_fits = read_published(spark, str(tmp_path)).collect()
    assert sorted(published_fits) == sorted(
        fit for fit in fits if fit.fit_state != "done"
    )


def test_preprocessing_summaries_include_step_names(spark, awkward_dir, tmp_path):
    features.preprocessing_summary(spark, awkward_dir, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert len(lines) == 4
    assert all(
        step in line for line in lines for step in ("median", "scale", "one-hot")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
