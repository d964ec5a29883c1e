"""Tests for streaming jobs: restarts, late and duplicate rows, and replay of the last micro-batch."""

from pathlib import Path

import pytest
from latecast.streaming import jobs, jobs_sql
from tests import awkward_tables, by_hand
from tests.helpers import add_table_file, assert_same_rows, collect_dicts, run_sql

TABLES = awkward_tables.generate_tables()


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_incrementally_with_replay(spark, job, table_name: str, data_dir: Path):
    """Run a job on half of a table, then add the rest and restart it so the first batch is replayed."""
    add_table_file(data_dir, table_name, TABLES[table_name][::2])
    job(spark, str(data_dir), f"{data_dir}/out")
    delete_last_checkpoint_commit(data_dir / "out")
    add_table_file(data_dir, table_name, TABLES[table_name][1::2])
    return job(spark, str(data_dir), f"{data_dir}/out")


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.stream_csv_ingest, "trip_files", jobs_sql.TRAINING_ROWS),
        (
            jobs.stream_prepare_pending_trips,
            "pending_trips",
            jobs_sql.PREPARED_MESSAGES,
        ),
        (jobs.stream_daily_class_balance, "trips", jobs_sql.DAILY_BALANCE),
        (jobs.stream_holdout_quality, "holdout_predictions", jobs_sql.HOLDOUT_QUALITY),
        (jobs.stream_resource_windows, "resource_samples", jobs_sql.LOAD_PER_MINUTE),
    ],
    ids=["csv", "forecasts", "balance", "quality", "load"],
)
def test_resumed_stream_matches_batch_query(spark, tmp_path, job, table, sql):
    result = run_incrementally_with_replay(spark, job, table, tmp_path).toArrow()
    assert_same_rows(result, run_sql(sql, str(tmp_path)))
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/out").toArrow(), result)


def test_each_trip_keeps_score_of_latest_forecast(spark, tmp_path):
    add_table_file(tmp_path, "trips", TABLES["trips"])
    scores_df = run_incrementally_with_replay(
        spark, jobs.stream_latest_trip_scores, "pending_trips", tmp_path
    )

    sorted_messages = sorted(
        TABLES["pending_trips"], key=lambda m: (m["issued_at"], m["message_id"])
    )
    latest_messages = [
        *{m["trip_id"]: m for m in sorted_messages if m["trip_id"] is not None}.values()
    ]
    training_rows = [trip for trip in TABLES["trips"] if trip["delayed"] in (0, 1)]
    expected = {
        (message["trip_id"], message["message_id"]): score
        for message, score in zip(
            latest_messages,
            by_hand.logistic_scores(training_rows, latest_messages),
            strict=True,
        )
    }
    actual = {
        (row["trip_id"], row["message_id"]): row["score"]
        for row in collect_dicts(scores_df)
    }
    assert actual == pytest.approx(expected, abs=1e-4)
    assert len(list(tmp_path.glob("out/model/v*"))) == 1
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/without_trip_id/*/changes/*/*.parquet"
    )
    assert {row.message_id for row in quarantined_df.collect()} == {
        message["message_id"]
        for message in sorted_messages
        if message["trip_id"] is None
    }


def test_stream_preserves_session_config_and_fails_on_missing_input(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.stream_daily_class_balance(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_daily_class_balance(spark, str(tmp_path))
