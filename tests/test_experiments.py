"""End-to-end experiment tests, using a minimal parameter grid for every model family."""

import csv
import inspect
import json
import logging
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from latecast.columns import FEATURE_SETS
from latecast.models import families
from latecast.models.delay_model import DelayModel
from latecast.models.grid import Grid
from latecast.operators.prepare import training_rows
from latecast.operators.splits import with_holdout_and_folds
from latecast.plans import monitoring
from tests import by_hand
from tests.helpers import (
    add_table_file,
    create_table_df,
    generate_learnable_trips,
    pairwise_auc,
)

TRIPS = [*generate_learnable_trips(401), {"row_id": -1}, {"row_id": -2, "delayed": 9}]
_TINY = {"c": (1.0,), "max_depth": (2,), "trees": (2,), "learning_rate": (0.1,)}
TINY_GRID = Grid(
    tuple(
        replace(f, choices={name: _TINY[name] for name in f.choices})
        for f in families.FAMILIES
    ),
    smaller_selections=False,
)
LINEAR_GRID = Grid((*families.BASELINES, families.LOGISTIC))


@pytest.fixture(scope="module")
def trips(spark):
    return create_table_df(spark, "trips", TRIPS).coalesce(2)


def read_report(output_dir: Path, mode: str, name: str) -> list[dict]:
    [file] = output_dir.glob(f"{mode}/reports/*/{name}/*.csv")
    return list(csv.DictReader(file.read_text().splitlines()))


def compute_holdout_auc(spark, trips, model_dir: Path) -> float:
    holdout_df = with_holdout_and_folds(training_rows(trips)).filter("split = 'test'")
    model = DelayModel.load(spark, str(model_dir))
    scored_df = model.score(
        holdout_df.select("row_id", "delayed", *model.coder.kinds.in_slot_order)
    )
    return pairwise_auc(*zip(*scored_df.select("delayed", "score").collect()))


def make_csv_delivery(
    file_id: int, month: int, columns: list, trips: list, extra_line: str = ""
) -> dict:
    """Build a record for a synthetic CSV file received at the start of the given month."""
    lines = [",".join(str(trip.get(name, "")) for name in columns) for trip in trips]
    return {
        "file_id": file_id,
        "received_at": datetime(2025, month, 1, tzinfo=timezone.utc),
        "csv_text": "\n".join([",".join(columns), *lines, extra_line]),
    }


def test_monitoring_evaluates_saved_model_per_month(spark, tmp_path, caplog):
    columns, new_trips = [
        *FEATURE_SETS["all_features"],
        "delayed",
    ], generate_learnable_trips(160, seed=3)
    new_trips = [{name: v for name, v in trip.items() if v != ""} for trip in new_trips]
    flipped_label_trips = [
        trip | {"delayed": 1 - trip["delayed"]} for trip in new_trips[100:]
    ]
    trips_by_month = {
        "2025-01": new_trips[:100] + new_trips[:10],
        "2025-02": flipped_label_trips,
    }
    files = [
        make_csv_delivery(1, 1, columns, new_trips[:100], "cut,short"),
        make_csv_delivery(2, 1, columns[::-1], new_trips[:10]),
        make_csv_delivery(3, 2, columns, flipped_label_trips),
        make_csv_delivery(4, 3, columns[:-1], new_trips),
    ]
    add_table_file(tmp_path, "trips", TRIPS)
    metrics_df = monitoring.saved_model_monitoring(
        spark, add_table_file(tmp_path, "trip_files", files)
    )
    rows = metrics_df.sort("received_month").collect()
    for row, (month, trips) in zip(rows, trips_by_month.items(), strict=True):
        scores = by_hand.logistic_scores(TRIPS[:401], trips)
        labels = by_hand.get_labels(trips)
        assert row.received_month == month
        assert (row.trip_count, row.delayed_count) == (len(trips), sum(labels))
        assert (row.tp, row.fp) == (
            sum(scores[labels == 1] > 0.5),
            sum(scores[labels == 0] > 0.5),
        )
        assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores))
    assert [(row.file_count, row.roc_auc_passed) for row in rows] == [
        (2, True),
        (1, False),
    ]
    assert "ROC AUC below threshold of 0.6 for 1 month(s)" in caplog.text
