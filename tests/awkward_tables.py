"""Small versions of all eleven tables, with far more ties, duplicates and edge cases than real data.

All data here is synthetic, including the malformed CSV text.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

from latecast.columns import FEATURE_SETS, FEATURES
from tests.helpers import add_table_file

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
NOT_FINITE = [None, math.nan, math.inf, -math.inf]

# Includes NFC and NFD forms of one name, and two characters whose UTF-16 and code point order differ.
_NAMES = [
    "A",
    "a",
    " A",
    "",
    "unknown",
    None,
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f68f",
]
_EVENTS = ["None", "NONE\t", "\u00a0none\u3000", "none\u200b", "no ne", "", "Gig", None]
_FEATURE_VALUES = {
    "transport_type": ["Bus"],
    "route_id": ["R1", "R1", "R1", "r1", "R2", None],
    "origin_station": _NAMES,
    "destination_station": [
        'Quay, "East"',
        "it's",
        "__unknown",
        "back\\slash",
        "x" * 3000,
    ],
    "weather_condition": [None],
    "temperature_c": [-99.9, -0.0, 0.0, 3.5, 20.25, *NOT_FINITE],
    "humidity_percent": NOT_FINITE,
    "wind_speed_kmh": [0.1, None],
    "precipitation_mm": [1e5 + step / 8 for step in range(9)],
    "event_type": _EVENTS,
    "event_attendance_est": [0, 500, 2**31 - 1, -5, None],
    "traffic_congestion_index": [*range(0, 101, 5), None],
    "holiday": [0, 1],
    "peak_hour": [0, 1, None],
    "weekday": [*range(7)],
    "season": ["Winter", "Summer"],
}
_DATES = [
    "2024-02-29",
    "2024-03-01",
    "2023-02-29",
    "1.3.2024",
    "2024-3-1",
    "2024-03-01 ",
    "",
    None,
]

CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    "\n",
    "\ndelayed\n1",
    "delayed",
    'delayed\n1\n\n0\n2\n 1\n1.0\n"1"\n""',
    "Delayed,route_id\n1,R1\n1\n",
    '"delayed,route_id\n1,R1\n',
    "\ufeffroute_id,delayed,route_id,delayed\r\nR1,1,R2,x\r\n\r\nR3,x,R4,0\r\nR5,0,,\r",
    'event_type,event_attendance_est,delayed\nNone,500,1\n" none ",,0\n,70,1\nGig,5k,0',
    '"origin_station",delayed\n"a,b",1\n"say ""hi""",0\n"""",1\n"open,1\nx"y,0\n"x"y,1\n$1\\,0',
    "temperature_c,note,delayed\n"
    + "".join(
        f"{v},n,1\n"
        for v in ("+1.5", "-0", ".5", "5.", "1e3", "nan", "n/a", " 1", "\u0661")
    )
    + '"12,5",n,1\n"7",n,0\n1,n,1,extra\n1,n\ntemperature_c,note,delayed\n,,',
    "weekday,delayed\n" + "3,1\n4,0\n\n5,yes\n" * 1300,
    'note,delayed\n"' + 'long "" text, ' * 20_000 + '",1',
]

_LOGGED_VALUES = [
    *(
        "0.5",
        "0.6",
        "0.7",
        "0.7",
        "-1.5E-3",
        "0",
        "-0",
        "1e999",
        "true",
        "false",
        "NaN",
        "True",
    ),
    *(
        '"0.9"',
        " 0.9",
        "0.9\n",
        "+1",
        "01",
        ".5",
        "Infinity",
        "[1]",
        "{}",
        "null",
        "",
        None,
    ),
]
_MODELS = ["DummyClassifier_a", "dummyClassifier", "Tree", "tree ", "Linear"]


def trips(rng: random.Random, count: int = 90) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "trip_id": rng.choice([None, "", "T1", f"T{row_id}"]),
            "trip_date": rng.choice(_DATES),
            **{name: rng.choice(values) for name, values in _FEATURE_VALUES.items()},
            **({"season": "seen once"} if row_id == 3 else {}),
            "actual_arrival_delay_min": rng.choice([None, -3, 0, 12]),
            "delayed": (
                1 if row_id == 3 else rng.choice([0, 0, 1, 1, 1, 1, None, 2, -1])
            ),
        }
        for row_id in [*range(count - 4), -(2**63), 2**62, 2**62 + 1, 2**63 - 1]
    ]


def pending_trips(rng: random.Random) -> list[dict]:
    return [
        {
            **trip,
            **rng.choice(
                [{}, {"route_id": "new"}, {"season": None}, {"transport_type": "R1"}]
            ),
            "message_id": message_id,
            "issued_at": START + timedelta(days=rng.randrange(3)),
        }
        for message_id, trip in enumerate(trips(rng, 40))
    ]


def trip_files(_: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": "export.csv",
            "received_at": START,
            "csv_text": text,
        }
        for file_id, text in enumerate(CSV_TEXTS)
    ]


def searches(_: random.Random) -> list[dict]:
    feature_set_names = ["all_features", "all_features", "without_stations", None]
    search_specs = [
        *(
            (10, "ablation", name, FEATURE_SETS.get(name, FEATURES[:7]))
            for name in feature_set_names
        ),
        (11, "ablation", "without_stations", FEATURES[:5]),
        (12, "Ablation", "all_features", FEATURES[:1]),
        (13, "train", None, ()),
        (14, "train", None, FEATURES),
    ]
    columns = ("search_id", "experiment_id", "run_mode", "feature_set", "features")
    return [
        dict(zip(columns, (search_id, *spec)))
        for search_id, spec in enumerate(search_specs, 1)
    ]


def search_candidates(rng: random.Random) -> list[dict]:
    return [
        {
            "search_id": search_id,
            "grid_index": grid_index,
            "model_name": rng.choice(_MODELS[:4]),
            "selector_k": rng.choice([None, None, "5", "all"]),
            "params": f'{{"index": "{grid_index}"}}',
        }
        for search_id, grid_index in product(range(1, 9), range(6))
    ]


def _generate_predictions(
    rng: random.Random, search_id: int, row_ids: range
) -> list[dict]:
    """Generate predictions from only a few seeds, so that different models tie on their metrics."""
    rng = random.Random(rng.randrange(4))
    scores = rng.choice(
        [[0.5], [0.0, -0.0, 1.0], [-math.inf, -7.0, 0.3, 1e300, math.inf]]
    )
    scores = [*scores, rng.choice([None, math.nan])] if search_id == 3 else scores
    classes = [1] if search_id == 5 else rng.choice([[0], [0, 1], [0, 1, 1, 1, 7]])
    return [
        {
            "search_id": search_id,
            "row_id": row_id,
            "label": 1 if search_id == 5 else [0, 1, 1, 0, 1, 1, -1][row_id % 7],
            "predicted": rng.choice(classes),
            "score": rng.choice(scores),
        }
        for row_id in row_ids
    ]


def cv_predictions(rng: random.Random) -> list[dict]:
    return [
        {**row, "grid_index": grid_index, "fold": fold}
        for search_id, grid_index, fold in product(range(8), range(7), range(4))
        if rng.random() < (0.08 if fold == 3 else 0.93)
        for row in _generate_predictions(
            rng, search_id, range(12 * fold, 12 * fold + rng.choice([7, 12, 12]))
        )
    ]


def holdout_predictions(rng: random.Random) -> list[dict]:
    return [
        {**row, "model_name": model_name}
        for search_id, model_name in product(range(8), _MODELS)
        if rng.random() < 0.8
        for row in _generate_predictions(rng, search_id, range(70, 95))
    ]


def runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "parent_run_id": None if run_id < 5 else rng.choice([0, 0, 1, 2, 6, 99]),
            "run_name": rng.choice(["train", "Train"] if run_id < 5 else _MODELS),
            "run_status": rng.choice(["FINISHED"] * 7 + ["FAILED", "finished"]),
            "started_at": START,
        }
        for run_id in range(40)
    ]


def run_log(rng: random.Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            "run_id": rng.randrange(42),
            "entry_kind": rng.choice(["metric"] * 5 + ["Metric", "param"]),
            "entry_name": rng.choice(
                ["roc_auc", "roc_auc", "best_cv_f1", "ROC_AUC", "note"]
            ),
            "entry_value": rng.choice(_LOGGED_VALUES),
            "logged_at": START + timedelta(seconds=rng.randrange(3)),
        }
        for entry_id in [*range(900), -(2**63), 2**63 - 1]
    ]


def selection_trials(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "step": step,
            "feature": f"f{feature_index}",
            "feature_pos": feature_index // 2,
            "fold": fold,
            "score": (
                rng.choice(NOT_FINITE)
                if rng.random() < 0.03 * (run_id % 5)
                else rng.choice([0.1, 0.2, 0.3]) + step * (run_id % 3) / 20 - run_id % 2
            ),
        }
        for run_id, step, feature_index, fold in product(
            range(12), range(10), range(12), range(4)
        )
        if (run_id, step) not in ((4, 1), (5, 4)) and feature_index < 3 + 3 * run_id
    ]


def resource_samples(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "sampled_at": start
            + timedelta(seconds=17 * sample_index, microseconds=-(sample_index % 2)),
            "cpu_percent": rng.choice([12.5, 80.0, -3.0, *NOT_FINITE]),
            "memory_percent": rng.choice(NOT_FINITE if run_id == 1 else [40.0, 61.5]),
        }
        for run_id, start in [
            (0, START),
            (1, START),
            (7, START),
            (500, START.replace(year=1969)),
        ]
        for sample_index in range(12)
    ]


_GENERATORS_WITHOUT_DUPLICATES = (trips, trip_files, searches, search_candidates, runs)
_GENERATORS_WITH_DUPLICATES = (
    pending_trips,
    cv_predictions,
    holdout_predictions,
    run_log,
    selection_trials,
    resource_samples,
)


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Return the rows of every table in random order, keyed by table name."""
    rng, tables = random.Random(seed), {}
    for generator in (*_GENERATORS_WITHOUT_DUPLICATES, *_GENERATORS_WITH_DUPLICATES):
        rows = generator(rng)
        if generator in _GENERATORS_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 3)
        tables[generator.__name__] = rng.sample(rows, len(rows))
    return tables


def write_tables(data_dir: Path, seed: int = 5) -> None:
    """Write each table as two files, so that deduplication requires a shuffle."""
    for table_name, rows in generate_tables(seed).items():
        add_table_file(data_dir, table_name, rows[::2])
        add_table_file(data_dir, table_name, rows[1::2])
