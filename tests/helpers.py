"""Test helpers for building input tables and comparing results."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from latecast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's schema. Missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[t]) for n, t in columns])
    )


def add_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file and return ``data_dir``."""
    table_path = Path(data_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_path / f"{len(list(table_path.iterdir()))}.parquet",
    )
    return str(data_dir)


def generate_learnable_trips(count: int, seed: int = 1) -> list[dict]:
    """Generate trips whose delays depend on congestion and route, with some missing values."""
    rng = random.Random(seed)
    trips = []
    for index in range(count):
        route = rng.randrange(5)
        congestion = rng.randrange(101)
        odds = math.exp(0.8 + (congestion - 50) / 22 + (route - 2) * 0.7)
        features = {
            "transport_type": rng.choice(["Bus", "Tram", "Metro"]),
            "route_id": f"R{route}",
            "origin_station": f"S{rng.randrange(6)}",
            "destination_station": f"S{rng.randrange(6)}",
            "weather_condition": rng.choice(["Clear", "Rain", ""]),
            "temperature_c": round(rng.gauss(12, 8), 1),
            "humidity_percent": rng.choice([math.nan, *map(float, range(40, 60))]),
            "wind_speed_kmh": float(rng.randrange(60)),
            "precipitation_mm": rng.choice([0.0, 0.0, 1.5, 7.0]),
            "event_type": rng.choice(["None", "None", " none", "Concert"]),
            "event_attendance_est": rng.randrange(0, 5000, 100),
            "traffic_congestion_index": congestion,
            "holiday": 0,
            "peak_hour": rng.randrange(2),
            "weekday": rng.randrange(7),
            "season": rng.choice(["Winter", "Summer"]),
        }
        delayed = int(rng.random() < odds / (1 + odds))
        trips.append(
            {name: value for name, value in features.items() if rng.random() > 0.04}
            | {"row_id": 7 * index, "trip_id": f"T{index}", "delayed": delayed}
            | {"actual_arrival_delay_min": 10 * delayed, "trip_date": "2024-05-01"}
        )
    return trips


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            table_path = Path(data_dir) / f"{table_name}.parquet"
            if table_path.exists():
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles must match to about nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def to_sorted_rows(table: pa.Table) -> list[dict]:
        table = table.cast(
            pa.schema(field.with_nullable(True) for field in actual.schema)
        )
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for got, wanted in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert all(
            _is_close(got[name], wanted[name]) for name in got
        ), f"\n{got}\n{wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=2e-9)
    return got == wanted


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return ((positives > negatives).sum() + (positives == negatives).sum() / 2) / (
        positives.size * negatives.size
    )


def create_table_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from rows, using the input table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def collect_column(df, column: str, order_by: str = "row_id") -> np.ndarray:
    """Collect one column as a NumPy array, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[column].to_numpy()
