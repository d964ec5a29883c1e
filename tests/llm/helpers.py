"""Synthetic corpus builders and reference implementations for the LLM operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from latecast.session import create_local_df


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    syllables = [onset + vowel for onset in "bdklmnrst" for vowel in "aeioé"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def create_texts_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id long, text string")


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record.pop(key): record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum node ID until convergence."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))
