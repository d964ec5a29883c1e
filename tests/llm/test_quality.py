import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from latecast.llm import jobs, random_indexing
from latecast.llm.network import fit_mlp, fit_temperature
from latecast.llm.quality import fit_quality_model
from latecast.llm.random_indexing import RandomIndex, fit_word_vectors
from latecast.session import create_local_df
from tests.llm.helpers import collect_by_id, generate_words, create_texts_df

LABELS_SCHEMA = "doc_id long, quality int"
SMALL_INDEX = RandomIndex(word_buckets=1024)


def l2_normalize(vector):
    return vector / np.linalg.norm(vector)


def test_quality_job_predicts_holdout_labels(spark, medium_dir):
    scores = collect_by_id(jobs.score_document_quality(spark, medium_dir))
    assert len(scores) == pq.read_metadata(f"{medium_dir}/documents.parquet").num_rows
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    holdout = [(scores[row["doc_id"]], row["quality"]) for row in labels]
    holdout = [(row, label) for row, label in holdout if row["held_out"]]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row, label in holdout
                    if label == target_class
                ]
            )
            > 0.95
        )
    assert np.mean([(row["score"] - label) ** 2 for row, label in holdout]) < 0.02


def test_word_vector_sums_index_vectors_of_context_words(spark, monkeypatch):
    documents_df = create_texts_df(
        spark, [(1, "bus late tram"), (2, "late\nbus"), (3, None)]
    )
    vectors = fit_word_vectors(documents_df.repartition(2), SMALL_INDEX)
    word_rows = SMALL_INDEX.rows(b"bus late tram")[0]
    index_vectors = np.zeros((3, 32), np.int32)
    SMALL_INDEX.add_index_vectors(index_vectors, np.arange(3), word_rows)
    bus, late, tram = index_vectors
    expected = l2_normalize(l2_normalize(2 * bus + tram) + l2_normalize(late))
    assert vectors.table[word_rows[1]] == pytest.approx(expected, abs=1e-6)

    unbatched = vectors.pool(b"bus late tram " * 10)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 7)
    assert vectors.pool(b"bus late tram " * 10) == pytest.approx(unbatched, abs=1e-6)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(600, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_mlp(points[:400], labels[:400], hidden=16, seed=1)
    assert np.mean((network.probabilities(points[400:]) >= 0.5) == labels[400:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(9)
    # Every third text is deliberately corrupted.
    texts = [" ".join(generate_words(rng, 60)) for _ in range(90)]
    texts[::3] = [text.upper().replace(" ", "!! ") for text in texts[::3]]
    text_with_corrupted_tail = texts[1] * 10 + texts[0] * 3000
    rows = [*enumerate(texts), (1, texts[1]), (100, None), (101, "")]
    rows += [(None, texts[1]), (102, text_with_corrupted_tail)]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    label_rows += [(0, 0), (1, 0), (61, None), (62, 7), (999, 1), (None, 1)]
    documents_df = create_texts_df(spark, rows).withColumns(
        {"score": lit("x"), "label": lit(1)}
    )
    labels_df = create_local_df(spark, label_rows, LABELS_SCHEMA)
    model = fit_quality_model(
        documents_df, labels_df, training_rows=50, index=SMALL_INDEX
    )
    scored = model.score(documents_df).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows)
    assert all((scores[doc_id] >= 0.5) == (doc_id % 3 > 0) for doc_id in range(90))
    assert (
        scores[100] == scores[101] and scores[None] == scores[1] and scores[102] < 0.5
    )
    accepted = model.accepted(documents_df).collect()
    assert (
        len(accepted) == sum(row.predicted for row in scored)
        and accepted[0].score == "x"
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = create_texts_df(spark, [])
    model = fit_quality_model(
        empty_df, create_local_df(spark, [], LABELS_SCHEMA), index=SMALL_INDEX
    )
    assert model.probability(b"any text") == 0.5
    assert model.score(empty_df).collect() == []
