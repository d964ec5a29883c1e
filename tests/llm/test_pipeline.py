import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from latecast.llm.staging import staging
from tests.helpers import collect_dicts
from tests.llm.helpers import generate_words

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(
        ["score", "n_lines", "others", "row", "kept", "copies", "offset"], pa.string()
    )
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_tables(data_dir, documents, labels) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(11)
    texts = {doc_id: " ".join(generate_words(rng, 80)) for doc_id in range(60)}
    # These texts are deliberately corrupted; the first eight are labelled as low quality.
    corrupted_ids = range(48, 60)
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in corrupted_ids
    }
    texts |= {
        1: f"{texts[1]}\nRead more on page 1",
        2: f"{texts[2]}\nRead more on page 2",
        60: texts[3],
        61: f"{texts[4]} with three more",
        62: " ".join(generate_words(rng, 5000)),
        63: None,
        64: "",
    }
    rows = [*texts.items(), (5, texts[5]), (None, texts[6])]
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "n_lines": "own"}
        | {"source": rng.choice(["a", "b", None])}
        for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id not in corrupted_ids)}
        for doc_id in [*range(20, 56), 64]
    ]
    data_dir = write_tables(tmp_path, documents, labels)

    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    with staging(spark, "test") as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert documents_df.columns == DOCUMENTS_SCHEMA.names
            documents_df = materialize(stage(spark, documents_df, data_dir))
            results.append(collect_dicts(documents_df))
    accepted, line_deduped, doc_deduped, mixed, packed = results

    def doc_ids(stage_rows):
        return {row["doc_id"] for row in stage_rows}

    assert doc_ids(documents) - doc_ids(accepted) == set(corrupted_ids)
    assert doc_ids(accepted) - doc_ids(line_deduped) == {60}
    assert [
        row["doc_id"] for row in line_deduped if "Read more" in (row["text"] or "")
    ] == [1]
    assert all(row["n_chars"] == len(row["text"] or "") for row in line_deduped)
    assert doc_ids(line_deduped) - doc_ids(doc_deduped) == {61, None}
    assert len(doc_deduped) == len(doc_ids(doc_deduped))
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert set(copy_counts.values()) == {1, 2} and {
        row["n_lines"] for row in mixed
    } == {"own"}
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == copy_counts
    assert len({(row["sequence_id"], row["offset"]) for row in packed}) == len(packed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
