import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from latecast.llm import jobs, tokenizing
from latecast.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_chunks,
    plan_bins,
)
from latecast.llm.tokenizing import IdEncoder, resolve_tokenizer_path
from tests.helpers import collect_dicts
from tests.llm.helpers import generate_words, create_texts_df

WORD_TOKENIZER_FILE = resolve_tokenizer_path("word_bpe_49k.json")


def expected_chunks(rows, capacity: int):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_FILE)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()


def pack_without_padding(chunks: list[dict], capacity: int) -> dict:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequence = sequences[chunk["sequence_id"]]
        assert chunk["offset"] == sum(previous["length"] for previous in sequence)
        assert chunk["offset"] + chunk["length"] <= capacity
        sequence.append(chunk)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(lengths, capacity):
    sums = {sum(subset) for size in range(10) for subset in combinations(lengths, size)}
    selected = solve_subset_sum(lengths, capacity)
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert not Counter(selected) - Counter(lengths)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_bins_assigns_every_chunk_in_bounded_steps(counts):
    plan = list(plan_bins(counts, 32))
    assigned = Counter()
    for pattern, num_bins in plan:
        assert sum(pattern.elements()) <= 32
        assigned.update({length: count * num_bins for length, count in pattern.items()})
    assert assigned == counts and len(plan) <= 32 * 7


def test_plan_bins_finds_packing_missed_by_best_fit_decreasing():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([4, 4, 3, 3, 3, 3]), 10)) == 2
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokenizing, "_TEXTS_AT_ONCE", 2)
    path = resolve_tokenizer_path(vocabulary)
    rng = random.Random(4)
    encoder = IdEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    parts = [*"aB'st1 \t\n\v\f\r\x01\x1c\x85 ́ΣİÉ🚋.!", "<|endoftext|>", "'ll", " the"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)] + [
        ""
    ] * 3
    encoded = pa.chunked_array(encoder.encode(pa.array(texts, pa.binary())))
    for text, ids in zip(texts, encoded, strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.as_py(), "<u4").tolist() == expected, repr(text)


def test_packing_preserves_edge_case_rows(spark):
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(30))))
        for doc_id in range(40)
    ]
    rows += [
        (50, None),
        (51, ""),
        (None, "no id"),
        rows[3],
        (52, "a " * 15),
        (53, "a " * 16),
    ]
    rows += [
        (54, "the end " * 8000),
        *((doc_id, f"trip {doc_id}") for doc_id in range(100, 2400)),
    ]
    documents_df = create_texts_df(spark, rows).coalesce(1).withColumn("ids", lit(1))
    chunks_df = tokenize_and_chunk(documents_df, WORD_TOKENIZER_FILE, 16)
    packed_df = pack_chunks(
        chunks_df.withColumns({"offset": lit(-1), "rank": lit("x")}), 16
    )
    packed_rows = collect_dicts(packed_df)
    actual_chunks = [
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in packed_rows
    ]
    assert Counter(actual_chunks) == Counter(expected_chunks(rows, 16))
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    } == {
        sequence_id: b"".join(chunk["ids"] for chunk in chunks)
        for sequence_id, chunks in pack_without_padding(packed_rows, 16).items()
    }


def test_packing_job_is_within_one_percent_of_minimum_sequence_count(spark, small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = expected_chunks(
        [(row["doc_id"], row["text"]) for row in documents], 2048
    )
    packed_rows = collect_dicts(jobs.pack_documents(spark, small_dir))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert sorted(
        tuple(row[name] for name in columns) for row in packed_rows
    ) == sorted(
        (doc_id, chunk_index, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, chunk_index, start, ids in expected
    )
    min_sequences = math.ceil(sum(row["length"] for row in packed_rows) / 2048)
    assert len(pack_without_padding(packed_rows, 2048)) <= math.ceil(
        min_sequences * 1.01
    )


def test_pack_chunks_rejects_chunks_that_cannot_fit(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.range(10).toDF("length"), capacity=8)
