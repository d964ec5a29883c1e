import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from latecast.llm import jobs, jobs_sql
from latecast.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from latecast.llm.shingles import SIGNATURE_DTYPE, MinHash
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    collect_by_id,
    run_corpus_sql,
    generate_words,
    reference_connected_components,
    create_texts_df,
)


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts: dict) -> dict:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = []
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            edges.append((left, right))
    component_ids = reference_connected_components(shingles, edges)
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id in shingles
    }


def build_edge_case_corpus() -> list:
    rng = random.Random(5)
    unique_words = [f"w{index}" for index in range(400)]
    base_words = generate_words(rng, 80)
    long_doc_words = generate_words(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\nTWO",
        "two one",
        "É",
        "é",
        "a b",
        "a b",
    ]
    # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 of 40 is just below it.
    texts += [
        " ".join(unique_words[start:end]) for start, end in [(0, 44), (0, 34), (11, 44)]
    ]
    texts += [
        " ".join(unique_words[start : start + 84]) for start in range(100, 200, 10)
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:25_000]),
        " ".join(long_doc_words[:20_000][::-1]),
    ]
    for _ in range(60):
        changed_positions = rng.sample(range(80), rng.randrange(4))
        words = (
            f"x{rng.random()}" if i in changed_positions else base_words[i]
            for i in range(80)
        )
        texts.append(" ".join(words))
    # These share a passage. The first ones lead their LSH buckets but are too long to match anything.
    passage = generate_words(rng, 64)
    for suffix_length in [30] * 40 + [16] * 20 + [9] * 15:
        texts.append(" ".join(passage + generate_words(rng, suffix_length)))
    return texts


def test_groups_match_brute_force_with_small_tiles(spark):
    texts = dict(enumerate(build_edge_case_corpus(), start=-3))
    documents_df = create_texts_df(
        spark, [*texts.items(), (20, texts[20]), (None, "One two")]
    )
    conflicting_columns_df = documents_df.withColumns(
        {name: lit(1) for name in ("id", "kept", "signature", "first")}
    )
    assert collect_by_id(
        find_near_duplicate_groups(conflicting_columns_df, tile_documents=4)
    ) == brute_force_dedup(texts)


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.find_near_duplicate_documents(spark, medium_dir).toArrow()
    assert_same_rows(
        result, run_corpus_sql(jobs_sql.SHINGLE_COMPONENTS_SQL, medium_dir)
    )
    assert not all(result["kept"].to_pylist())


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None)]
    rows += [(None, "c"), (5, "d"), (5, "e")]
    documents_df = create_texts_df(spark, rows).withColumns(
        {"row": lit("r"), "id": lit(0)}
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, rng = MinHash(), random.Random(1)
    agreements = []
    for _ in range(300):
        words = [str(rng.random()).encode() for _ in range(404)]
        signature_a, signature_b = (
            np.frombuffer(
                minhash.signature(minhash.shingles(b" ".join(doc_words))),
                SIGNATURE_DTYPE,
            )
            for doc_words in (words, words[:304])
        )
        assert (signature_a == signature_b).reshape(minhash.bands, -1).all(axis=1).any()
        agreements.append((signature_a == signature_b).sum())
    assert np.mean(agreements) == pytest.approx(150, abs=1.5)
    assert np.std(agreements) == pytest.approx((200 * 0.75 * 0.25) ** 0.5, rel=0.2)
    assert min(agreements) >= minhash.least_agreement


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold_percent"):
        MinHash(threshold_percent=0)
