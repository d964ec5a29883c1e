import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from latecast.llm import jobs
from latecast.llm.token_counts import (
    allocate_tokens,
    count_field_tokens,
    count_section_tokens,
)
from latecast.llm.tokenizing import SpanEncoder, resolve_tokenizer_path
from latecast.session import create_local_df
from tests.llm.helpers import collect_by_id, run_corpus_sql, create_texts_df

RANKS = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
DEFINITION = resolve_tokenizer_path("byte_bpe_50k.json")


def count_tokens_by_character(spans, section_ends, rule):
    sizes = np.diff([0, *section_ends])
    char_to_section = [
        section for section, size in enumerate(sizes) for _ in range(size)
    ]
    counts, n_crossing = [0] * len(section_ends), 0
    for start, end in spans:
        span_sections = char_to_section[start:end]
        majority_section = Counter(span_sections).most_common(1)[0][0]
        counts[
            {
                "first": span_sections[0],
                "last": span_sections[-1],
                "majority": majority_section,
            }[rule]
        ] += 1
        n_crossing += span_sections[0] != span_sections[-1]
    return counts, n_crossing


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_interval_join_matches_per_character_reference(rule):
    rng = random.Random(7)
    for _ in range(300):
        boundaries = [0, *sorted(rng.sample(range(1, 30), rng.randrange(12))), 30]
        section_ends = [*sorted(rng.choices(range(31), k=rng.randrange(8))), 30]
        counts, n_crossing = allocate_tokens(
            *map(np.array, (boundaries[:-1], boundaries[1:], section_ends)), rule
        )
        assert (counts.tolist(), n_crossing) == count_tokens_by_character(
            zip(boundaries, boundaries[1:]), section_ends, rule
        )


def test_tiktoken_and_json_vocabularies_produce_same_spans():
    tiktoken_encoder = SpanEncoder(RANKS)
    json_encoder = SpanEncoder(DEFINITION)
    for text in [
        "",
        "It's  late.\n\nSo?",
        "Größe 🚋 路面電車 <|endoftext|> é",
        "   x   ",
    ]:
        assert np.array_equal(tiktoken_encoder.spans(text), json_encoder.spans(text))
    assert tiktoken_encoder.spans(" " * 1_200_000 + "x")[1][-1] == 1_200_001


def test_token_count_job_matches_hugging_face_offsets(spark, small_dir):
    tokenizer = Tokenizer.from_file(DEFINITION)
    rows_by_id = collect_by_id(jobs.count_sentence_tokens(spark, small_dir))
    for document in run_corpus_sql("FROM documents", small_dir).to_pylist():
        row = rows_by_id.pop(document["doc_id"])
        spans = tokenizer.encode(document["text"], add_special_tokens=False).offsets
        assert row["n_tokens"] == len(spans) and row["section_ends"][-1] == len(
            document["text"]
        )
        expected = count_tokens_by_character(spans, row["section_ends"], "majority")
        assert (row["section_tokens"], row["n_crossing"]) == expected
    assert not rows_by_id


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Hi. There"),
        (3, "a"),
        (3, "a"),
        (4, "a" + " a" * 200_000),
    ]
    documents_df = create_texts_df(spark, rows).withColumns(
        {"n_tokens": lit("x"), "parts": lit(1)}
    )
    assert count_section_tokens(documents_df, RANKS).collect() == [
        (1, 0, 0, [], []),
        (2, 0, 0, [], []),
        (None, 3, 1, [4, 9], [2, 1]),
        (3, 1, 0, [1], [1]),
        (3, 1, 0, [1], [1]),
        (4, 200_001, 0, [400_001], [200_001]),
    ]
    assert count_section_tokens(create_texts_df(spark, []), RANKS).collect() == []


def test_token_spanning_two_fields_is_allocated_by_rule(spark):
    schema = "doc_id long, a string, b string, c string"
    df = create_local_df(spark, [(1, "the t", None, "rain")], schema)
    for rule, expected in [("first", [2, 0, 0]), ("majority", [1, 0, 1])]:
        (row,) = count_field_tokens(df, RANKS, ["a", "b", "c"], "", rule).collect()
        assert (row.n_tokens, row.n_crossing) == (2, 1)
        assert row.field_tokens == dict(zip("abc", expected))
    with pytest.raises(ValueError, match="rule"):
        count_field_tokens(df, RANKS, ["a"], rule="middle")
