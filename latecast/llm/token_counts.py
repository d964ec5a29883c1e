"""Token counts per section or field, computed by tokenizing each whole document once.

Tokens can cross section boundaries, so tokenizing sections separately would produce different
tokens from those a model sees. Instead, each token's character span is joined to the section spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Literal, get_args

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays

from latecast.llm.tasks import Records, broadcast, map_rows, utf8
from latecast.llm.tokenizing import SpanEncoder

# Which section a boundary-crossing token is allocated to: the one containing its first character,
# its last character, or most of its characters (ties go to the earliest section).
AllocationRule = Literal["first", "last", "majority"]

SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"


def count_section_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    section_end: str = SENTENCE_END_PATTERN,
    rule: AllocationRule = "majority",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count tokens per section, where a section ends after each match of ``section_end``.

    Returns one row per document with its id, ``n_tokens``, ``n_crossing`` (boundary-crossing tokens
    allocated by ``rule``), and the per-section arrays ``section_ends`` (character offsets) and
    ``section_tokens``. The sections cover the whole text, so their counts sum to ``n_tokens``.

    Null or empty text has no tokens and no sections. Long texts are not truncated, and special
    tokens are treated as plain text. Every input row produces a result, including duplicates and
    rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    boundary_pattern = re.compile(section_end)

    def find_sections(parts: list[str]) -> tuple[str, list[int]]:
        (text,) = parts
        ends = {len(text), *(match.end() for match in boundary_pattern.finditer(text))}
        return text, sorted(ends - {0})

    return _count_tokens(
        documents, id_column, [utf8(text_column)], find_sections, tokenizer_path, rule
    )


def count_field_tokens(
    df: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: AllocationRule = "majority",
    id_column: str = "doc_id",
) -> DataFrame:
    """Count tokens per field in the document formed by concatenating ``fields`` with ``separator``.

    Returns one row per input row with its id, ``n_tokens``, ``n_crossing`` and the map column
    ``field_tokens``. Each separator counts towards the preceding field, and null fields are treated
    as empty. Edge cases are handled as in ``count_section_tokens``.
    """

    def join_fields(parts: list[str]) -> tuple[str, list[int]]:
        text = separator.join(parts)
        ends = np.cumsum([len(part) + len(separator) for part in parts])
        return text, np.minimum(ends, len(text)).tolist()

    counts = _count_tokens(
        df, id_column, list(map(utf8, fields)), join_fields, tokenizer_path, rule
    )
    field_tokens = map_from_arrays(lit(list(fields)), "section_tokens")
    return counts.select(
        id_column, "n_tokens", "n_crossing", field_tokens.alias("field_tokens")
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, int]:
    """Allocate token spans to contiguous sections according to ``rule``.

    Returns the token count per section and the number of tokens that cross a boundary.
    """
    boundaries = section_ends[:-1]
    first = np.searchsorted(boundaries, starts, side="right")
    last = np.maximum(first, np.searchsorted(boundaries, ends - 1, side="right"))
    crossing = np.flatnonzero(first != last)
    assignments = last if rule == "last" else first
    if rule == "majority" and len(crossing):
        n_spanned = last[crossing] - first[crossing] + 1
        group_starts = np.cumsum(n_spanned) - n_spanned
        token = np.repeat(crossing, n_spanned)
        section = (
            first[token] + np.arange(len(token)) - np.repeat(group_starts, n_spanned)
        )
        overlap_starts = np.maximum(
            starts[token], np.concatenate([[0], boundaries])[section]
        )
        overlap = np.minimum(ends[token], section_ends[section]) - overlap_starts
        assignments[crossing] = section[
            np.lexsort((section, -overlap, token))[group_starts]
        ]
    return np.bincount(assignments, minlength=len(section_ends)), len(crossing)


def _count_tokens(
    df: DataFrame,
    id_column: str,
    parts: list[Column],
    build_sections: Callable[[list[str]], tuple[str, list[int]]],
    tokenizer_path: str,
    rule: AllocationRule,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    encoder = broadcast(df.sparkSession, SpanEncoder(tokenizer_path))

    def count_partition(records: Records) -> Iterator[tuple]:
        for record in records:
            text, ends = build_sections(
                [part.decode(errors="replace") for part in record.parts]
            )
            token_starts, token_ends = encoder.value.spans(text)
            counts, n_crossing = allocate_tokens(
                token_starts, token_ends, np.array(ends, np.int64), rule
            )
            yield record.id, len(token_starts), n_crossing, ends, counts

    parts_df = df.select(
        col(id_column).cast("long").alias("id"), array(*parts).alias("parts")
    )
    schema = (
        "id long, n_tokens long, n_crossing long, section_ends array<long>, "
        "section_tokens array<long>"
    )
    return map_rows(parts_df, count_partition, schema).withColumnRenamed(
        "id", id_column
    )
