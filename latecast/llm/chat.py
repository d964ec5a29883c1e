"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from latecast.llm.chat_template import ChatSyntaxError, ChatTemplate
from latecast.llm.tasks import Records, map_groups, utf8

SEGMENT_TURNS = 1024
SEGMENT_CHARS = 1_000_000

_NULL_TURN_BLOCK = 2**63 - 1
_SEGMENTS_PER_BATCH = 32
_SEGMENT_SCHEMA = (
    "conv_id long, block long, part int, formatted string, "
    "loss_spans array<struct<start: long, end: long>>, n_escaped long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_escaped long"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per segment: ``conv_id``, ``block``, ``part``, the ``formatted`` text,
    ``loss_spans`` (character spans of the texts from ``trained_roles``) and ``n_escaped`` (the
    number of escaped turns). A typical conversation fits in one segment. A new block starts every
    ``segment_turns`` turn numbers and is formatted independently; a new part starts after
    ``segment_chars`` characters. Concatenating segments by block and part gives the full
    conversation. Turns are never split, regardless of length.

    Turns are sorted by number (nulls last), then by role and text. A null role or text is treated
    as empty. Duplicate rows become duplicate turns. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored. Empty input returns an empty result.
    """

    def format_segment(source_turns: list[tuple[str, str]]) -> tuple:
        rendered_turns = [template.render(role, text) for role, text in source_turns]
        formatted = "".join(text for text, _ in rendered_turns)
        parsed_turns = list(template.parse(formatted))
        if [(turn.role, turn.text) for turn in parsed_turns] != source_turns:
            raise ChatSyntaxError("The template's marks are ambiguous between turns")
        loss_spans = [
            (turn.start, turn.end)
            for turn in parsed_turns
            if turn.role in trained_roles
        ]
        return (
            formatted,
            loss_spans,
            sum(escape_passes > 0 for _, escape_passes in rendered_turns),
        )

    def format_block(records: Records) -> Iterator[tuple]:
        for part, first_record in enumerate(records):
            source_turns, n_chars = [], 0
            for record in chain([first_record], records):
                role, text = (
                    value.decode(errors="replace")
                    for value in (record.role, record.text)
                )
                source_turns.append((role, text))
                n_chars += len(role) + len(text) + 1
                if n_chars >= segment_chars:
                    break
            yield first_record.conv_id, first_record.block, part, *format_segment(
                source_turns
            )

    turn_number = col("turn").cast("long")
    block = call_function("div", turn_number, lit(segment_turns))
    input_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(block, lit(_NULL_TURN_BLOCK)).alias("block"),
        turn_number.alias("turn"),
        utf8("role").alias("role"),
        utf8("text").alias("text"),
    )
    group_keys = ["conv_id", "block"]
    sort_keys = ["turn", "role", "text"]
    return map_groups(
        input_df,
        group_keys,
        format_block,
        _SEGMENT_SCHEMA,
        sort_keys,
        _SEGMENTS_PER_BATCH,
    )


def audit_conversations(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per conversation with digests and counts of its formatted training data.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) are computed by
    parsing the text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss
    spans. ``formatted_chars`` and ``n_escaped`` are totals. Hashing is sequential, so the segments
    of a conversation are streamed through a single task, one at a time.
    """

    def compute_digests(records: Records) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_escaped = 0
        for record in records:
            for turn in template.parse(record.formatted):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in record.loss_spans:
                loss_text = template.unescape(
                    record.formatted[span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(record.formatted)
            n_escaped += record.n_escaped
        digest_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield record.conv_id, n_turns, *digest_fields, formatted_chars, n_escaped

    input_df = segments_df.select(
        "conv_id", "block", "part", "formatted", "loss_spans", "n_escaped"
    )
    return map_groups(
        input_df,
        ["conv_id"],
        compute_digests,
        _DIGEST_SCHEMA,
        ["block", "part"],
        _SEGMENTS_PER_BATCH,
    )
