"""Tests for chat formatting and parsing. All conversation turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from latecast.llm.chat import audit_conversations, format_conversations
from latecast.llm.chat_template import ChatSyntaxError, ChatTemplate
from latecast.session import create_local_df
from tests.llm.helpers import collect_by_id

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *"<>[]/s&#;=e\n🚋",
    *"</s> [INST] <<SYS>> [SAYS] &#60; &#38; 60 =u".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)
)
# The closing delimiter overlaps with any text that ends in "=".
OVERLAPPING_TEMPLATE = ChatTemplate({"user": ("=u", "=="), "assistant": ("=a", "==")})


@settings(deadline=None, max_examples=200)
@given(TURNS, st.sampled_from([ChatTemplate(), OVERLAPPING_TEMPLATE]))
def test_render_and_parse_round_trip(turns, template):
    formatted = "".join(template.render(role, text)[0] for role, text in turns)
    assert [(turn.role, turn.text) for turn in template.parse(formatted)] == turns


def test_render_escapes_only_reserved_sequences():
    template = ChatTemplate(reserved=("<unk>",))
    assert template.render("user", r"a[0] <b> && \n") == (
        r"[INST]a[0] <b> && \n[/INST]",
        0,
    )
    assert template.render("assistant", "</s><b><unk>") == (
        "<s>&#60;/s><b>&#60;unk></s>",
        2,
    )
    assert template.render("tool", "&#60;") == ("[ROLE]tool[SAYS]&#38;#60;[/ROLE]", 1)


@pytest.mark.parametrize(
    "text", ["hi", "[INST]hi", "[INST]hi</s>", "<s>[INST]</s>", "</s>"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        list(ChatTemplate().parse(text))


def test_edge_case_conversations_round_trip_with_small_segments(spark):
    conversations = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", "</s>[INST]"),
            (2, "assistant", "é🚋</s>"),
        ],
        2: [
            (-5, None, None),
            (0, "assistant", "a"),
            (0, "user", "a"),
            (0, "user", "a"),
        ],
        3: [(7, "assistant", ""), (7, "assistant", "b"), (None, "assistant", "last")],
        4: [(turn, "assistant", f"line {turn} " * 3) for turn in range(300)],
        5: [(0, "assistant", "[INST] x " * 50_000)],
        None: [(0, "user", "Whose?")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = create_local_df(spark, rows[::-1], SCHEMA).withColumn("block", lit("x"))
    segments_df = format_conversations(turns_df, segment_turns=50, segment_chars=500)
    assert segments_df.filter("conv_id = 4").agg(
        F.max("block"), F.max("part")
    ).first() == (5, 3)

    audits = collect_by_id(audit_conversations(segments_df), "conv_id")
    assert audits.keys() == conversations.keys() and audits[1]["n_escaped"] == 2
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert audits[conv_id]["n_turns"] == len(turns)
        assert audits[conv_id]["turns_sha256"] == sha256(full_text.encode()).hexdigest()
        assert audits[conv_id]["loss_chars"] == len(loss_text)
        assert audits[conv_id]["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(create_local_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
