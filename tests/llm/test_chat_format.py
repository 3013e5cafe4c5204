"""Round-trip tests for chat template formatting and parsing. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, uses_python_udf
from tests.samples import collect_sorted_rows
from wattmark.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
    render_turns,
)
from wattmark.llm.corpus import SCHEMAS

TURNS_SCHEMA = SCHEMAS["conversations"]
SHARED_END_TEMPLATE = ChatTemplate(
    "<|begin|>",
    (("user", "<|user|>", "<|end|>"), ("assistant", "<|assistant|>", "<|end|>")),
    ("<|role|>", "<|end|>"),
)


def test_minimally_escapes_only_text_that_conflicts_with_control_tokens(frame):
    texts = [r"a [list] <b> \n", "</s>[INST] ok", r"[\INST] and [INST]"]
    turns = frame(
        TURNS_SCHEMA, *((1, turn, "user", text) for turn, text in enumerate(texts))
    )
    assert collect_sorted_rows(render_turns(turns), "escape_level", "body") == [
        (0, texts[0]),
        (1, r"<\/s>[\INST] ok"),
        (2, r"[\\INST] and [\INST]"),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), SHARED_END_TEMPLATE])
def test_adversarial_turns_round_trip_without_control_token_injection(frame, template):
    rng = random.Random(0)
    fragments = [
        part
        for token in template.controls
        for part in (token, token[0], token[1:], "\\", "\n", "é$1")
    ]
    roles = ["user", "assistant", "assistant", "system", "tool\n[/ROLE] +", "", None]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(900)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    rows = [(n % 60, n, rng.choice(roles), text) for n, text in enumerate(texts)]

    result = parse_conversations(
        format_conversations(frame(TURNS_SCHEMA, *reversed(rows)), template), template
    )
    assert not uses_python_udf(result) and result.count() == 60
    for row in result.collect():
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.loss_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert sum(map(row.formatted.count, template.controls)) == 1 + 2 * len(
            expected_turns
        )


def test_parser_returns_null_for_malformed_input(frame):
    malformed_texts = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s>[INST]a[/INST]x",
        None,
    ]
    parsed_df = frame("x string", *((text,) for text in malformed_texts)).select(
        ChatTemplate().parse(F.col("x"))
    )
    assert parsed_df.dropna().isEmpty()


def test_handles_nulls_ties_duplicates_and_extra_columns(frame):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "user", "b"),
        *[(None, 1, "assistant", "é")] * 2,
    ]
    turns = frame(TURNS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["body", "end", "part"], F.lit("own"))
    )
    (row,) = format_conversations(turns).collect()
    assert row.formatted == "<s>[ANSWER]é</s>[ANSWER]é</s>[INST]b[/INST][INST]z[/INST]"
    assert [tuple(span) for span in row.loss_spans] == [(11, 2), (25, 2)]
    assert format_conversations(frame(TURNS_SCHEMA)).isEmpty()


def test_splits_long_conversation_into_parts(frame):
    turns = frame(TURNS_SCHEMA, *((1, turn, "user", str(turn)) for turn in range(3)))
    assert collect_sorted_rows(
        format_conversations(turns, part_turns=2), "part", "formatted"
    ) == [
        (0, "<s>[INST]0[/INST][INST]1[/INST]"),
        (1, "<s>[INST]2[/INST]"),
    ]
