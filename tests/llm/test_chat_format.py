"""Round-trip tests for conversation formatting. All turns are synthetic."""

from __future__ import annotations

import random

from sparkathlon.llm.chat_format import (
    format_conversations,
    parse_turns,
    extract_trained_texts,
)
from tests.llm.corpora import uses_python_udf, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "c"),
        (1, 1, "user", "é </s>"),
        (1, 2, "assistant", "ab"),
    ]
    result_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    row = result_df.first()
    assert (
        row.formatted
        == "<|start|>user<|text|>é <\\/s><|end|>\n<|start|>assistant<|text|>ab<|more|>c<|end|>\n"
    )
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"ab", b"c"]
    assert row.n_messages == 2 and not uses_python_udf(result_df)
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<|>\\[\n😀",
        "<|end|>\n",
        "<|more|>",
        "<|text|>",
        "</s>",
        "/s>",
        "[INST]",
        "INST]",
        "$1",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice([*roles, generate_text()]),
            generate_text(),
        )
        for _ in range(600)
    ]
    rows += [
        *rows[:20],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "<" + "\\" * 500_000 + "|"),
    ]
    rows += [(72, turn, rng.choice(roles), generate_text()) for turn in range(20_000)]
    expected_by_conv_id = {}
    for conv_id, turn, role, text in rows:
        expected_by_conv_id.setdefault(conv_id, []).append(
            (-1 if turn is None else turn, role or "", text or "")
        )

    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    parsed_df = formatted_df.select(
        "conv_id",
        "formatted",
        parse_turns("formatted"),
        extract_trained_texts("formatted", "loss_spans"),
    )
    for conv_id, formatted_text, turns, trained_texts in parsed_df.collect():
        expected_turns = [turn[1:] for turn in sorted(expected_by_conv_id.pop(conv_id))]
        assert (
            list(map(tuple, turns)) == expected_turns
            and "</s>" not in formatted_text
            and "[INST]" not in formatted_text
        )
        assert trained_texts == [
            text for role, text in expected_turns if role == "assistant"
        ]
    assert not expected_by_conv_id
