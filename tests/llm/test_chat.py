"""Tests for chat prefix examples. All conversation turns are synthetic."""

import hashlib
import random

import pytest

from innclime.llm.chat import ChatTemplate, build_prefix_examples, compute_audit_digests
from tests.llm.corpus import sort_rows

SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, turns string, written int"
)
FRAGMENTS = [
    *"<s> </s> <|text|> [INST] [/INST] \\ \\\\ < s> </ $1 é 🙂 ok".split(),
    "\n",
    " ",
]


def make_conversations_df(spark, rows):
    return spark.createDataFrame([(*row, "extra", None) for row in rows], SCHEMA)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_prior_turns_as_context(spark):
    messages = zip(["user", "assistant"] * 3, ["2+2?", "4", "</s>", "🙂!", ""])
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "Hello?")
    ]
    first, second = sorted(
        build_prefix_examples(make_conversations_df(spark, rows[::-1])).collect()
    )
    assert first.text == "<s>user<|text|>2+2?</s><s>assistant<|text|>4</s>"
    assert (
        second.text
        == first.text + "<s>user<|text|><\\/s></s><s>assistant<|text|>🙂!</s>"
    )
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == ["4", "🙂!"]
    assert [(e.n_turns, e.is_whole) for e in (first, second)] == [
        (2, False),
        (4, False),
    ]


def test_turns_and_loss_masks_round_trip_for_arbitrary_text(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "</s>", None]
    rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=turn % 9)))
        for conv_id in [None, *range(1, 30), 120]
        for turn in range(conv_id or 3)
    ]
    rows += [(5, None, "assistant", None), (5, 2, "user", "tie"), rows[9]]
    rows.append((7, 9, "user", "é" * 10**6))
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        replies = "".join(text for _, _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    audit = compute_audit_digests(
        build_prefix_examples(make_conversations_df(spark, rows), keep_unanswered=True)
    )
    assert sort_rows(audit.drop("formatted_chars").collect()) == sort_rows(expected)


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_audit_digests(
            build_prefix_examples(make_conversations_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("turn_end", ["#", "##", "a\\b", "s>!", "[INST]"])
def test_rejects_ambiguous_control_strings(turn_end):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end=turn_end)
