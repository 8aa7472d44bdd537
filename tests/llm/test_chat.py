"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from marketlens.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.support import assert_same_rows, collect_dicts

SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<t>", "<:>", "</t>", reserved=["[INST]"])


def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(("said", "first", "cuts"), lit("theirs"))
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hé 😀"),
        ("assistant", "a</t>"),
        ("assistant", None),
        ("user", "[INST]"),
    ]
    first = "<t>user<:>hé 😀</t><t>assistant<:>a<\\/t></t>"
    second = first + "<t>assistant<:></t>"
    assert_same_rows(
        expand_replies(
            turns(spark, [(1, i, *message) for i, message in enumerate(messages)]),
            SHORT_TEMPLATE,
        ),
        [
            (1, 0, first, 33, 39, True, False),
            (1, 1, second, 58, 58, True, False),
            (1, 2, second + "<t>user<:>[\\INST]</t>", 79, 79, False, True),
        ],
    )


def test_random_conversations_round_trip_through_examples(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "/s>",
        "|im_end|>",
        "INST]",
        "\n",
        " ",
        "é",
        "$0",
        "\\E",
    ]

    def generate_text() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(7)))
            if rng.random() < 0.9
            else None
        )

    roles = ["user", "assistant", "assistant", "system", None, "<|im_sep|>x\n"]
    turn_counts = {**{conv_id: rng.randint(1, 6) for conv_id in range(60)}, 60: 150}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(n_turns)]),
            rng.choice(roles),
            generate_text(),
        )
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]
    rows += [*rows[:5], (61, 0, "assistant", "long " * 200_000)]
    examples = expand_replies(
        turns(spark, [*rows, (None, 0, "assistant", "no conversation")])
    )

    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        messages = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        replies = "".join(text for *_, role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in messages)
        n_replies = [role for _, role, _ in conv_rows].count("assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                digest(transcript),
                len(replies),
                digest(replies),
                n_replies,
            )
        )
    assert_same_rows(audit_examples(examples).drop("formatted_chars"), expected)
    assert not any(
        token in example["text"]
        for example in collect_dicts(examples)
        for token in template.reserved
    )


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_replies(turns(spark, []))).isEmpty()


def test_rejects_template_that_cannot_round_trip():
    with pytest.raises(ValueError, match="opener"):
        ChatTemplate(reserved=["<<SYS>>"])
