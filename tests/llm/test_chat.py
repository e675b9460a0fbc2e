"""Tests for chat formatting, using literal examples and an exact round trip. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat import TEMPLATE, Template, expand_replies, trainable_text
from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def parse_and_collect(examples, template=TEMPLATE) -> list[tuple]:
    parsed = examples.select(
        "conv_id", "n_turns", template.parse(F.col("text")), trainable_text(template)
    )
    return sort_rows(
        (conv_id, n, list(map(tuple, turns)), reply)
        for conv_id, n, turns, reply in parsed.collect()
    )


def test_expands_each_reply_with_preceding_turns(spark):
    turns = [
        (1, 2, "user", "And?"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "</s>"),
        (1, 1, "assistant", "Yes"),
    ]
    first = "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Yes<|end|>"
    second = (
        first + r"<|turn|>user<|text|>And?<|end|><|turn|>assistant<|text|><\/s><|end|>"
    )
    examples = expand_replies(
        spark.createDataFrame([*turns, (2, 0, "user", "Anyone?")], SCHEMA)
    )
    assert collect_rows(examples) == [
        (1, first, 2, False, 54, 57),
        (1, second, 4, True, 120, 125),
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, Template("{start}", "{say}", "{stop}", ("$end",))]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(f"{control[0]}\\{control[1:]}" for control in template.controls),
    ]
    fragments += ["\\", "<", "[", "{", "|>", "|end", "$1", "s>", "\n", "😀", " "]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        f"odd\n{template.divider}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    rows, expected = [], []
    for conv_id, length in enumerate([*range(1, 12), 130]):
        turns = [(rng.choice(roles), rng.choice(texts)) for _ in range(length)]
        rows += [(conv_id, 10 * i, role, text) for i, (role, text) in enumerate(turns)]
        turns = [(role or "", text or "") for role, text in turns]
        for n, (role, text) in enumerate(turns, 1):
            if role == "assistant" or n == length:
                expected.append(
                    (conv_id, n, turns[:n], text if role == "assistant" else "")
                )
    rng.shuffle(rows)
    examples = expand_replies(
        spark.createDataFrame(rows, SCHEMA), template, keep_unanswered=True
    )
    assert parse_and_collect(examples, template) == expected
    for example in examples.collect():
        counts = [example.text.count(control) for control in template.controls]
        assert counts == [example.n_turns] * 3 + [0] * len(template.reserved)


def test_long_reply_is_not_truncated(spark):
    reply = "<" + "\\" * 300_000 + "é[INST]" * 50_000
    examples = expand_replies(
        spark.createDataFrame([(1, 0, "assistant", reply)], SCHEMA)
    )
    assert parse_and_collect(examples) == [(1, 1, [("assistant", reply)], reply)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    turns = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA), "turns", "n_turns", "targets"
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert parse_and_collect(expand_replies(turns)) == [
        (None, 4, expected_turns, "last")
    ]
    assert expand_replies(turns.limit(0)).collect() == []


@pytest.mark.parametrize("reserved", [("<<SYS>>",), ("<|end|>!",), ("#",), ("<a\\b>",)])
def test_rejects_control_strings_that_cannot_be_escaped_reversibly(reserved):
    with pytest.raises(ValueError, match="control string"):
        Template(reserved=reserved)
