"""Test text quality metrics and rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from starmart.llm.quality import Rule, assess_quality, keep_passing
from tests.helpers import get_final_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    uses_python_udf,
    with_clashing_columns,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "b", "é😀", "#*", "|", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x x",
        *("".join(rng.choices(fragments, k=n)) for n in range(1, 200)),
    ]
    assert collect_rows(
        assess_quality(documents(spark, texts)), "doc_id", *MEASURES
    ) == [(doc_id, *reference_measures(text)) for doc_id, text in enumerate(texts)]


def test_long_texts_are_not_truncated(spark):
    words = generate_prose(random.Random(2), 200_000)
    texts = [" ".join(words + words[:7]), "again " * 200_000]
    assert collect_rows(
        assess_quality(documents(spark, texts)), "doc_id", *MEASURES
    ) == [(doc_id, *reference_measures(text)) for doc_id, text in enumerate(texts)]


def test_each_rule_rejects_only_violating_documents(spark):
    words = generate_prose(random.Random(3), 120)
    lines = [" ".join(words[i : i + 12]) for i in range(0, 120, 12)]
    phrases = [" ".join(words[i : i + 3]) for i in range(0, 120, 3)]
    cases = {
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["length"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_phrases"],
        " ".join(word * 3 if len(word) == 6 else word for word in words): [
            "word_length"
        ],
        " ".join(words) + " " + "#" * 13: ["symbols"],
        " ".join(word for word in words if len(word) == 6): ["stop_words"],
        "\n".join(phrase + " " * 30 + "\nmenu\nmenu" for phrase in phrases): [
            "repeated_lines"
        ],
        "\n".join(phrases): ["short_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
    }
    assert collect_rows(
        assess_quality(documents(spark, cases)), "doc_id", "failed_rules", "kept"
    ) == [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(cases.values())
    ]


def test_supports_custom_rules_and_stop_words(spark):
    docs = documents(spark, ["si o no", "ja oder nein", None])
    rules = [Rule("italian", "n_stop_words", per="n_words", at_least=0.5)]
    assert collect_rows(
        keep_passing(docs, rules, stop_words={"si", "o"}), "doc_id"
    ) == [(0,), (2,)]
    assert keep_passing(docs, []).count() == 3
    with pytest.raises(ValueError, match="n_verses"):
        assess_quality(docs, [Rule("poetry", "n_verses", at_least=1)])


def test_handles_edge_case_rows_and_clashing_columns(spark):
    text = " ".join(generate_prose(random.Random(4), 60))
    docs = spark.createDataFrame(
        [(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string"
    )
    clashing_docs = with_clashing_columns(docs, "kept", "n_words")
    assert collect_rows(
        assess_quality(clashing_docs), "doc_id", "n_words", "kept", "row"
    ) == [
        (1, 60, True, "theirs"),
        (1, 60, True, "theirs"),
        (2, 0, False, "theirs"),
        (None, 60, True, "theirs"),
    ]
    assert collect_rows(keep_passing(clashing_docs)) == collect_rows(
        clashing_docs.where("text IS NOT NULL")
    )
    assert assess_quality(docs.limit(0)).collect() == []


def test_quality_filter_avoids_shuffle_and_tokenizes_once(spark):
    passing_docs = (
        assess_quality(documents(spark, ["a b"]))
        .where("kept")
        .select("doc_id", "n_words")
    )
    plan = get_final_plan(passing_docs)
    assert (
        "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
        and not uses_python_udf(passing_docs)
    )
