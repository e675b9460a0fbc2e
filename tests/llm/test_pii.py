"""Test PII detection: rule-based spans against reference regexes, and the model on held-out sentences.

All names, addresses and numbers in this file are synthetic.
"""

import random
import re

import pytest

from starmart.llm import pii
from starmart.llm.pii_examples import generate_synthetic_examples
from tests.helpers import get_final_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


STRICT_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple[int, int, str]]:
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in STRICT_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_synthetic_examples(spark))


def redact_texts(spark, model, texts) -> list[str | None]:
    return [
        row.text
        for row in sorted(pii.redact_pii(documents(spark, texts), model).collect())
    ]


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.example",
        "_x",
        "@",
        ".",
        ".",
        "0",
        "25",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1",
        "(555)",
    ]
    fragments += ["555-0100", " ", " ", "-", "😀", "000", "30569309025904"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=10)) for _ in range(600)),
    ]
    rows = sorted(pii.find_pii(documents(spark, texts), model).collect())
    expected = [find_strict_spans(text) for text in texts]
    assert {kind for spans in expected for _, _, kind in spans} == set(STRICT_DETECTORS)
    assert [
        sorted(span[:3] for span in row.pii if span.is_certain) for row in rows
    ] == expected


def test_accuracy_and_calibration_on_held_out_sentences(spark, model):
    held_out = generate_synthetic_examples(spark, 3_000, seed=1).withColumnRenamed(
        "pii", "truth"
    )
    rows = pii.find_pii(held_out, model).collect()
    expected = [(i, *span) for i, row in enumerate(rows) for span in row.truth]
    detected = {(i, *span[:3]): span for i, row in enumerate(rows) for span in row.pii}
    model_probs = {
        key: span.probability for key, span in detected.items() if not span.is_certain
    }
    precision = len(model_probs.keys() & set(expected)) / len(model_probs)
    assert (
        len(detected.keys() & set(expected)) / len(expected) > 0.95 and precision > 0.95
    )
    assert sum(model_probs.values()) / len(model_probs) == pytest.approx(
        precision, abs=0.02
    )


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "Please call 2025550143 tonight.": "Please call [PHONE] tonight.",
        "The counter stood at 2025550143 tonight.": None,
        "She paid with 4111 1111 1111 1112 again.": "She paid with [CARD] again.",
        "Tracking number 4111 1111 1111 1112 was issued.": None,
        "Reach me on (202) 555-0143, or not.": "Reach me on [PHONE], or not.",
        "Write to jo.doe [at] mail [dot] example please.": "Write to [EMAIL] please.",
        "Both 4111111111111111 5500005555555559 were charged.": "Both [CARD] [CARD] were charged.",
        "SSN 000-12-3456 and host 2001:db8::8a2e:370:7334.": "SSN [SSN] and host [IP].",
        "Pay to DE00 1234 5678 9012 3456 78 today.": "Pay to [IBAN] today.",
        "On 2024-03-17 at 14:05:59, version 2.0 sold 1 250 000 times for 19.99 EUR, up 3.1415926535897932.": None,
    }
    assert redact_texts(spark, model, cases) == [
        redacted or original for original, redacted in cases.items()
    ]


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark, model):
    non_pii_texts = ["a" * 400_000 + " @", "7" * 400_000, "1-" * 200_000]
    texts = [*non_pii_texts, "x@y" + ".z" * 200_000, "é a@b.example " * 20_000]
    assert redact_texts(spark, model, texts) == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_edge_case_rows_and_clashing_columns(spark, model):
    assert redact_texts(spark, model, EDGE_CASE_TEXTS) == list(EDGE_CASE_TEXTS)
    rows = [(1, "a@b.example"), (1, "a@b.example"), (None, None)]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "pii"
    )
    result = pii.find_pii(docs, model).selectExpr("doc_id", "size(pii)", "row")
    assert collect_rows(result) == [
        (1, 1, "theirs"),
        (1, 1, "theirs"),
        (None, 0, "theirs"),
    ]
    assert "Exchange" not in get_final_plan(result) and not uses_python_udf(result)
    assert pii.find_pii(docs.limit(0), model).collect() == []


def test_fit_requires_labelled_candidates(spark):
    with pytest.raises(ValueError, match="too few"):
        pii.fit(generate_synthetic_examples(spark, 0))
