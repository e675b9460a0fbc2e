"""Candidate span generation and feature extraction for PII detection.

The generators favour recall, so candidates overlap and include false positives such as order numbers,
versions and times. Four generators have a strict validator; a candidate that passes it is *certain*.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.columns import let
from starmart.llm.spans import find_matches

CHECKED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CHECKED_KINDS, "ssn", "iban")

# Shorter candidates are dropped unless they are certain.
MIN_CANDIDATE_CHARS = 7
CONTEXT_CHARS = 24

# Context cues in four languages: keywords that precede PII, keywords that precede other numbers, and units.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    *("order", "invoice", "tracking", "serial", "ticket", "ref", "sku", "isbn"),
    *("version", "build", "timestamp", "total"),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)
UNITS = ("€", "eur", "usd", "bytes", "km", "kg", "ms")


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, modulo 10, of up to 19 digits. It is 0 for a valid card number."""

    def add_digit(padded: Column, acc: Column, pos: Column) -> Column:
        digit = F.ascii(F.substring(padded, pos, 1)) - ord("0")
        return acc + F.when(pos % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(
            2 * digit - 9
        )

    positions = F.sequence(F.lit(1), F.lit(19))
    return let(
        F.lpad(digits, 19, "0"),
        lambda padded: F.aggregate(
            positions, F.lit(0), lambda acc, pos: add_digit(padded, acc, pos)
        )
        % 10,
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A regex `pattern` with a cheaper prefilter, `trigger`, which every match of `pattern` must contain."""

    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: F.lit(False)


_DIGIT = "[0-9]"
_OBFUSCATED_AT = r"(?:\x20?[\[(]at[\])]\x20?|\x20at\x20(?=[\w-]++\x20dot\x20))"
_OBFUSCATED_DOT = r"(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.)"

# Quantifiers are possessive and matches are anchored to the start of a run or the end of the previous
# match. Matching therefore takes linear time and constant stack on any run of letters or digits.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"(?i)at[\])]|\x20dot\x20",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<![0-9])[0-9]{4}([\x20.-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[\x20./-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![0-9])0[0-9](?:[\x20.][0-9]{2}){4}(?![0-9])"
    ),
    CandidateGenerator("ssn", _DIGIT, r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
)


def candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, with their `generator` index and `is_certain` flag.

    Each span also carries its `value` and the context `before` and `after` it, for use by `features`.
    """
    triggers = list(
        dict.fromkeys(generator.trigger for generator in CANDIDATE_GENERATORS)
    )

    def generate_spans(
        index: int, generator: CandidateGenerator, triggered: Column
    ) -> Column:
        return F.transform(
            find_matches(
                text,
                generator.pattern,
                where=triggered[triggers.index(generator.trigger)],
            ),
            lambda match: F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.lit(generator.kind).alias("kind"),
                F.lit(index).alias("generator"),
                generator.is_certain(match["value"]).alias("is_certain"),
                match["value"].alias("value"),
                F.substring(match["before"], -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(match["after"], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    all_spans = let(
        F.array(*[text.rlike(trigger) for trigger in triggers]),
        lambda triggered: F.concat(
            *[
                generate_spans(*entry, triggered)
                for entry in enumerate(CANDIDATE_GENERATORS)
            ]
        ),
    )
    return F.filter(
        all_spans,
        lambda span: span["is_certain"]
        | (span["end"] - span["start"] >= MIN_CANDIDATE_CHARS),
    )


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's format and surrounding context."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])

    def build_regex(words: tuple[str, ...]) -> str:
        return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"

    regex_by_kind = F.create_map(
        *[
            F.lit(part)
            for kind, words in CONTEXT_KEYWORDS.items()
            for part in (kind, build_regex(words))
        ]
    )
    format_features = [
        candidate["generator"],
        F.length(value),
        F.length(extract_digits(value)),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[A-Za-z]", " ", r"\.", "-", ":", "[(+]")
        ],
        value.startswith("0"),
        _is_card(value),
    ]
    context_features = [
        F.regexp_like(before, regex_by_kind[candidate["kind"]]),
        before.rlike(build_regex(NON_PII_KEYWORDS)),
        after.rlike(rf"\A ?{build_regex(UNITS)}"),
        before.rlike(r"(?:[\w/#=+(-]|[0-9][.,])\z")
        | after.rlike(r"\A(?:[\w/]|[.,-][0-9])"),
        before.rlike(r"[0-9)] \z") | after.rlike(r"\A [0-9]"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
