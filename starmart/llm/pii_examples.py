"""Synthetic annotated sentences for training until a corpus has its own annotations. All values are fake.

Each sentence has a prefix followed by a value generated from a format. In a format, `#` is a random digit,
`?` a random lower-case letter, `*` a random hexadecimal digit, and a trailing `~` the Luhn check digit.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import nested_literal, let
from starmart.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_remainder,
)

# PII unless the context indicates otherwise.
DISTINCTIVE_FORMATS = {
    "email": (
        "????.????? [at] ?????? [dot] com",
        "??????(at)?????.org",
        "????## at ??????? dot net",
    ),
    "ip": (
        "2001:db8:****:****:****:****:****:****",
        "fe80::***:****:****:****",
        "2001:db8::****:**",
    ),
    "card": (
        "#" * 15 + "~",
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.###~",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "0## #######",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "ES## #### #### #### #### ####",
    ),
}
# PII only when preceded by a matching context keyword.
AMBIGUOUS_FORMATS = {
    "card": ("###############",),
    "phone": ("##########", "### ### ###"),
}
# Never PII: dates, times, ranges, amounts, versions, ISBNs and machine identifiers.
NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#-0#-19##",
        "20##-0#-1# 1#:##:##",
        "1#:##:##",
        "19##-20##",
        "19## 19## 20##",
        "## ## ## ##",
    ),
    *(
        "# ### ###",
        "#######",
        "########",
        "0.################",
        "#.##########",
        "1#.#.####.###",
        "###.###.###.9##",
    ),
    *(
        "978-#-###-#####-#",
        "16###########",
        "####################",
        "??##########",
        "/???/################/",
    ),
)
FILLERS = (
    "",
    "It was ",
    "see below: ",
    "und dann ",
    "voir aussi ",
    "y luego ",
    "Thanks,\n",
    "(",
    "in 2019, ",
)
ENDINGS = (
    "",
    ".",
    ", thanks",
    " and more",
    " oder später",
    "\n",
    ")",
    "!",
    " ###.##.###.## was logged",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with their PII spans in `pii`. Different seeds produce different sentences."""

    def hash_row(*salt: Column | str) -> Column:
        return F.xxhash64("id", F.lit(seed), *map(F.lit, salt))

    def choose(options: Column, *salt: Column | str) -> Column:
        return F.get(options, F.pmod(hash_row(*salt), F.size(options)).cast("int"))

    def render(fmt: Column, salt: str) -> Column:
        alphabets = {
            "#": "0123456789",
            "?": "abcdefghijklmnopqrstuvwxyz",
            "*": "0123456789abcdef",
        }
        choices = nested_literal(
            {char: list(alphabet) for char, alphabet in alphabets.items()},
            "map<string, array<string>>",
        )
        rendered_chars = F.transform(
            F.split(fmt, ""),
            lambda char, i: F.coalesce(
                choose(F.try_element_at(choices, char), salt, i), char
            ),
        )
        return let(F.array_join(rendered_chars, ""), with_check_digit)

    def with_check_digit(value: Column) -> Column:
        digit = (10 - luhn_remainder(F.concat(extract_digits(value), F.lit("0")))) % 10
        return F.replace(value, F.lit("~"), digit.cast("string"))

    groups = nested_literal(
        _template_groups(),
        "array<array<struct<kind: string, lead: string, shape: string, unit: string>>>",
    )
    templates = spark.range(0, n_examples, 1, 2).select(
        "id", F.inline(F.array(choose(choose(groups, "family"), "case")))
    )
    parts = templates.select(
        "kind",
        F.concat(
            choose(nested_literal(FILLERS, "array<string>"), "filler"), "lead"
        ).alias("before"),
        render(F.col("shape"), "value").alias("value"),
        F.concat(
            "unit",
            render(choose(nested_literal(ENDINGS, "array<string>"), "ending"), "after"),
        ).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        start.alias("start"), (start + F.length("value")).alias("end"), "kind"
    )
    pii = F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span)))
    return parts.select(
        F.concat("before", "value", "after").alias("text"), pii.alias("pii")
    )


def _template_groups() -> list[list[dict]]:
    """Build the groups of sentence templates. Groups are sampled with equal probability."""
    distinctive = [
        (kind, fmt) for kind, formats in DISTINCTIVE_FORMATS.items() for fmt in formats
    ]
    ambiguous = [
        (kind, fmt) for kind, formats in AMBIGUOUS_FORMATS.items() for fmt in formats
    ]
    numeric = [
        fmt
        for kind, fmt in distinctive + ambiguous
        if kind in ("card", "phone", "ssn") and "~" not in fmt
    ]

    def build_prefixes(keywords: tuple[str, ...]) -> list[str]:
        return [
            phrase.format(word)
            for word, phrase in product(
                keywords, ("{} ", "{}: ", "{} no. ", "my {} is ")
            )
        ]

    groups = [
        [(kind, "", fmt, "") for kind, fmt in distinctive],
        [
            (kind, prefix, fmt, "")
            for kind, fmt in distinctive + ambiguous
            for prefix in build_prefixes(CONTEXT_KEYWORDS[kind])
        ],
        [
            (None, "", fmt, "")
            for fmt in (*NON_PII_FORMATS, *(fmt for _, fmt in ambiguous))
        ],
        [
            (None, prefix, fmt, "")
            for prefix, fmt in product(build_prefixes(NON_PII_KEYWORDS), numeric)
        ]
        + [(None, "", fmt, f" {unit}") for unit, fmt in product(UNITS, numeric)] * 3,
    ]
    return [
        [
            dict(zip(("kind", "lead", "shape", "unit"), template, strict=True))
            for template in group
        ]
        for group in groups
    ]
