"""Detect credentials with regular expressions, using a trigram index as a prefilter.

Each rule's regex is translated into a Boolean trigram query. The regex only runs on documents whose
postings satisfy that query; a rule with no required trigram runs on every document. Text is
processed with built-in Spark functions only.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import spans, trigrams
from starmart.llm.columns import text_or_empty, unwrap, with_fields, wrap
from starmart.llm.shuffles import number_hot_rows, settle

PLACEHOLDER = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule. A `pattern` match is reported only if its `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"(?<!\w)gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<!\w)bearer [A-Za-z0-9+/_.~=-]{32,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column with the spans of each rule's leftmost, non-overlapping matches.

    `index` is a persisted result of `trigrams.build_index` for these documents. If omitted, an index
    is built for just the trigrams the rules need.

    Every row is returned exactly once; null or empty text has no secrets. Rows with a duplicate or
    null id share postings, but each is verified against its own text. Postings for a hot id are not
    selective, so its rows are distributed across tasks and checked against every rule.
    """
    return unwrap(_scan(docs, rules, index), "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in `text` with `PLACEHOLDER`. Null text stays null."""
    redacted = spans.redact(
        F.col("row.text"), F.col("secrets"), lambda _: F.lit(PLACEHOLDER)
    )
    return unwrap(_scan(docs, rules, index), redacted.alias("text"))


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {rule.kind: trigrams.regex_to_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    if index is None:
        index = trigrams.build_index(
            docs, only=trigrams.collect_trigrams(index_queries.values())
        )
    # Materialize the candidates so Spark knows their size and only shuffles the text if they are too large to broadcast.
    candidates = settle(trigrams.search(index, index_queries))
    df = number_hot_rows(wrap(docs, F.col("doc_id").alias("key")), "key")
    candidate_key = F.struct(
        F.col("doc_id").alias("key"), F.lit(None).cast("long").alias("serial")
    )
    df = df.join(candidates, F.struct("key", "serial") == candidate_key, "left")
    is_hot = F.isnotnull("serial")

    rule_spans = [
        _find_rule_matches(
            rule,
            (
                is_hot | F.array_contains("satisfied", rule.kind)
                if rule.kind in index_queries
                else F.lit(True)
            ),
        )
        for rule in rules
    ]
    return with_fields(
        df, F.struct(F.sort_array(F.concat(*rule_spans)).alias("secrets"))
    )


def _find_rule_matches(rule: SecretRule, is_candidate: Column) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = (
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )
        return F.length(secret) >= rule.min_length

    def to_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    matches = spans.find_matches(
        text_or_empty("row.text"), rule.pattern, where=is_candidate
    )
    return F.transform(F.filter(matches, meets_min_length), to_span)
