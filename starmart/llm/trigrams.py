"""Build an inverted trigram index and translate regular expressions into Boolean queries against it.

The index and queries are lowercased, and queries only use ASCII trigrams. A query may return false
positives, but never rejects a document that matches the regex.
"""

import itertools
import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import nested_literal, let, text_or_empty

# Subexpressions that can match more strings than this are not expanded into literals.
MAX_EXPANSIONS = 16

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Syntax that differs between Python and Java: nested and intersected classes, \v, octal escapes, the u and x flags.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return whether a document with the trigram array `doc_trigrams` satisfies the query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, term)
                if isinstance(term, str)
                else term.holds(doc_trigrams)
            )
            for term in self.terms
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


MATCH_ALL = Query(True, ())


def regex_to_query(pattern: str) -> Query:
    """Return a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required.

    Only syntax common to Java and Python is analyzed. Any other pattern also yields `MATCH_ALL`.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(regex_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build the postings: one (`trigram`, `doc_id`) row for each distinct trigram of each text.

    A full index can be persisted and reused for any regex; sorting it by trigram lets queries skip
    most of the data. For one-off use, pass the required trigrams in `only`.
    """
    lowercased = F.lower(text_or_empty())
    if only is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(lowercased, F.lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        query_trigrams = nested_literal(sorted(only), "array<string>")
        doc_trigrams = let(
            lowercased,
            lambda text: F.filter(
                query_trigrams, lambda trigram: text.contains(trigram)
            ),
        )
    return docs.select(F.explode(doc_trigrams).alias("trigram"), "doc_id")


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that matches at least one query, with the matching query names in `satisfied`.

    Grouping the postings by document evaluates all unions and intersections in one pass. Common
    trigrams therefore cause no skew, and each group is bounded by the number of query trigrams.
    """
    postings = index.where(
        F.col("trigram").isin(sorted(collect_trigrams(queries.values())))
    )
    trigrams_by_doc = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("present")
    )
    query_names = F.array(
        *[
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        ]
    )
    results = trigrams_by_doc.select(
        "doc_id", F.array_compact(query_names.cast("array<string>")).alias("satisfied")
    )
    return results.where(F.size("satisfied") > 0)


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    return set().union(*(query.trigrams() for query in queries))


def _combine(needs_all: bool, terms: Iterable[str | Query]) -> Query:
    terms = list(dict.fromkeys(terms))
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms = [term for term in terms if term != MATCH_ALL]
    return (
        terms[0]
        if len(terms) == 1 and isinstance(terms[0], Query)
        else Query(needs_all, tuple(terms))
    )


def _any_literal_query(literals: set[str]) -> Query:
    queries = (
        _combine(True, (literal[i : i + 3] for i in range(len(literal) - 2)))
        for literal in sorted(literals)
    )
    return _combine(False, queries)


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build the query for a sequence, expanding adjacent nodes together where possible since trigrams span them."""
    required, literals = [], {""}
    for node in nodes:
        expansions = _expand_node(node)
        if extended := _concatenate(literals, expansions):
            literals = extended
        else:
            required += [
                _any_literal_query(literals),
                MATCH_ALL if expansions else _inner_query(node),
            ]
            literals = expansions or {""}
    return _combine(True, [*required, _any_literal_query(literals)])


def _inner_query(node: tuple) -> Query:
    """Build a query from the children of a node that cannot be expanded into literals."""
    opcode, args = node
    if opcode is syntax.BRANCH:
        return _combine(False, map(_sequence_query, args[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and args[0] > 0):
        return _sequence_query(args[-1])
    return MATCH_ALL


def _expand_node(node: tuple) -> set[str] | None:
    """Return every string a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    opcode, args = node
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is syntax.RANGE:
        return _union_expansions(
            _expand_node((syntax.LITERAL, code)) for code in range(args[0], args[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_expansions(map(_expand_node, args))
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, args[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode in _REPEATS and args[1] <= MAX_EXPANSIONS:
        min_repeats, max_repeats, body = args
        return _union_expansions(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concatenate, map(_expand_node, nodes), {""})


def _concatenate(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None:
        return None
    return _union_expansions(
        [{head + tail for head, tail in itertools.product(heads, tails)}]
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    merged: set[str] = set()
    for expansions in alternatives:
        if expansions is None or len(merged := merged | expansions) > MAX_EXPANSIONS:
            return None
    return merged
