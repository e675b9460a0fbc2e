"""Threshold-based quality rules, compiled into a single projection of built-in functions.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and counted only if they
contain a word. Evaluation needs no shuffle and runs no Python on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let, text_or_empty, with_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
BULLET_LINE = r"\A\s*[-*•‣◦]\s"
SHORT_LINE_CHARS = 30

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())


class Rule(NamedTuple):
    """A document passes if `measure`, divided by the measure `per` if given, is within the bounds.

    Bounds are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# Baseline filters for any corpus, regardless of language or genre.
BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("short_lines", "n_short_lines", per="n_lines", at_most=0.9),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality measures, the names of any `failed_rules`, and a `kept` flag that is true if none failed.

    Rules can reference these measures:

    - `n_words`, `word_chars` (code points in words), `n_symbols` and `n_stop_words`;
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence;
    - `n_lines`, `n_dup_lines` (duplicates of an earlier line), `n_short_lines` and `n_bullet_lines`.

    Each row is evaluated on its text alone, so duplicate rows are preserved and ids may be null. All
    measures are 0 for null or empty text. The cost is O(n log n) for a text of n words.
    """
    return with_fields(docs, _evaluate_rules(rules, stop_words))


def keep_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the documents that `assess_quality` marks as `kept`, leaving their columns unchanged."""
    return docs.where(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    text = text_or_empty()

    def evaluate(words: Column, lines: Column) -> Column:
        measures = _compute_measures(text, words, lines, stop_words)
        if unknown := {
            name for rule in rules for name in (rule.measure, rule.per) if name
        } - set(measures):
            raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")

        def apply_rules(measure_values: Column) -> Column:
            violations = F.array(
                *[
                    F.when(_violates_rule(rule, measure_values), rule.name)
                    for rule in rules
                ]
            )
            failed = F.array_compact(violations.cast("array<string>"))
            values = [measure_values[name].alias(name) for name in measures]
            return F.struct(
                *values,
                failed.alias("failed_rules"),
                (F.size(failed) == 0).alias("kept"),
            )

        return let(
            F.struct(
                *[value.cast("long").alias(name) for name, value in measures.items()]
            ),
            apply_rules,
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: evaluate(words, lines))
    )


def _violates_rule(rule: Rule, measures: Column) -> Column:
    value = (
        F.try_divide(measures[rule.measure], measures[rule.per])
        if rule.per
        else measures[rule.measure]
    )
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _compute_measures(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> dict[str, Column]:
    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_stop_words": count_if(
            words, lambda word: F.lower(word).isin(sorted(stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_short_lines": count_if(
            lines, lambda line: F.length(line) < SHORT_LINE_CHARS
        ),
        "n_bullet_lines": count_if(lines, lambda line: line.rlike(BULLET_LINE)),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sort packed (hash, position) longs and compare text only on equal hashes."""

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    hash_matches = _entries_with_duplicate_keys(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    candidates = F.transform(
        hash_matches, lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    trigrams = F.transform(
        candidates,
        lambda start: F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        ),
    )
    repeated = _entries_with_duplicate_keys(trigrams, lambda entry: entry["run"])[
        "start"
    ]
    covered = F.array_distinct(
        F.flatten(
            F.transform(repeated, lambda start: F.array(start, start + 1, start + 2))
        )
    )
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` is not unique. `key` must be the entries' leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(F.get(ordered, i - 1)))
            | (key(entry) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(entries), keep_duplicates)
