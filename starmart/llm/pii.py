"""Detect and redact PII using gradient boosting over candidate spans.

Generators produce overlapping candidates, boosted trees score each on its format and context, and a
calibrated per-kind threshold filters them. A candidate that passes strict validation, such as the Luhn
check, is kept regardless of score. Inference is a single narrow transformation using built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import boosting, spans
from starmart.llm.boosting import CalibratedTrees
from starmart.llm.columns import let, prefix_scan, text_or_empty, with_fields
from starmart.llm.pii_candidates import candidates, features
from starmart.sources.scratch import materialize

MAX_TRAINING_CANDIDATES = 50_000


def fit(
    annotated: DataFrame, max_candidates: int = MAX_TRAINING_CANDIDATES
) -> CalibratedTrees:
    """Train a model on rows of `text` with all their PII spans annotated in `pii`.

    A candidate is positive if its start, end and kind match an annotation. At most `max_candidates` are
    sampled by hash. Candidates from 75% of the texts train the trees; the rest are held out for calibration.
    """
    candidates_df = annotated.select(
        F.xxhash64("text").alias("text_hash"),
        "pii",
        F.explode(candidates(text_or_empty())).alias("candidate"),
    )
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    sample_key = F.xxhash64("text_hash", "candidate.start", "candidate.generator")
    sample = materialize(
        candidates_df.where(~candidate["is_certain"])
        .orderBy(sample_key)
        .limit(max_candidates)
        .select(
            "candidate.kind",
            features(candidate).alias("features"),
            F.coalesce(F.exists("pii", matches_candidate), F.lit(False))
            .cast("double")
            .alias("label"),
            (F.pmod("text_hash", F.lit(4)) == 0).alias("is_held_out"),
        )
    )
    return boosting.fit(
        sample.where(~F.col("is_held_out")), sample.where("is_held_out")
    )


def find_pii(docs: DataFrame, model: CalibratedTrees) -> DataFrame:
    """Add a `pii` column of spans sorted by start, each with a `probability` and an `is_certain` flag.

    Certain spans are always included, with probability 1. Other spans are dropped if nested in an
    included span. Each row is evaluated on its text alone, so duplicate rows are preserved and ids
    may be null. Null or empty text has no spans.
    """
    return with_fields(docs, F.struct(_select_spans(model).alias("pii")))


def redact_pii(docs: DataFrame, model: CalibratedTrees) -> DataFrame:
    """Replace the spans that `find_pii` detects in `text` with placeholders such as `[EMAIL]` or `[CARD]`.

    Null text stays null.
    """

    def redact_text(pii_spans: Column) -> Column:
        return spans.redact(
            F.col("text"),
            pii_spans,
            lambda kind: F.format_string("[%s]", F.upper(kind)),
        )

    return with_fields(
        docs, F.struct(let(_select_spans(model), redact_text).alias("text"))
    )


def _select_spans(model: CalibratedTrees) -> Column:
    def score(candidate: Column) -> Column:
        probability = F.when(candidate["is_certain"], 1.0).otherwise(
            model.probability(features(candidate))
        )
        # This field order sorts a span after every enclosing span that is at least as probable.
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~candidate["is_certain"]).alias("is_doubtful"),
            (-probability).alias("minus_probability"),
            candidate["kind"].alias("kind"),
        )

    def to_span(scored: Column) -> Column:
        return F.struct(
            scored["start"].alias("start"),
            (-scored["minus_end"]).alias("end"),
            scored["kind"].alias("kind"),
            (-scored["minus_probability"]).alias("probability"),
            (~scored["is_doubtful"]).alias("is_certain"),
        )

    sorted_spans = F.transform(
        F.sort_array(F.transform(candidates(text_or_empty()), score)), to_span
    )
    accepted_spans = F.filter(
        sorted_spans, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    return let(accepted_spans, _certain_or_outermost)


def _certain_or_outermost(ordered: Column) -> Column:
    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return span["is_certain"] | prev_max_end.isNull() | (span["end"] > prev_max_end)

    running_max_ends = prefix_scan(ordered["end"], F.greatest)
    return let(
        running_max_ends,
        lambda ends: F.filter(
            ordered, lambda span, i: should_keep(span, F.get(ends, i - 1))
        ),
    )
