"""Find, format and redact text spans using built-in Spark functions.

A *span* is a struct with a `start`, an exclusive `end` (both zero-based code point offsets) and a
`kind`. None of these functions rescans the text for each span.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.columns import let, prefix_scan

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, where: Column) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex `pattern`, which must never match the empty string.

    Each match has a `start`, `end` and `value`, plus the text `before` and `after` it, up to the
    adjacent match. Rows for which `where` is not true are skipped and get an empty array.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.get(gaps, i).alias("before"),
                F.get(gaps, i + 1).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(
        F.when(where, F.regexp_extract_all(text, F.lit(pattern), 0)),
        build_matches_or_empty,
    )


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by start and then by position in `kinds`."""
    kind_order = F.lit(list(kinds))
    sortable_entries = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.array_position(kind_order, span["kind"]).alias("rank"),
            span["end"].alias("end"),
            F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry"),
        ),
    )
    return F.array_join(F.sort_array(sortable_entries)["entry"], ",")


def redact(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `placeholder(kind)`. `spans` must be sorted by start.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    # UTF-32 uses four bytes per code point, so slicing does not require scanning from the start.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), chunk), "UTF-32")

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            cursor = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= cursor,
                F.concat(
                    slice_text(utf32, cursor, span["start"]), placeholder(span["kind"])
                ),
            )

        tail = slice_text(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(running_max_ends, lambda ends: replace_spans(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
