from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.operators.timeline import Timeline
from tests.helpers import assert_rows_equal


@pytest.fixture
def lines() -> list[list[tuple]]:
    """Return (key, position, value) rows grouped by key. One key has a run of equal values spanning entire slices."""
    rng = Random(5)
    values_by_key = {
        key: rng.choices([1, 2, None], k=size)
        for key, size in {None: 90, 1: 1, 2: 40, 4: 3}.items()
    }
    values_by_key[3] = [None, *[7] * 200, *rng.choices([1, None], k=100)]
    return [
        [(key, position, value) for position, value in enumerate(values)]
        for key, values in values_by_key.items()
    ]


@pytest.fixture
def timeline(spark, lines, many_slices) -> Timeline:
    df = spark.createDataFrame(
        [row for key_rows in lines for row in key_rows],
        "key long, position long, value long",
    )
    return Timeline.of(df, ["key"], ["position"])


def test_skewed_key_is_distributed_across_slices(timeline):
    slice_sizes = [
        row["count"]
        for row in timeline.rows.where("key = 3").groupBy("_slice").count().collect()
    ]
    assert max(slice_sizes) < sum(slice_sizes) / 4


def test_lag_and_lead_cross_slice_boundaries(timeline, lines):
    expected = []
    for key_rows in lines:
        values = [None, *(value for *_, value in key_rows), None]
        expected += [(*row, values[n], values[n + 2]) for n, row in enumerate(key_rows)]
    value_col = F.col("value")
    assert_rows_equal(
        timeline.with_previous("before", value_col)
        .with_next("after", value_col)
        .frame(),
        expected,
    )


def test_running_totals_continue_across_slices(timeline, lines):
    expected = []
    for key_rows in lines:
        running_totals = list(accumulate(value or 0 for *_, value in key_rows))
        expected += [(*row, n + 1, running_totals[n]) for n, row in enumerate(key_rows)]
    assert_rows_equal(
        timeline.with_running_totals({"n": F.lit(1), "sum": F.col("value")}).frame(),
        expected,
    )


def test_lag_skips_slices_emptied_by_filter(timeline, lines):
    expected = []
    for key_rows in lines:
        changes = [next(run) for _, run in groupby(key_rows, itemgetter(2))]
        positions = [None, *(position for _, position, _ in changes)]
        expected += [(*row, positions[n]) for n, row in enumerate(changes)]
    assert_rows_equal(
        timeline.changes_in(["value"])
        .with_previous("since", F.col("position"))
        .frame(),
        expected,
    )


def test_row_numbering_is_global_without_partition_key(spark, many_slices):
    numbered = Timeline.of(spark.range(100), [], ["id"]).with_running_totals(
        {"n": F.lit(1)}
    )
    assert_rows_equal(numbered.frame(), [(n, n + 1) for n in range(100)])
