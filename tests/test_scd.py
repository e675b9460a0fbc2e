"""Test slowly changing dimensions against a worked example and a row-by-row reference implementation."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators import scd
from starmart.operators.incremental import upsert
from starmart.operators.scd import OPEN_END
from starmart.operators.scd_changes import (
    detect_changes,
    find_invalid_intervals,
    plan_merge,
    plan_repair,
)
from tests.helpers import assert_rows_equal, collect_rows

FEED = scd.Feed(
    key=["id"],
    time="day",
    tracked=["city", "tier"],
    untracked=["name"],
    tie_break=["n"],
)
SCHEMA = "n long, id long, name string, city string, tier string, day date"
JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))

OBSERVATIONS = [
    (1, 1, "Ana", "Oslo", "basic", JAN),
    (2, 1, "Anna", "Oslo", "basic", FEB),
    (3, 1, "Anna", None, "basic", MAR),
    (4, 1, "Ann", None, "basic", APR),
    (5, 2, "Bo", "Rome", "gold", JAN),
    (6, 2, "Bo", "Bern", "gold", FEB),
    (7, 2, "Bo", "Rome", "basic", FEB),
    (8, 2, "Bo", "Rome", "gold", MAR),
    (9, 2, "Bo", "Lima", "gold", None),
    (10, 3, "Cy", "Kiel", None, None),
]


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(OBSERVATIONS, SCHEMA)


@pytest.fixture(scope="module")
def history(feed):
    return scd.type2(feed, FEED).checkpoint()


def build_expected_versions(rows, open_end=OPEN_END) -> list[tuple]:
    deduplicated = {
        (key, day): values for _, key, *values, day in sorted(rows) if day is not None
    }
    versions = []
    for (key, day), (name, *tracked) in sorted(deduplicated.items()):
        previous = versions[-1] if versions and versions[-1][0] == key else None
        if previous and previous[2:4] == tracked:
            continue
        if previous:
            previous[5:] = [day, False]
        versions.append([key, name, *tracked, day, open_end, True])
    return [tuple(version) for version in versions]


def test_types_0_and_1_prefer_dated_rows_but_keep_every_key(feed):
    undated_row = (3, "Cy", "Kiel", None, None)
    earliest_rows = [
        (1, "Ana", "Oslo", "basic", JAN),
        (2, "Bo", "Rome", "gold", JAN),
        undated_row,
    ]
    latest_rows = [
        (1, "Ann", None, "basic", APR),
        (2, "Bo", "Rome", "gold", MAR),
        undated_row,
    ]
    assert_rows_equal(scd.type0(feed, FEED), earliest_rows)
    assert_rows_equal(scd.type1(feed, FEED), latest_rows)


def test_type_2_opens_versions_for_tracked_changes_only(history):
    expected = [
        (1, "Ana", "Oslo", "basic", JAN, MAR, False),
        (1, "Anna", None, "basic", MAR, OPEN_END, True),
        (2, "Bo", "Rome", "gold", JAN, FEB, False),
        (2, "Bo", "Rome", "basic", FEB, MAR, False),
        (2, "Bo", "Rome", "gold", MAR, OPEN_END, True),
    ]
    assert_rows_equal(history.drop("version_key"), expected)
    assert find_invalid_intervals(history, ["id"]).isEmpty()


def test_type_3_uses_previous_row_even_if_unchanged(feed):
    expected = [
        (1, "Ann", "basic", "basic", APR),
        (2, "Bo", "gold", "basic", MAR),
        (3, "Cy", None, None, None),
    ]
    assert_rows_equal(scd.type3(feed, FEED, ["tier"]), expected)


def test_type_6_propagates_null_current_value(feed):
    versions = scd.type6(feed, FEED, ["city"]).where("id = 1")
    assert_rows_equal(
        versions,
        [(1, "Oslo", None, JAN, MAR, False), (1, None, None, MAR, OPEN_END, True)],
    )


def test_type_2_is_deterministic_without_tie_break_columns(feed):
    no_tie_break = replace(FEED, tie_break=())
    assert collect_rows(scd.type2(feed, no_tie_break)) == collect_rows(
        scd.type2(feed.sort(-feed.n).coalesce(1), no_tie_break)
    )


def test_as_of_includes_valid_from_and_excludes_valid_to(history):
    assert collect_rows(scd.as_of(history, FEB), "id", "tier") == [
        (1, "basic"),
        (2, "basic"),
    ]
    assert scd.as_of(history, JAN - timedelta(1)).isEmpty()
    assert scd.as_of(history, OPEN_END).count() == 2
    null_valid_to_df = history.selectExpr(
        "valid_from", "IF(is_current, NULL, valid_to) AS valid_to"
    )
    assert scd.as_of(null_valid_to_df, MAY).count() == 2


def test_point_in_time_join_leaves_gaps_unmatched(spark, history):
    history_with_gap = history.where("tier = 'gold'")
    facts = spark.createDataFrame(
        [(2, day) for day in (JAN, FEB, MAR, MAY, None)], "id long, day date"
    )
    joined = scd.join_versions(facts, history_with_gap, ["id"], "day", ["tier"])
    assert_rows_equal(
        joined,
        [
            (2, JAN, "gold"),
            (2, FEB, None),
            (2, MAR, "gold"),
            (2, MAY, "gold"),
            (2, None, None),
        ],
    )
    assert (
        scd.join_versions(facts, history, ["id"], "day", ["tier"])
        .where("tier IS NULL")
        .count()
        == 1
    )


def test_detect_changes_ignores_untracked_columns(spark, history):
    rows = [
        (20, 1, "Other", None, "basic", MAY),
        (21, 2, "Bo", None, "gold", MAY),
        (22, 4, *[None] * 4),
    ]
    changes = detect_changes(
        scd.current_versions(history), spark.createDataFrame(rows, SCHEMA), FEED
    )
    assert collect_rows(changes, "n", "change_kind") == [(21, "changed"), (22, "new")]


def test_merge_writes_only_changed_versions_and_reports_unapplied_rows(spark, history):
    rows = [
        (20, 1, "Other", None, "basic", MAY),
        (21, 2, "Bo", "Lima", "gold", MAR),
        (22, 2, "Bo", "Bern", "gold", APR),
        (23, 2, "Bo", "Kiel", "gold", MAY),
        (24, 4, "Di", "Oslo", None, JAN),
        (25, 4, "Di", "Rome", None, None),
    ]
    batch = spark.createDataFrame(rows, SCHEMA)
    plan = plan_merge(history, batch, FEED)
    expected_versions = [
        (2, MAR, APR),
        (2, APR, MAY),
        (2, MAY, OPEN_END),
        (4, JAN, OPEN_END),
    ]
    assert (
        collect_rows(plan.versions, "id", "valid_from", "valid_to") == expected_versions
    )
    assert collect_rows(plan.unapplied, "n", "reason") == [
        (21, "too_early"),
        (25, "undated"),
    ]
    merged = upsert(history, plan.versions, ["id", "valid_from"]).checkpoint()
    assert plan_merge(merged, batch, FEED).versions.isEmpty()


def test_find_invalid_intervals_reports_each_violation(spark):
    rows = [
        (1, JAN, OPEN_END, True),
        (1, JAN, OPEN_END, True),
        (2, FEB, FEB, False),
        (2, MAR, OPEN_END, True),
        (3, JAN, FEB, False),
        (4, JAN, OPEN_END, True),
    ]
    invalid_history = spark.createDataFrame(
        rows, "id long, valid_from date, valid_to date, is_current boolean"
    )
    assert_rows_equal(
        find_invalid_intervals(invalid_history, ["id"]),
        [(1, 2, 0, 1), (2, 1, 1, 0), (3, 0, 0, 0)],
    )


def test_timestamp_feed_is_versioned_across_slices_with_null_open_ends(
    spark, many_slices
):
    start = datetime(2024, 3, 10, 2)
    rows = [
        (n, 1 + n // 150, "Ana", "xy"[n // 40 % 2], None, start + timedelta(seconds=n))
        for n in range(200)
    ]
    feed = spark.createDataFrame(rows, SCHEMA.replace("day date", "day timestamp_ntz"))
    assert_rows_equal(
        scd.type2(feed, FEED).drop("version_key"),
        build_expected_versions(rows, open_end=None),
    )
    assert set(collect_rows(scd.type6(feed, FEED, ["city"]), "id", "current_city")) == {
        (1, "y"),
        (2, "x"),
    }


text_strategy = st.sampled_from(["x", "y", None])
observation_strategy = st.tuples(
    st.integers(1, 3),
    text_strategy,
    text_strategy,
    st.just(None),
    st.sampled_from([JAN, FEB, MAR, APR, None]),
)
feed_strategy = st.lists(observation_strategy, min_size=12, max_size=30).map(
    lambda rows: [(n, *r) for n, r in enumerate(rows)]
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@few_examples
@given(rows=feed_strategy)
def test_merging_later_rows_matches_full_rebuild(spark, rows):
    feed = spark.createDataFrame(rows, SCHEMA).checkpoint()
    history = scd.type2(feed.where(feed.day < MAR), FEED).checkpoint()
    versions = plan_merge(
        history, feed.where(feed.day >= MAR), FEED
    ).versions.checkpoint()
    assert_rows_equal(
        upsert(history, versions, ["id", "valid_from"]).drop("version_key"),
        build_expected_versions(rows),
    )


@few_examples
@given(rows=feed_strategy)
def test_repair_with_out_of_order_rows_matches_full_rebuild(spark, rows):
    feed = spark.createDataFrame(rows, SCHEMA).checkpoint()
    repairs = plan_repair(
        scd.type2(feed.where("n < 9"), FEED), feed, feed.where("n >= 9"), FEED
    )
    stored_versions = {
        (version[0], version[4]): version
        for version in build_expected_versions(rows[:9])
    }
    for *version, action in repairs.drop("version_key").collect():
        old_version = stored_versions.pop((version[0], version[4]), None)
        assert (old_version is None) == (action == "inserted")
        if action != "deleted":
            assert old_version != tuple(version)
            stored_versions[version[0], version[4]] = tuple(version)
    assert set(stored_versions.values()) == set(build_expected_versions(rows))
