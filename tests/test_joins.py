from datetime import date, timedelta
from random import Random

import pytest

from starmart.operators.joins import join_as_of, lookup, semi_join
from starmart.operators.ranking import (
    earliest_per_key,
    latest_per_key,
    top_group_per_key,
)
from tests.helpers import assert_rows_equal


def test_lookup_keeps_unmatched_rows_and_matches_nulls_only_when_enabled(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", None)], "name string, id long"
    )
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "id long, word string"
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["id"]),
        [("a", 1, "one"), ("b", 2, None), ("c", None, None)],
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["id"], "inner", match_nulls=True),
        [("a", 1, "one"), ("c", None, "none")],
    )
    assert_rows_equal(
        semi_join(df, lookup_df.union(lookup_df), ["id"]), [("a", 1), ("c", None)]
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = Random(3)
    days = [None, *(date(2024, 1, 1) + timedelta(n) for n in range(25))]
    keys = [1, 1, 1, 2, 3, None]
    rows = [(n % 150, rng.choice([*keys, 4]), rng.choice(days)) for n in range(300)]
    versions = {
        (rng.choice(keys), rng.choice(days)): rng.choice([n, n, None])
        for n in range(30)
    }

    def get_value_as_of(key, day):
        start_dates = [
            start
            for k, start in versions
            if None not in (k, start, day) and k == key and start <= day
        ]
        return versions[key, max(start_dates)] if start_dates else None

    joined_df = join_as_of(
        spark.createDataFrame(rows, "n long, key long, day date"),
        spark.createDataFrame(
            [(*version_key, value) for version_key, value in versions.items()],
            "key long, start date, v long",
        ),
        ["key"],
        "day",
        "start",
    )
    assert_rows_equal(
        joined_df, [(n, key, day, get_value_as_of(key, day)) for n, key, day in rows]
    )


def test_as_of_join_rejects_timestamp_columns(spark):
    df = spark.createDataFrame([], "key long, at timestamp_ntz")
    with pytest.raises(TypeError):
        join_as_of(df, df.selectExpr("*", "1 AS v"), ["key"], "at", "at")


def test_latest_and_earliest_per_key_rank_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 5), (1, 7), (1, 7), (None, None)], "key long, at long"
    )
    assert_rows_equal(latest_per_key(df, ["key"], ["at"]), [(1, 7), (None, None)])
    assert_rows_equal(earliest_per_key(df, ["key"], ["at"]), [(1, 5), (None, None)])


def test_top_group_ranks_null_sums_last_and_breaks_ties_by_name(spark):
    rows = [
        (1, "b", 2),
        (1, "b", 3),
        (1, "a", 5),
        (1, None, 5),
        (2, "a", None),
        (2, None, -1),
    ]
    df = spark.createDataFrame(rows, "key long, name string, amount long")
    assert_rows_equal(
        top_group_per_key(df, ["key"], "name", "amount"), [(1, "a", 5), (2, None, -1)]
    )
