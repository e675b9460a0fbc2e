from datetime import datetime, timedelta

import pytest

from starmart.operators.checks import (
    Check,
    ChecksFailed,
    Expect,
    evaluate,
    require_identifiers,
)
from starmart.operators.profiling import freshness
from starmart.operators.reconcile import (
    row_count_difference,
    row_differences,
    value_differences,
)
from tests.helpers import assert_rows_equal, collect_rows


def table(spark, *rows):
    return spark.createDataFrame(rows, "id long, kind string")


def build_all_check_types(spark, df) -> list[Check]:
    expect = Expect("orders", df)
    return [
        *expect.identifiers("id"),
        expect.grain("id"),
        expect.accepted_values("kind", ["a"]),
        expect.relationships("id", table(spark, (2, "a"), (2, "a"), (None, "a"))),
        Check("orders", "id", "custom", df.where("id > 2")),
    ]


def test_all_check_types_fail_on_invalid_rows(spark):
    df = table(
        spark,
        (1, "A"),
        (1, "A"),
        (1, ""),
        (2, "a"),
        (3, None),
        (None, "a"),
        (None, "a"),
    )
    report = evaluate(build_all_check_types(spark, df))
    failures = {
        "unique": 1,
        "not_null": 2,
        "grain": 2,
        "accepted_values": 2,
        "relationships": 4,
        "custom": 1,
    }
    assert {row.check_name: row.failures for row in report.failed} == failures
    with pytest.raises(ChecksFailed, match=r"6 failed: .*not_null orders\(id\): 2"):
        report.raise_if_failed()


def test_report_includes_passing_checks(spark):
    report = evaluate(build_all_check_types(spark, table(spark, (2, "a"))))
    assert report.passed
    assert collect_rows(report.results, "failures", "passed") == [(0, True)] * 6


def test_require_identifiers_rejects_null_keys(spark):
    require_identifiers("orders", ["id"], table(spark, (1, None)))
    with pytest.raises(ChecksFailed):
        require_identifiers("orders", ["id", "kind"], table(spark, (1, None)))


def test_freshness_warns_only_for_stale_or_empty_sources(spark):
    now = datetime(2024, 3, 10, 12)
    max_age = timedelta(hours=24)
    load_times = {
        "on_limit": [now - max_age],
        "beyond": [now - max_age - timedelta(microseconds=1)],
        "empty": [],
    }
    tables = {
        name: spark.createDataFrame(zip(times), "at timestamp_ntz")
        for name, times in load_times.items()
    }
    statuses = dict(
        collect_rows(freshness(tables, "at", now, max_age), "table_name", "status")
    )
    assert statuses == {"on_limit": "pass", "beyond": "warn", "empty": "warn"}


def test_reconciliation_detects_row_value_and_count_differences(spark):
    old = table(spark, (1, "a"), (2, None), (3, "gone"), (None, None))
    new = table(spark, (1, "a"), (2, "b"), (4, None), (5, "new"), (None, None))
    changes = [
        (2, "b", "updated"),
        (3, "gone", "deleted"),
        (4, None, "inserted"),
        (5, "new", "inserted"),
    ]
    assert_rows_equal(row_differences(old, new, ["id"]), changes)
    unmatched_rows = [
        (3, "(row)", "present", None),
        (4, "(row)", None, "present"),
        (5, "(row)", None, "present"),
    ]
    assert_rows_equal(
        value_differences(old, new, ["id"]), [(2, "kind", None, "b"), *unmatched_rows]
    )
    assert_rows_equal(row_count_difference(old, new), [("(row count)", "4", "5")])
