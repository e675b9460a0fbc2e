from datetime import datetime

from starmart.operators.incremental import upsert
from starmart.operators.scd import as_of
from starmart.operators.snapshots import changes_by_time, changes_by_value
from tests.helpers import assert_rows_equal, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day) for day in (1, 2, 3))
COMPARED_COLUMNS = ("id", "status", "valid_from", "valid_to")


def source(spark, *rows):
    return spark.createDataFrame(
        rows, "id long, status string, updated_at timestamp_ntz"
    )


def test_changes_by_value_opens_versions_only_for_new_or_changed_rows(spark):
    before = source(
        spark,
        (1, "a", MONDAY),
        (2, None, MONDAY),
        (3, "a", MONDAY),
        (4, "gone", MONDAY),
    )
    after = source(
        spark,
        (1, "a", TUESDAY),
        (2, None, TUESDAY),
        (3, None, MONDAY),
        (5, "new", MONDAY),
    )
    initial_snapshot = changes_by_value(None, before, ["id"], ["status"], TUESDAY)
    changes = changes_by_value(initial_snapshot, after, ["id"], ["status"], WEDNESDAY)
    expected = [
        (3, "a", TUESDAY, WEDNESDAY),
        (3, None, WEDNESDAY, None),
        (5, "new", WEDNESDAY, None),
    ]
    assert_rows_equal(changes.select(*COMPARED_COLUMNS), expected)

    snapshot = upsert(initial_snapshot, changes, ["id", "valid_from"]).checkpoint()
    assert snapshot.select("scd_id").distinct().count() == 6
    assert collect_rows(as_of(snapshot, WEDNESDAY), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert changes_by_value(snapshot, after, ["id"], ["status"], WEDNESDAY).isEmpty()
    assert changes_by_value(snapshot, before, ["id"], ["status"], TUESDAY).isEmpty()


def test_changes_by_time_opens_versions_only_for_newer_timestamps(spark):
    before = source(spark, (1, "a", MONDAY), (2, "a", TUESDAY), (3, "a", TUESDAY))
    after = source(
        spark, (1, "a", TUESDAY), (2, "b", TUESDAY), (3, "b", MONDAY), (4, "a", None)
    )
    changes = changes_by_time(
        changes_by_time(None, before, ["id"], "updated_at"), after, ["id"], "updated_at"
    )
    assert_rows_equal(
        changes.select(*COMPARED_COLUMNS),
        [(1, "a", MONDAY, TUESDAY), (1, "a", TUESDAY, None)],
    )
