from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.sources.merging import DELETED, merge
from starmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.helpers import Stopped, assert_rows_equal, get_final_plan


@pytest.fixture
def table(warehouse):
    return warehouse["things"]


@pytest.fixture
def frame(spark):
    def create_df(*rows):
        structs = [
            F.struct(F.lit(key).cast("long").alias("id"), F.lit(v).alias("value"))
            for key, v in rows
        ]
        return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))

    return create_df


def get_data_file_mtimes(table) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in Path(table.path).rglob("*.parquet")}


def test_read_missing_table(table):
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_from_same_table_preserves_reader_snapshot(table, frame):
    original_df = table.replace(frame((1, "a")))
    table.replace(table.read().withColumn("value", F.upper("value")))
    assert_rows_equal(original_df, [(1, "a")])
    assert_rows_equal(table.read(), [(1, "A")])


def test_partitioning_preserves_schema_even_when_empty(table, frame):
    df = frame((1, "a"), (None, "b"))
    assert table.replace(df.limit(0), "id").dtypes == df.dtypes
    table.append(df)
    assert_rows_equal(table.read(), [(1, "a"), (None, "b")])
    assert any("id=1" in path.parts for path in get_data_file_mtimes(table))


def test_failed_audit_or_crash_leaves_table_unchanged(
    table, frame, stop_before_each_write
):
    def fail_audit(staged_df):
        assert_rows_equal(staged_df, [(2, "new")])
        raise ValueError("rejected")

    table.replace(frame((1, "old")))
    with pytest.raises(ValueError, match="rejected"):
        table.replace(frame((2, "new")), audit=fail_audit)
    stop_before_each_write()
    with pytest.raises(Stopped):
        table.replace(frame((2, "new")))
    assert_rows_equal(table.read(), [(1, "old")])
    table.replace(frame((3, "newer")))
    assert_rows_equal(table.read(), [(3, "newer")])


def test_detects_concurrent_write(table, frame):
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(
            frame((1, "slow")), audit=lambda _: table.replace(frame((2, "quick")))
        )
    assert_rows_equal(table.read(), [(2, "quick")])


def test_batch_append_is_idempotent_until_table_is_replaced(table, frame):
    table.append(frame((1, "a")), "first")
    table.append(frame((2, "b")), "second")
    table.compact()
    assert_rows_equal(table.append(frame((2, "retried")), "second"), [(2, "b")])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    table.replace(frame((3, "c")))
    table.append(frame((4, "d")), "second")
    assert_rows_equal(table.read(), [(3, "c"), (4, "d")])


def test_merge_updates_inserts_and_deletes(table, frame):
    table.replace(frame((1, "a"), (2, "b"), (3, "c"), (None, "n")))
    original_mtimes = get_data_file_mtimes(table)
    for rows in [(1, "x"), (2, "x"), (4, "d")], [(2, "back"), (4, "x"), (None, "N")]:
        merge(table, frame(*rows).withColumn(DELETED, F.col("value") == "x"), ["id"])
    assert_rows_equal(table.read(), [(2, "back"), (3, "c"), (None, "N")])
    assert original_mtimes.items() <= get_data_file_mtimes(table).items()
    table.append(frame((2, "twin")))
    assert_rows_equal(table.read(), [(2, "back"), (2, "twin"), (3, "c"), (None, "N")])


def test_repeated_merges_keep_reads_scan_only_and_preserve_untouched_partitions(
    spark, table, frame
):
    untouched_files = set(
        table.replace(frame((1_000, "far"), (None, "null")), "id div 100").inputFiles()
    )
    for n in range(1, 21):
        merge(table, frame((0, f"v{n}"), (n, "new")), ["id"], f"batch-{n}")
    merge(table, frame((0, "retried")), ["id"], "batch-3")
    assert_rows_equal(
        table.read(),
        [
            (0, "v20"),
            *((n, "new") for n in range(1, 21)),
            (1_000, "far"),
            (None, "null"),
        ],
    )
    plan = get_final_plan(table.read())
    assert "Join" not in plan and "Exchange" not in plan
    assert (
        untouched_files < set(table.read().inputFiles())
        and len(table.live_folders()) == 3
    )


def test_merge_moves_rows_between_partitions_and_inserts_without_rewriting(
    table, frame
):
    merge(table, frame((1, "a b/c"), (2, "kept")), ["id"], partition_by="value")
    untouched_folders = [
        folder for folder in table.live_folders() if folder.endswith("kept")
    ]
    merge(table, frame((1, "kept"), (3, "kept")), ["id"])
    assert_rows_equal(table.read(), [(1, "kept"), (2, "kept"), (3, "kept")])
    assert table.live_folders()[:-1] == untouched_folders


def test_merge_applies_when_matched_only_to_existing_keys(table, frame):
    update_exprs = {"value": F.upper("value")}
    merge(
        table, frame((1, "a"), (2, "b"), (None, "n")), ["id"], when_matched=update_exprs
    )
    table.append(frame((1, "twin")))
    merge(
        table,
        frame((1, "again"), (3, "new"), (None, "again")),
        ["id"],
        when_matched=update_exprs,
    )
    assert_rows_equal(
        table.read(), [(1, "AGAIN"), (2, "b"), (3, "new"), (None, "AGAIN")]
    )


def test_merge_rejects_duplicate_source_keys(table, frame):
    table.replace(frame((1, "a")))
    with pytest.raises(ValueError, match="one row for each id"):
        merge(table, frame((2, "b"), (2, "c")), ["id"])
    assert_rows_equal(table.read(), [(1, "a")])


def test_sql_reads_current_version_and_direct_parquet_read_fails(spark, table, frame):
    table.replace(frame((1, "old")))
    table.replace(frame((1, "new")))
    merge(table, frame((2, "merged")), ["id"])
    with pytest.raises(ZeroDivisionError):
        table.replace(frame((1, "failed its audit")), audit=lambda _: 1 / 0)
    assert_rows_equal(spark.sql("SELECT * FROM things"), [(1, "new"), (2, "merged")])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_append_rejects_schema_mismatch_and_invalid_batch_name(table, frame):
    table.replace(frame((1, "a")))
    with pytest.raises(ValueError, match="value must be string"):
        table.append(frame((2, 5)))
    with pytest.raises(ValueError, match="batch name"):
        table.append(frame((2, "b")), "../elsewhere")


def test_drop_resets_schema_and_batch_history(table, frame):
    table.append(frame((1, "a")), "only")
    table.drop()
    assert not table.exists()
    table.append(frame((2, 5)), "only")
    assert_rows_equal(table.read(), [(2, 5)])


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
