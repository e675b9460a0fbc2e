"""Task count scales with fact size, keeping tasks small and results unchanged regardless of key skew."""

from datetime import date, datetime
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from starmart.operators import star
from starmart.plans.quality.assertions import check_suite
from starmart.plans.quality.spec_sql import CHECK_SUITE
from starmart.plans.warehouse.access import warehouse_sql_access
from starmart.plans.warehouse.marts import marts_run
from starmart.plans.warehouse.spec_sql import (
    FCT_POSITION_MONTHLY,
    MARTS_RUN,
    WAREHOUSE_SQL_ACCESS,
)
from tests.books import write_raw_tables
from tests.helpers import assert_matches_sql, assert_rows_equal

N_ROWS, SLICE = 2_400, 300


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", SLICE, raising=False)


@pytest.fixture
def n_tally_tasks(spark, monkeypatch) -> int:
    """Lower GROUPS_PER_TASK so aggregation needs at least two tasks per core, and return the task count."""
    groups_per_task = N_ROWS // max(24, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        "starmart.session.GROUPS_PER_TASK", groups_per_task, raising=False
    )
    return N_ROWS // groups_per_task


@pytest.fixture
def skewed_book(tmp_path) -> str:
    """Write a dataset where one investor has half the transactions and some investor and fund IDs are unmatched."""
    days = [date(2023 + n % 3 // 2, 12, 1 + n % 28) for n in range(N_ROWS)]
    return write_raw_tables(
        tmp_path / "book",
        investors=[(n, *[None] * 6) for n in range(350)],
        funds=[(n, *[None] * 6) for n in range(6)],
        fund_transactions=[
            (n, n % 2 * (n % 400), n % 7, day, "fee", n, datetime(day.year, 12, 31))
            for n, day in enumerate(days)
        ],
    )


def get_max_rows_per_writer(table) -> int:
    writer_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    return (
        table.read()
        .select(writer_id.alias("writer"))
        .groupBy("writer")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def measure_max_stage_tasks(spark, job):
    """Run a job and return its result and the maximum task count across its stages."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = job()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize(
    ("sale", "buyer"),
    [
        pytest.param("id", "IF(id % 2 = 0, 7, id)", id="hot key"),
        pytest.param("id", "IF(id % 2 = 0, NULL, id)", id="null key"),
        pytest.param("id % 2 * id", "id % 2 * id", id="exact copies"),
    ],
)
def test_balanced_lookup_matches_plain_lookup_with_bounded_task_size(
    spark, set_conf, sale, buyer
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    sales = spark.range(N_ROWS, numPartitions=24).selectExpr(
        f"{sale} AS sale", f"{buyer} AS buyer", "1L AS shop"
    )
    buyer_dim = star.dimension(
        spark.range(2_000).union(spark.range(9, 10)), "key", ["id"], []
    )
    shop_dim = star.dimension(spark.range(SLICE + 1), "shop_key", ["id"], [])
    lookups = [
        star.KeyLookup("shop", shop_dim, "id", "shop_key"),
        star.KeyLookup("buyer", buyer_dim, "id", "key"),
    ]
    fact = star.lookup_keys_balanced(sales, lookups)
    assert_rows_equal(fact, star.lookup_keys(sales, lookups).collect())
    assert (
        fact.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3 * SLICE
    )


def test_check_suite_builds_and_aggregates_with_bounded_task_size(
    spark, warehouse, skewed_book, n_tally_tasks
):
    original_conf = spark.conf.getAll
    results, max_tasks = measure_max_stage_tasks(
        spark, lambda: check_suite(spark, skewed_book, warehouse.root)
    )
    assert_matches_sql(results, skewed_book, CHECK_SUITE)
    assert get_max_rows_per_writer(warehouse["fct_cash_flow"]) < 2 * SLICE
    assert max_tasks >= n_tally_tasks
    assert spark.conf.getAll == original_conf


def test_marts_are_built_and_aggregated_with_bounded_task_size(
    spark, warehouse, skewed_book, n_tally_tasks
):
    totals, max_tasks = measure_max_stage_tasks(
        spark, lambda: marts_run(spark, skewed_book, warehouse.root)
    )
    assert_matches_sql(totals, skewed_book, MARTS_RUN)
    assert get_max_rows_per_writer(warehouse["fct_cash_flow"]) < 2 * SLICE
    assert max_tasks >= n_tally_tasks


def test_marts_are_rebuilt_from_views_with_bounded_task_size(
    spark, warehouse, skewed_book
):
    assert_matches_sql(
        warehouse_sql_access(spark, skewed_book, warehouse.root),
        skewed_book,
        WAREHOUSE_SQL_ACCESS,
    )
    assert get_max_rows_per_writer(warehouse["fct_cash_flow"]) < 2 * SLICE


def test_valuations_are_rebuilt_from_views_with_bounded_task_size(
    spark, warehouse, tmp_path
):
    """One fund has half of the valuations. The input also has unmatched fund IDs and duplicate rows."""
    valuations = [
        (n % 2 * (n % 400), date(2023 + n % 3 // 2, 1 + n % 12, 1), float(n))
        for n in range(N_ROWS)
    ]
    data_dir = write_raw_tables(
        tmp_path / "book",
        funds=[(n, *[None] * 5, date(2023 + n % 3 // 2, 1, 1)) for n in range(350)],
        nav_monthly=valuations + valuations[:10],
    )
    assert_matches_sql(
        warehouse_sql_access(spark, data_dir, warehouse.root),
        data_dir,
        WAREHOUSE_SQL_ACCESS,
    )
    assert_matches_sql(
        warehouse["fct_position_monthly"].read(), data_dir, FCT_POSITION_MONTHLY
    )
    assert get_max_rows_per_writer(warehouse["fct_position_monthly"]) < 2 * SLICE
