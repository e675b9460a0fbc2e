"""Tests that physical plans include the optimizations needed for large and skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.operators import scd
from starmart.operators.checks import evaluate
from starmart.operators.incremental import add_to_totals, newer_rows, filter_new_keys
from starmart.operators.joins import lookup
from starmart.operators.star import KeyLookup, dimension, lookup_keys
from starmart.plans.history.dimensions import COMPARED_COLUMNS, INVESTOR_FEED
from starmart.plans.intermediate import get_current_statuses, deduplicate_transactions
from starmart.plans.quality.assertions import mart_checks, staging_checks
from starmart.plans.raw import RawTables
from starmart.plans.reports.investors import (
    investor_report_legacy,
    investor_summary,
    build_summary_report,
)
from starmart.plans.staging import StagingModels, get_landed_tables
from starmart.plans.warehouse.marts import build_marts
from starmart.session import DEFAULT_SETTINGS, find_skew_join_blockers
from starmart.sources.scratch import materialize
from tests.helpers import get_final_plan


@pytest.fixture
def raw(spark, sample_book) -> RawTables:
    return RawTables(spark, sample_book)


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(
            lambda raw: deduplicate_transactions(raw["fund_transactions"]),
            id="deliveries",
        ),
        pytest.param(
            lambda raw: get_current_statuses(raw["investor_status_updates"]),
            id="statuses",
        ),
        pytest.param(
            lambda raw: scd.type2(raw["investor_feed"], INVESTOR_FEED), id="type 2"
        ),
        pytest.param(
            lambda raw: scd.type3(
                raw["investor_feed"], INVESTOR_FEED, COMPARED_COLUMNS
            ),
            id="type 3",
        ),
    ],
)
def test_partial_window_group_limit_runs_before_first_shuffle(raw, build):
    pre_shuffle_plan = get_final_plan(build(raw)).rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_scd_type_6_shuffles_no_more_than_type_2(raw):
    feed_df = raw["investor_feed"]
    for dim_df in scd.type2(feed_df, INVESTOR_FEED), scd.type6(
        feed_df, INVESTOR_FEED, COMPARED_COLUMNS
    ):
        assert get_final_plan(dim_df).count("Exchange") == 2


def test_lookup_on_aggregated_table_uses_skew_join(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x"
    )
    lookup_df = spark.range(1_000).groupBy(F.expr("id div 2 AS key")).count()
    assert "skew=true" in get_final_plan(lookup(skewed_df, lookup_df, ["key"]))
    assert "skew=true" in get_final_plan(
        lookup(skewed_df, lookup_df, ["key"]).groupBy("key").max("x", "count")
    )
    assert "skew=true" not in get_final_plan(skewed_df.join(lookup_df, "key", "left"))


def test_small_batch_prefilters_stored_table_with_broadcast_semi_join(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    stored_df, batch_df = (
        materialize(spark.range(size).withColumn("seq", F.xxhash64("id")))
        for size in (50_000, 9)
    )
    result_dfs = [
        newer_rows(stored_df, batch_df, ["id"], "seq"),
        filter_new_keys(stored_df, batch_df.selectExpr("id - 4 AS id", "seq"), ["id"]),
        add_to_totals(stored_df, batch_df.selectExpr("id", "0L AS seq"), ["id"]),
    ]
    assert all(
        re.search(r"BroadcastHashJoin .* LeftSemi", get_final_plan(df))
        for df in result_dfs
    )


def test_summary_scans_each_table_once_with_column_pruning(raw, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_final_plan(build_summary_report(raw))
    )
    assert len(read_schemas) == 3
    assert (
        "struct<investor_id:bigint,fund_id:bigint,txn_type:string,amount:bigint>"
        in read_schemas
    )


def test_dimension_key_filter_is_pushed_down_to_fact_scan(raw, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    fund_id = raw["funds"].first().fund_id
    fund_df = raw["funds"].where(F.col("fund_id") == fund_id)
    plan = get_final_plan(
        lookup(raw["fund_transactions"], fund_df, ["fund_id"], "inner")
    )
    assert re.search(
        rf"fund_transactions.*PushedFilters: .*EqualTo\(fund_id,{fund_id}\)", plan
    )


def test_lookup_keys_uses_skew_join_by_default_and_warns_when_disabled(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    sales_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS buyer", "xxhash64(id) AS x"
    )
    lookups = [
        KeyLookup(
            "buyer", dimension(session.range(1_000), "key", ["id"], []), "id", "key"
        )
    ]
    assert "skew=true" in get_final_plan(lookup_keys(sales_df, lookups))
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    with pytest.warns(RuntimeWarning, match="skewJoin.enabled=true"):
        lookup_keys(sales_df, lookups)


def test_skew_join_with_many_partitions_requires_accurate_block_sizes():
    settings = {**DEFAULT_SETTINGS, "spark.sql.shuffle.partitions": "5000"}
    assert find_skew_join_blockers(SimpleNamespace(conf=settings)) == []
    del settings["spark.shuffle.accurateBlockSkewedFactor"]
    assert find_skew_join_blockers(SimpleNamespace(conf=settings)) == [
        "spark.shuffle.accurateBlockSkewedFactor"
    ]


def test_quality_checks_scan_each_table_once_without_joins(raw, warehouse):
    staging = StagingModels.of(get_landed_tables(raw))
    plan = get_final_plan(
        evaluate(
            [*staging_checks(staging), *mart_checks(build_marts(warehouse, staging))]
        ).results
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        10,
        2,
        0,
    )


def test_legacy_report_scans_each_table_once(spark, sample_book):
    assert (
        get_final_plan(investor_report_legacy(spark, sample_book)).count("FileScan")
        == 4
    )


@pytest.mark.parametrize("report", [investor_summary, investor_report_legacy])
def test_reports_are_sorted_by_commitment_descending(spark, sample_book, report):
    committed = [row.committed for row in report(spark, sample_book).collect()]
    assert committed == sorted(committed, reverse=True)
