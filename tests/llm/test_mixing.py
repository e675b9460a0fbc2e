"""Test Pfair source mixing against a sequential earliest-deadline-first (EDF) scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.mixing import (
    OTHERS,
    even_quotas,
    interleave,
    balance_sources,
    take_mix,
)
from starmart.llm.pfair import Lanes, schedule
from tests.helpers import collect_rows
from tests.llm.corpus import (
    max_partition_size,
    uses_python_udf,
    with_clashing_columns,
    make_skewed_docs,
)


def make_corpus(spark, sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def earliest_deadline_first(weights: dict[str, Fraction], n_slots: int) -> list[tuple]:
    counts, schedule = Counter(), []
    for slot in range(n_slots):
        windows = {
            source: (
                math.floor(counts[source] / weight),
                math.ceil((counts[source] + 1) / weight),
            )
            for source, weight in weights.items()
        }
        source = min(
            (source for source in weights if windows[source][0] <= slot),
            key=lambda name: windows[name][1],
        )
        schedule.append((slot, source, counts[source], *windows[source]))
        counts[source] += 1
    return schedule


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_keeps_absolute_lag_below_one_block(spark, shares):
    period = sum(shares)
    slots, lanes = zip(
        *collect_rows(
            schedule(spark, Lanes(shares), period, frame_slots=7), "slot", "lane"
        ),
        strict=True,
    )
    assert list(slots) == list(range(period))
    for lane, share in enumerate(shares):
        assert all(
            abs(lanes[:t].count(lane) * period - share * t) < period
            for t in range(period + 1)
        )


@pytest.mark.parametrize("frame_slots", [1, 5, 256])
def test_schedule_matches_sequential_edf_across_frames(spark, frame_slots):
    rng = random.Random(frame_slots)
    shares = [rng.randint(1, max_share) for max_share in (2, 5, 40, 400) * 6]
    weights = {lane: Fraction(share, sum(shares)) for lane, share in enumerate(shares)}
    expected = [entry[:3] for entry in earliest_deadline_first(weights, 2_000)]
    assert collect_rows(schedule(spark, Lanes(shares), 2_000, frame_slots)) == expected


@pytest.mark.parametrize("frame_slots", [1, 7, 256])
def test_banded_lanes_get_same_slots_as_individual_lanes(spark, frame_slots):
    rng = random.Random(frame_slots)
    bands = [
        (rng.randint(1, max_share), rng.randint(1, max_width))
        for max_share, max_width in [(3, 60), (20, 9), (400, 2)] * 3
    ]
    shares = [share for share, width in bands for _ in range(width)]
    weights = {lane: Fraction(share, sum(shares)) for lane, share in enumerate(shares)}
    expected = [entry[:3] for entry in earliest_deadline_first(weights, 1_500)]
    assert (
        collect_rows(
            schedule(spark, Lanes(*zip(*bands, strict=True)), 1_500, frame_slots)
        )
        == expected
    )


def test_interleave_matches_sequential_edf(spark, many_slices):
    weights = {"web": 0.72, "code": 0.08, "books": 0.08, "news": 0.08, "law": 0.04}
    docs = make_corpus(
        spark, {source: round(500 * weight) for source, weight in weights.items()}
    )
    scheduled = interleave(docs, weights)
    expected = earliest_deadline_first(
        {source: Fraction(str(weight)) for source, weight in weights.items()}, 500
    )
    assert (
        collect_rows(scheduled, "slot", "source", "block", "release", "deadline")
        == expected
    )
    assert collect_rows(interleave(docs.repartition(3), weights)) == collect_rows(
        scheduled
    )
    assert collect_rows(interleave(docs, weights, seed=1)) != collect_rows(scheduled)
    assert not uses_python_udf(scheduled)


def test_mix_is_ordered_and_respects_weights(spark):
    mix = take_mix(
        make_corpus(spark, {"hot": 900, "rare": 50}),
        {"hot": 2, "rare": 1},
        n_slots=30,
        block_size=2,
    )
    assert [row.source for row in mix.collect()] == (["hot"] * 4 + ["rare"] * 2) * 10


def test_blocks_can_be_measured_in_tokens(spark):
    docs = make_corpus(spark, {"long": 50, "short": 500}).withColumn(
        "n", F.expr("IF(source = 'long', 100, 10)")
    )
    mix = take_mix(
        docs, {"long": 1, "short": 1}, n_slots=20, block_size=200, size=F.col("n")
    )
    assert collect_rows(mix.groupBy("source").sum("n")) == [
        ("long", 2000),
        ("short", 2000),
    ]


def test_long_period_weights_are_not_rounded(spark):
    weights = {"a": 1, "b": math.pi - 1}
    exact_weights = {
        source: Fraction(str(weight)) / Fraction(str(math.pi))
        for source, weight in weights.items()
    }
    scheduled = interleave(make_corpus(spark, {"a": 2_000, "b": 4_000}), weights).where(
        "slot < 5000"
    )
    assert collect_rows(
        scheduled, "slot", "source", "block", "release", "deadline"
    ) == earliest_deadline_first(exact_weights, 5_000)


def test_large_mix_matches_source_quotas(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_expr = "CASE WHEN id < 7 THEN 'tiny' WHEN id < 20 THEN 'small' WHEN id % 3 = 0 THEN 'warm' ELSE 'hot' END"
    docs = spark.range(60_001).selectExpr("id AS doc_id", f"{source_expr} AS source")
    quotas = even_quotas(docs, 0.8)
    assert (quotas["tiny"], quotas["small"]) == (7, 13)
    assert (
        dict(
            take_mix(docs, quotas, sum(quotas.values()))
            .groupBy("source")
            .count()
            .collect()
        )
        == quotas
    )


def test_short_period_schedule_repeats_for_skewed_sources(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scheduled = interleave(
        make_corpus(spark, {"hot": 4_000, "cool": 2_000}), {"hot": 2, "cool": 1}
    )
    assert collect_rows(scheduled, "slot", "source") == list(
        enumerate(["hot", "hot", "cool"] * 2_000)
    )


def test_even_quotas_cap_large_sources(spark):
    docs = make_corpus(spark, {"hot": 60, "warm": 25, "cool": 10, "cold": 2, None: 3})
    assert even_quotas(docs, 0.5) == {
        "cold": 2,
        OTHERS: 3,
        "cool": 10,
        "warm": 18,
        "hot": 17,
    }
    assert even_quotas(docs, 1) == {
        "cold": 2,
        OTHERS: 3,
        "cool": 10,
        "warm": 25,
        "hot": 60,
    }
    quotas = even_quotas(docs, 0.8)
    assert (
        dict(take_mix(docs, quotas, 80).groupBy("source").count().collect()) == quotas
    )


def test_many_small_sources_are_fully_selected_and_meet_deadlines(
    spark, tmp_path, set_conf, many_slices
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(300_000).selectExpr(
        "id AS doc_id", "IF(id < 100000, 'hot', string(id % 5000)) AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    selected = jobs.mixing_schedule(spark, str(tmp_path)).where("selected")
    mix = sorted(
        selected.select("slot", "source", "weight", "release", "deadline").collect()
    )
    quotas = {str(n): 40 for n in range(5_000)} | {"hot": 40_000}
    total = 240_000
    counts = Counter()
    assert Counter(row.source for row in mix) == quotas
    for i, (slot, source, weight, release, deadline) in enumerate(mix):
        quota, block = quotas[source], counts[source]
        assert (weight, release, deadline) == (
            quota / total,
            block * total // quota,
            (block + 1) * total // quota,
        )
        assert release <= slot == i < deadline
        counts[source] += 1


@pytest.mark.parametrize("share", [0.05, 0.5])
def test_interleave_with_quota_table_matches_sequential_edf(spark, share):
    docs = make_corpus(
        spark, {"hot": 30, "b": 3, "a": 3, None: 3, "warm": 12, "cool": 7}
    )
    quotas = balance_sources(docs, share)
    quota_by_source = even_quotas(docs, share)
    weights = {
        source: Fraction(quota, quotas.total)
        for source, quota in quota_by_source.items()
        if quota
    }
    by_slot = interleave(docs, quotas).orderBy(F.asc_nulls_last("slot"))
    scheduled = by_slot.select(
        "slot", "source", "block", "release", "deadline"
    ).collect()
    assert len(scheduled) == 58 and scheduled[
        : quotas.total
    ] == earliest_deadline_first(weights, quotas.total)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "banned")]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, source string"), "slot", "lane"
    )
    scheduled = interleave(docs, {"a": 1, OTHERS: 1, "banned": 0})
    assert collect_rows(scheduled, "slot", "lane") == [
        (slot, "theirs") for slot in (0, 1, 2, 3, 4, None)
    ]
    assert collect_rows(
        scheduled.where("slot IS NULL"), "source", "weight", "block"
    ) == [("banned", None, None)]
    assert collect_rows(take_mix(docs, {"a": 1}, 10)) == collect_rows(
        docs.where("source = 'a'")
    )
    assert (
        even_quotas(docs.limit(0), 0.8) == {}
        and interleave(docs.limit(0), {}).collect() == []
    )
    with pytest.raises(ValueError, match="weights"):
        interleave(docs, {"a": -1})


def test_skewed_doc_ids_are_spread_across_partitions(spark, many_slices):
    scheduled = interleave(
        make_skewed_docs(spark, 6_000).withColumn("source", F.lit("web")), {"web": 1}
    )
    assert collect_rows(scheduled, "slot") == [(slot,) for slot in range(6_000)]
    assert max_partition_size(scheduled) < 1_000
