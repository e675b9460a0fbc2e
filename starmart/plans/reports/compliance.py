"""Compliance reports on accreditation history and subscriptions by unaccredited investors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import SECONDS_PER_DAY, month_number, seconds_between
from starmart.operators.joins import join_as_of, union_all
from starmart.operators.ranking import latest_per_key
from starmart.operators.reconcile import full_outer_pairs
from starmart.operators.timeline import Timeline
from starmart.plans.history.dimensions import INVESTOR_FEED
from starmart.plans.history.maintenance import (
    RANKED_FEED,
    SOURCE_RANKS,
    with_source_rank,
)
from starmart.plans.intermediate import (
    get_current_statuses,
    deduplicate_status_messages,
    deduplicate_transactions,
)
from starmart.plans.raw import RawTables
from starmart.sources.scratch import materialize


def unaccredited_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return subscriptions whose investor was not accredited at the end of the transaction date."""
    raw = RawTables(spark, source_dir)
    subscriptions = materialize(
        deduplicate_transactions(raw["fund_transactions"])
        .where(
            "txn_type = 'subscription' AND investor_id IS NOT NULL AND txn_date IS NOT NULL"
        )
        .select("transaction_id", "investor_id", "fund_id", "txn_date", "amount")
    )
    updates = raw["investor_status_updates"].withColumn(
        "status_day", F.col("updated_at").cast("date")
    )
    end_of_day_statuses = get_current_statuses(
        updates, ["investor_id", "status_day"]
    ).selectExpr("investor_id", "status_day", "status", "updated_at AS status_at")
    enriched = join_as_of(
        subscriptions, end_of_day_statuses, ["investor_id"], "txn_date", "status_day"
    )
    return enriched.where(~F.col("status").eqNullSafe("Accredited"))


def accreditation_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count investors by accreditation status at each month end.

    To avoid one row per investor and month, each investor contributes a delta of +1 on entering a
    status and -1 on leaving it. Only the running totals of these deltas are exploded across months.
    """
    feed = RawTables(spark, source_dir)["investor_feed"].where(
        F.col("changed_at").isNotNull()
    )
    feed_with_month = feed.withColumn("month_end", F.last_day("changed_at"))
    month_end_records = latest_per_key(
        feed_with_month, ["investor_id", "month_end"], INVESTOR_FEED.order
    )
    intervals = Timeline.of(
        month_end_records, ["investor_id"], ["month_end"]
    ).with_next("until", F.col("month_end"))
    deltas = (
        intervals.frame()
        .selectExpr(
            "accreditation", "stack(2, month_end, 1, until, -1) AS (month_end, move)"
        )
        .where(F.col("month_end").isNotNull())
        .groupBy("accreditation", "month_end")
        .agg(F.sum("move").alias("move"))
    )
    running_counts = (
        Timeline.of(deltas, ["accreditation"], ["month_end"])
        .with_running_totals({"investor_count": F.col("move")})
        .with_next("until", F.col("month_end"))
        .frame()
    )
    last_month = feed.agg(month_number(F.max("changed_at"))).scalar()
    months_to_fill = F.coalesce(month_number("until") - 1, last_month) - month_number(
        "month_end"
    )
    return (
        running_counts.where("investor_count > 0")
        .withColumn("further_months", months_to_fill)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "further_months")))
        .selectExpr(
            "last_day(add_months(month_end, offset)) AS month_end",
            "accreditation",
            "investor_count",
        )
    )


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transitions between statuses, with the mean and maximum days spent in the previous status."""
    updates = RawTables(spark, source_dir)["investor_status_updates"]
    messages = deduplicate_status_messages(
        updates.where("status IS NOT NULL AND updated_at IS NOT NULL")
    )
    transitions = (
        Timeline.of(
            messages.drop("source", "loaded_at"),
            ["investor_id"],
            ["updated_at", "update_id"],
        )
        .changes_in(["status"])
        .with_previous("before", F.struct("status", "updated_at"))
        .frame()
        .where(F.col("before").isNotNull())
    )
    days_in_status = (
        seconds_between(F.col("before.updated_at"), F.col("updated_at")).cast("double")
        / SECONDS_PER_DAY
    )
    return transitions.groupBy(
        F.col("before.status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("investor_id").alias("investor_count"),
        F.avg(days_in_status).alias("mean_days"),
        F.max(days_in_status).alias("max_days"),
    )


def reconcile_status_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each investor's latest accreditation in the attribute feeds with their current status message."""
    raw = RawTables(spark, source_dir)
    keys = ["investor_id"]
    combined_feeds = union_all(
        with_source_rank(raw[source], source) for source in SOURCE_RANKS
    )
    feed_statuses = latest_per_key(combined_feeds, keys, RANKED_FEED.order).select(
        *keys, "accreditation"
    )
    message_statuses = get_current_statuses(raw["investor_status_updates"]).select(
        *keys, "status"
    )
    outcome = (
        F.when(F.col("right").isNull(), "only_feed")
        .when(F.col("left").isNull(), "only_status")
        .when(F.col("left.accreditation").eqNullSafe(F.col("right.status")), "match")
        .otherwise("mismatch")
    )
    pairs = full_outer_pairs(feed_statuses, message_statuses, keys)
    return pairs.select(
        *keys, "left.accreditation", "right.status", outcome.alias("outcome")
    )
