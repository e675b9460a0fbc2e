"""Spark session configuration and execution helpers for the jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16
GROUPS_PER_TASK = 1_000_000

DEFAULT_SETTINGS = {
    # Split skewed join partitions across multiple tasks at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs that repeat their plans, per run or per pass, generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `DEFAULT_SETTINGS`, overridden by `settings`.

    Resource sizing is left to the cluster. Local mode defaults to one shuffle partition per core.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def find_skew_join_blockers(spark: SparkSession) -> list[str]:
    """Return the settings that prevent skew join optimization in this session."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    blockers = [
        name for name in required_flags if spark.conf.get(name).lower() != "true"
    ]
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(n_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    sizes_are_averaged = n_partitions > int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    if (
        sizes_are_averaged
        and float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) <= 0
    ):
        blockers.append("spark.shuffle.accurateBlockSkewedFactor")
    return blockers


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    The actions inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def tasks_for_groups(spark: SparkSession, n_groups: int) -> Iterator[None]:
    """Temporarily set scan and shuffle parallelism to one task per `GROUPS_PER_TASK` groups.

    Grouping by a nearly unique id shuffles a few bytes per group but holds about a hundred in
    memory, so tasks that Spark sizes by bytes grow large. `repartition` does not help, since it
    would run before the partial aggregation that keeps a hot key small.
    """
    n_tasks = ceil(n_groups / GROUPS_PER_TASK)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    settings = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly, so that joins in the block are planned with its actual size. Pass
    `fill=False` if the block's first action reads all rows anyway.
    """
    rows.persist()
    try:
        if fill:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
