"""Build, test and maintain the warehouse from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.catalog import JOBS, STREAMS
from starmart.operators.checks import Check, ChecksFailed
from starmart.plans.history.dimensions import TYPE2_TABLE
from starmart.plans.history.maintenance import (
    build_repairable_history,
    merge_batch,
    with_source_rank,
    repair_history,
)
from starmart.plans.history.snapshots import (
    take_register_snapshot,
    take_status_snapshot,
    take_timed_snapshot,
)
from starmart.plans.quality.assertions import run_assertions
from starmart.plans.quality.audits import check_source_freshness
from starmart.plans.raw import RawTables
from starmart.plans.staging import (
    DATASETS,
    StagingModels,
    get_landed_tables,
    publish_staging,
)
from starmart.plans.warehouse import seeds
from starmart.plans.warehouse.access import open_warehouse
from starmart.plans.warehouse.build import build, utc_now
from starmart.plans.warehouse.incremental import (
    load_new_cash_flows,
    restate_monthly_totals,
)
from starmart.plans.warehouse.lifecycle import revise_lifecycle
from starmart.plans.warehouse.load import InvalidDeliveryError, CsvDelivery, load
from starmart.plans.warehouse.marts import (
    Marts,
    build_marts,
    compute_control_totals,
    store_entity_dimensions,
)
from starmart.plans.warehouse.refresh import refresh
from starmart.session import build_session
from starmart.sources import merging
from starmart.sources.tables import Warehouse
from starmart.streaming.replay import catch_up

log = logging.getLogger(__name__)

PREVIEW_ROWS = 40
# Maps a job parameter's type annotation to the function that parses its CLI value.
_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the CSV files, build the marts, take the status snapshot and run the assertions."""
    return build(
        Warehouse(spark, args.target),
        _load_delivery(spark, args),
        args.run_time,
        args.strict,
    )


def load_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the CSV files into the five raw tables."""
    warehouse = Warehouse(spark, args.target)
    delivery = _load_delivery(spark, args)
    load(warehouse, delivery, strict=args.strict)
    return (
        warehouse["load_report"]
        .read()
        .orderBy("header_matches", F.desc("rejected_lines"))
    )


def seed_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load arbitrary CSV datasets, taking column names from the headers and inferring types."""
    delivery = CsvDelivery.from_folder(spark, args.csv, args.datasets)
    overrides = seeds.TYPE_OVERRIDES | dict(args.type)
    return seeds.load_seeds(
        Warehouse(spark, args.target), delivery, overrides, args.min_share, args.strict
    )


def sql_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query that references warehouse tables and staging views by name."""
    open_warehouse(spark, args.target)
    return _write_and_read_back(spark.sql(args.query), args.output)


def run_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the marts from the raw tables."""
    return compute_control_totals(
        build_marts(Warehouse(spark, args.target), _load_staged_tables(spark, args))
    )


def check_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the assertions on the staging models and the stored marts."""
    warehouse = open_warehouse(spark, args.target)
    staged = _load_staged_tables(spark, args)
    read_marts = partial(Marts.read, warehouse)
    custom_checks = [
        Check("custom", "", path.stem, spark.sql(path.read_text()))
        for path in args.custom
    ]
    return run_assertions(
        warehouse, staged, read_marts, custom_checks, args.strict
    ).results.orderBy("passed", "model")


def snapshot_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the status snapshot, or the register snapshot if --extract is given."""
    warehouse = Warehouse(spark, args.target)
    if args.extract:
        return take_register_snapshot(
            warehouse, spark.read.parquet(args.extract), args.run_time
        )
    updates = _load_staged_tables(spark, args).investor_status_updates
    if args.by_update_time:
        return take_timed_snapshot(warehouse, updates)
    return take_status_snapshot(warehouse, updates, args.run_time)


def extend_command(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dimensions and load transactions dated after the cash-flow fact's high-water mark."""
    warehouse = Warehouse(spark, args.target)
    raw = RawTables(spark, args.source)
    store_entity_dimensions(warehouse, raw)
    load_new_cash_flows(warehouse, raw["fund_transactions"])


def merge_command(spark: SparkSession, args: Namespace) -> None:
    """Merge an incoming batch into the SCD Type 2 investor history, initialised from the feed on the first run."""
    warehouse = Warehouse(spark, args.target)
    raw = RawTables(spark, args.source)
    if not warehouse[TYPE2_TABLE].exists():
        build_repairable_history(warehouse, raw["investor_feed"])
    batch_df = raw["incoming_batch"]
    if args.repair:
        repair_history(
            warehouse, with_source_rank(batch_df, "incoming_batch"), args.batch
        )
    else:
        merge_batch(warehouse, batch_df, args.batch)


def upsert_command(spark: SparkSession, args: Namespace) -> None:
    """Upsert rows into a table by key."""
    table = Warehouse(spark, args.target)[args.table]
    delta = spark.read.parquet(args.delta)
    if args.newest_by:
        merging.upsert_latest(table, delta, args.key, args.newest_by, args.partition_by)
    else:
        merging.merge(table, delta, args.key, partition_by=args.partition_by)


def update_command(spark: SparkSession, args: Namespace) -> None:
    """Update the given columns in the table rows that match the delta by key."""
    assignments = {name: F.col("source")[name] for name in args.set}
    merging.update(
        Warehouse(spark, args.target)[args.table],
        spark.read.parquet(args.delta),
        args.key,
        assignments,
    )


def append_command(spark: SparkSession, args: Namespace) -> None:
    """Append rows to a table idempotently, without rewriting existing rows."""
    table = Warehouse(spark, args.target)[args.table]
    delta = spark.read.parquet(args.delta)
    if args.key:
        merging.append_unseen(table, delta, args.key)
    else:
        table.append(delta, args.batch)


def restate_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply new, late and corrected transactions to the monthly totals, and list the groups that changed."""
    return restate_monthly_totals(
        Warehouse(spark, args.target), spark.read.parquet(args.delta), args.batch
    ).totals


def revise_command(spark: SparkSession, args: Namespace) -> None:
    """Update the milestones of commitments affected by newly landed transactions."""
    revise_lifecycle(Warehouse(spark, args.target), spark.read.parquet(args.delta))


def refresh_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply newly landed transactions and status updates, and report what changed in each table."""
    delta = RawTables(spark, args.source).several(
        "fund_transactions", "investor_status_updates"
    )
    return refresh(Warehouse(spark, args.target), *delta.values(), args.batch)


def freshness_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Warn about sources whose latest load is older than the freshness threshold."""
    return check_source_freshness(spark, args.source, args.now, args.warn_after_hours)


def compact_command(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small data directories and print the directories it now references."""
    table = Warehouse(spark, args.target)[args.table]
    table.compact()
    print(*table.live_folders(), sep="\n")


def stream_command(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over the available data and stop, or keep it running with --every."""
    writer = STREAMS[args.name](Warehouse(spark, args.target), args.landing)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)


def job_command(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a single job on a directory of landed raw tables."""
    job = JOBS[args.name]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    return _write_and_read_back(job(spark, **options), args.output)


def _write_and_read_back(df: DataFrame, output_dir: str | None) -> DataFrame:
    if output_dir is None:
        return df
    df.write.parquet(output_dir)
    return df.sparkSession.read.parquet(output_dir)


def _parse_type_override(option: str) -> tuple[tuple[str, str], str]:
    qualified_column, data_type = option.rsplit("=", 1)
    dataset, column = qualified_column.split(".", 1)
    return (dataset, column), data_type


def _load_delivery(spark: SparkSession, args: Namespace) -> CsvDelivery:
    if args.csv:
        return CsvDelivery.from_folder(spark, args.csv)
    return CsvDelivery.from_archive(RawTables(spark, args.source))


def _load_staged_tables(spark: SparkSession, args: Namespace) -> StagingModels:
    if args.source:
        return publish_staging(get_landed_tables(RawTables(spark, args.source)))
    warehouse = Warehouse(spark, args.target)
    return StagingModels.of(
        {dataset.name: warehouse[dataset.raw_table].read() for dataset in DATASETS}
    )


def _help_from_docstring(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function)
    return {"help": docstring.splitlines()[0], "description": docstring}


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add CLI options for the job's directories and its boolean, numeric, date and datetime parameters."""
    parser.add_argument(
        "--source", dest="source_dir", required=True, help="folder of landed raw tables"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if name == "target_dir":
            parser.add_argument(
                "--target", dest=name, help="warehouse folder (default: scratch space)"
            )
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.annotation in _OPTION_TYPES:
            converter = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _add_delta_commands(add_command: Callable[[str, Callable], ArgumentParser]) -> None:
    upsert_parser = add_command("upsert", upsert_command)
    update_parser = add_command("update", update_command)
    append_parser = add_command("append", append_command)
    restate_parser = add_command("restate", restate_command)
    refresh_parser = add_command("refresh", refresh_command)
    for sub in (
        upsert_parser,
        update_parser,
        append_parser,
        restate_parser,
        add_command("revise", revise_command),
    ):
        sub.add_argument("--delta", required=True, help="the new rows, as Parquet")
    for sub in upsert_parser, update_parser, append_parser:
        sub.add_argument("table")
    for sub in upsert_parser, update_parser:
        sub.add_argument(
            "--key", nargs="+", required=True, help="the columns that identify a row"
        )
    upsert_parser.add_argument(
        "--newest-by",
        help="a column whose greatest value wins, also against the stored row",
    )
    upsert_parser.add_argument(
        "--partition-by", help="a column or an SQL expression, if the table is new"
    )
    update_parser.add_argument(
        "--set", nargs="+", required=True, help="the columns to overwrite"
    )
    idempotency_group = append_parser.add_mutually_exclusive_group(required=True)
    idempotency_group.add_argument(
        "--key", nargs="+", help="add only the keys that the table lacks"
    )
    idempotency_group.add_argument("--batch", help="add all rows, once for this name")
    refresh_parser.add_argument(
        "--source", required=True, help="folder of the newly landed raw tables"
    )
    for sub in restate_parser, refresh_parser:
        sub.add_argument(
            "--batch",
            required=True,
            help="a name for the run; repeat a stopped run under its name",
        )


def make_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable) -> ArgumentParser:
        sub = subparsers.add_parser(name, **_help_from_docstring(command))
        sub.set_defaults(command=command)
        sub.add_argument("--target", required=True, help="warehouse folder")
        return sub

    build_parser = add_command("build", build_command)
    load_parser = add_command("load", load_command)
    run_parser = add_command("run", run_command)
    test_parser = add_command("test", check_command)
    snapshot_parser = add_command("snapshot", snapshot_command)
    for sub in build_parser, load_parser:
        input_group = sub.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--csv",
            help="folder of CSV files that start with, or lie under, a dataset's name",
        )
        input_group.add_argument(
            "--source", help="folder that holds the files archived as csv_lines.parquet"
        )
    for sub in run_parser, test_parser, snapshot_parser:
        sub.add_argument(
            "--source",
            help="folder of landed raw tables (default: those that load stored)",
        )
    for sub in build_parser, test_parser:
        sub.add_argument(
            "--strict", action="store_true", help="exit with 1 if an assertion fails"
        )
    for sub in build_parser, snapshot_parser:
        sub.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now, UTC",
        )
    snapshot_parser.add_argument(
        "--by-update-time",
        action="store_true",
        help="detect change by time, not by value",
    )
    snapshot_parser.add_argument(
        "--extract",
        help="a full extract of the register, as Parquet; absent investors close",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a line or a header is wrong",
    )
    test_parser.add_argument(
        "--custom",
        type=Path,
        nargs="+",
        default=[],
        help="SQL files that select violations",
    )

    seed_parser = add_command("seed", seed_command)
    seed_parser.add_argument(
        "datasets", nargs="+", help="names that the files start with or lie under"
    )
    seed_parser.add_argument("--csv", required=True, help="folder of CSV files")
    seed_parser.add_argument(
        "--type",
        type=_parse_type_override,
        action="append",
        default=[],
        metavar="DATASET.COLUMN=TYPE",
    )
    seed_parser.add_argument(
        "--min-share",
        type=float,
        default=seeds.MIN_MATCH_RATIO,
        help="of fields that must fit a type",
    )
    seed_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 at a broken line or a misfit field",
    )
    sql_parser = add_command("sql", sql_command)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    freshness_parser = subparsers.add_parser(
        "freshness", **_help_from_docstring(freshness_command)
    )
    freshness_parser.set_defaults(command=freshness_command)
    freshness_parser.add_argument(
        "--source", required=True, help="folder of landed raw tables"
    )
    freshness_parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, UTC",
    )
    freshness_parser.add_argument("--warn-after-hours", type=float, default=24)

    _add_delta_commands(add_command)
    add_command("extend", extend_command).add_argument(
        "--source", required=True, help="folder of landed raw tables"
    )
    merge_parser = add_command("merge", merge_command)
    merge_parser.add_argument(
        "--source", required=True, help="folder that holds incoming_batch.parquet"
    )
    merge_parser.add_argument(
        "--batch", required=True, help="a name for the batch; each name is merged once"
    )
    merge_parser.add_argument(
        "--repair",
        action="store_true",
        help="also fold in rows dated inside the history",
    )
    add_command("compact", compact_command).add_argument("table")
    stream_parser = add_command("stream", stream_command)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with a subfolder for each raw table"
    )
    stream_parser.add_argument(
        "--every", help="interval between micro-batches, such as '1 minute'"
    )

    job_parser = subparsers.add_parser("job", **_help_from_docstring(job_command))
    job_parser.set_defaults(command=job_command)
    job_subparsers = job_parser.add_subparsers(
        dest="name", required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(name, **_help_from_docstring(job)), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a required data check failed, otherwise 0."""
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (ChecksFailed, InvalidDeliveryError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=60)
    return 0
