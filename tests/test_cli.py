"""Test the CLI on CSV files with synthetic names and deliberately malformed lines."""

from datetime import date, datetime
from functools import partial

import pytest

from starmart.cli import main, make_parser
from starmart.plans.history import spec_sql as history_sql
from starmart.plans.raw import RawTables
from starmart.plans.spec_sql import ALL_VERSIONS, LATEST_TRANSACTIONS, NET_CASH
from starmart.plans.staging import DATASETS
from starmart.plans.warehouse.access import open_warehouse
from starmart.streaming.replay import split_by_arrival
from tests.books import write_raw_tables
from tests.helpers import assert_matches_sql, collect_rows

VALID_LINES = {
    "investors": "1,Ana,Keel, ny ,2021-01-03,direct,",
    "funds": "7,Lantern I,Art,Open-End,Ember,2021,2021-01-01",
    "nav_monthly": "7,2021-02-01,100.5",
    "transactions": "10,1,7,2021-02-03,capital_call,99.5",
    "investor_status_updates": "1,1,Pending,2021-01-04 09:00:00,portal",
}


@pytest.fixture
def csv_dir(tmp_path):
    directory = tmp_path / "csv"
    directory.mkdir()
    for dataset in DATASETS:
        (directory / f"{dataset.name}.csv").write_text(
            f"{dataset.layout.header}\n{VALID_LINES[dataset.name]}\n"
        )
    return directory


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--target", warehouse.root])


def append_line(path, line: str) -> None:
    path.write_text(f"{path.read_text()}{line}\n")


def test_clean_build_then_individual_steps_on_invalid_data(
    spark, run, warehouse, csv_dir, tmp_path
):
    assert run("build", "--csv", csv_dir, "--strict", "--run-time", "2024-01-01") == 0
    assert collect_rows(warehouse["fct_cash_flow"].read(), "date_key", "cash_flow") == [
        (20210203, -100)
    ]
    assert collect_rows(warehouse["check_results"].read(), "passed") == [(True,)] * 33

    append_line(csv_dir / "transactions.csv", "11,404,7,2021-02-04,fee,5")
    append_line(
        csv_dir / "investor_status_updates.csv",
        "2,1,Accredited,2021-03-01 09:00:00,portal",
    )
    assert run("load", "--csv", csv_dir) == 0
    assert run("run") == 0
    assert run("snapshot", "--run-time", "2024-02-01") == 0
    versions = collect_rows(
        warehouse["investor_status_snapshot"].read(), "status", "valid_to"
    )
    assert versions == [("Pending", datetime(2024, 2, 1)), ("Accredited", None)]

    custom_check = tmp_path / "no_small_fees.sql"
    custom_check.write_text(
        "SELECT * FROM fct_cash_flow WHERE txn_type = 'fee' AND amount < 10"
    )
    assert run("test", "--strict", "--custom", custom_check) == 1
    failed_checks = warehouse["check_results"].read().where("NOT passed")
    assert collect_rows(failed_checks, "check_name") == [
        ("no_small_fees",),
        ("relationships",),
    ]


def test_strict_load_fails_on_malformed_line(run, warehouse, csv_dir):
    append_line(csv_dir / "funds.csv", "8,cut short")
    assert run("load", "--csv", csv_dir, "--strict") == 1
    [rejected] = warehouse["rejected_lines"].read().collect()
    assert rejected.file_name.endswith("funds.csv")
    assert not any(warehouse[dataset.raw_table].exists() for dataset in DATASETS)


def test_missing_dataset_fails_load_without_writing_empty_table(
    run, warehouse, tmp_path
):
    (tmp_path / "investors").mkdir()
    (tmp_path / "investors" / "only.csv").write_text(
        f"header\n{VALID_LINES['investors']}\n"
    )
    assert run("load", "--csv", tmp_path) == 1
    assert not warehouse["raw_funds"].exists()


def test_extend_loads_new_facts_after_full_rebuild(spark, run, warehouse, tmp_path):
    rows = [
        (n, None, None, date(2023 + n, 1, 1), "fee", n, datetime(2025, 2, 1))
        for n in (1, 2)
    ]
    assert (
        run(
            "run",
            "--source",
            write_raw_tables(tmp_path / "then", fund_transactions=rows[:1]),
        )
        == 0
    )
    assert (
        run(
            "extend",
            "--source",
            write_raw_tables(tmp_path / "now", fund_transactions=rows),
        )
        == 0
    )
    assert collect_rows(warehouse["fct_cash_flow"].read(), "date_key", "cash_flow") == [
        (20240101, -1),
        (20250101, -2),
    ]
    assert warehouse["dim_date"].read().count() == 367


def test_swapped_or_missing_header_is_reported_and_fails_strict_load(
    run, warehouse, csv_dir
):
    swapped_header = "transaction_id,fund_id,investor_id,txn_date,txn_type,amount"
    (csv_dir / "transactions_swapped.csv").write_text(
        f"{swapped_header}\n11,7,1,2021-02-04,fee,5\n"
    )
    (csv_dir / "funds_bare.csv").write_text(VALID_LINES["funds"])
    for n in range(45):
        (csv_dir / f"nav_monthly_{n}.csv").write_text(
            '\ufeff"fund_id",as_of_month,nav_per_unit\n', encoding="utf-8"
        )
    assert run("load", "--csv", csv_dir, "--strict") == 1
    assert not warehouse["raw_transactions"].exists()
    assert run("load", "--csv", csv_dir) == 0
    report = warehouse["load_report"].read()
    assert report.count() == 52
    assert collect_rows(
        report.where("NOT header_matches"), "dataset", "loaded_rows"
    ) == [("funds", 0), ("transactions", 1)]


def test_staging_views_reflect_raw_table_changes_and_new_session_registers_all_views(
    spark, run, warehouse, csv_dir, tmp_path
):
    assert run("build", "--csv", csv_dir) == 0
    for dataset in DATASETS:
        table = warehouse[dataset.raw_table]
        df = table.read()
        table.append(df.union(df))
        assert spark.table(dataset.view).count() == 3
        table.replace(df.union(df))
        assert spark.table(dataset.view).count() == 2

    query = "SELECT (SELECT sum(amount) FROM stg_transactions) AS staged, sum(amount) AS built FROM fct_cash_flow"
    new_session = open_warehouse(spark.newSession(), warehouse.root).spark
    assert collect_rows(new_session.sql(query)) == [(200, 100)]
    assert run("sql", query, "--output", tmp_path / "answer") == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(200, 100)]


def test_seed_matches_columns_by_header_and_infers_types(run, warehouse, tmp_path):
    (tmp_path / "codes_a.csv").write_text(
        'n,code,a.note\n1,007,"say ""hi"""\n\n2,008,\nn,code,a.note\ncut short\n'
    )
    (tmp_path / "codes_b.csv").write_text("code,N,n\n009,2024-02-29,n/a\n010,,-4\n")
    (tmp_path / "codes_c.csv").write_text("n,n\n5,6\n")
    run_seed = partial(
        run,
        "seed",
        "codes",
        "--csv",
        tmp_path,
        "--type",
        "codes.code=string",
        "--min-share",
        "0.75",
    )
    assert run_seed("--strict") == 1
    assert not warehouse["seed_codes"].exists()
    assert run_seed() == run_seed() == 0
    seed_df = warehouse["seed_codes"].read()
    assert seed_df.dtypes == [
        ("code", "string"),
        ("n", "bigint"),
        ("N_", "date"),
        ("a.note", "string"),
    ]
    assert collect_rows(seed_df) == [
        ("007", 1, None, 'say "hi"'),
        ("008", 2, None, None),
        ("010", -4, None, None),
        ("009", None, date(2024, 2, 29), None),
    ]
    assert collect_rows(warehouse["seeds_misfits"].read(), "column_name", "value") == [
        ("n", "n/a")
    ]
    reasons = [
        "empty",
        "field_count",
        "no_sound_header",
        "no_sound_header",
        "repeated_header",
    ]
    assert collect_rows(warehouse["seeds_set_aside"].read(), "reason") == list(
        zip(reasons)
    )


def test_incremental_loads_are_idempotent_and_match_full_rebuild(
    spark, run, warehouse, awkward_book, tmp_path
):
    raw = RawTables(spark, awkward_book)
    tables = "fund_transactions", "investor_status_updates"
    for n, deltas in enumerate(
        zip(*(split_by_arrival(raw[name], "loaded_at") for name in tables), strict=True)
    ):
        txn_path, status_path = (tmp_path / f"{name}-{n}" for name in tables)
        for delta, path in zip(deltas, (txn_path, status_path), strict=True):
            delta.write.parquet(str(path))
        for attempt in range(2 if n else 1):
            assert (
                run(
                    "upsert",
                    "latest",
                    "--delta",
                    txn_path,
                    "--key",
                    "transaction_id",
                    "--newest-by",
                    "loaded_at",
                )
                == 0
            )
            assert (
                run("append", "messages", "--delta", status_path, "--key", "update_id")
                == 0
            )
            assert run("append", "deliveries", "--delta", txn_path, "--batch", n) == 0
            assert run("restate", "--delta", txn_path, "--batch", f"{n}-{attempt}") == 0
    expected_sql = {
        "latest": f"SELECT * EXCLUDE (cash_flow) FROM ({LATEST_TRANSACTIONS})",
        "messages": "SELECT DISTINCT * FROM investor_status_updates",
        "deliveries": "FROM fund_transactions",
        "monthly_totals": f"""SELECT fund_id, date_trunc('month', txn_date)::DATE AS month_start,
            count(*) AS txn_count, {NET_CASH} AS net_cash FROM ({LATEST_TRANSACTIONS}) GROUP BY ALL""",
    }
    for name, sql in expected_sql.items():
        assert_matches_sql(warehouse[name].read(), awkward_book, sql)


def test_update_changes_matched_rows_and_rerun_is_noop(spark, run, warehouse, tmp_path):
    table = warehouse["people"]
    people = spark.createDataFrame(
        [(1, "Ana", "NY"), (2, "Bo", "NJ")], "id long, name string, state string"
    )
    table.replace(people, partition_by="id")
    spark.createDataFrame(
        [(2, None), (3, "CA")], "id long, state string"
    ).write.parquet(str(tmp_path / "moves"))
    run_update = partial(
        run,
        "update",
        "people",
        "--delta",
        tmp_path / "moves",
        "--key",
        "id",
        "--set",
        "state",
    )
    assert run_update() == 0
    folders = table.live_folders()
    assert run_update() == 0
    assert table.live_folders() == folders
    assert collect_rows(table.read()) == [(1, "Ana", "NY"), (2, "Bo", None)]


def test_freshness_defaults_to_current_time(spark, sample_book, capsys):
    assert main(["freshness", "--source", sample_book]) == 0
    assert capsys.readouterr().out.count("warn") == 2


def test_jobs_share_warehouse_and_accept_parameters(
    spark, run, warehouse, awkward_book, tmp_path
):
    assert run("job", "scd2", "--source", awkward_book) == 0
    assert run("merge", "--source", awkward_book, "--batch", "next") == 0
    assert run("compact", "dim_investor_scd2") == 0
    output = str(tmp_path / "result")
    assert (
        run(
            "job",
            "scd2_as_of",
            "--source",
            awkward_book,
            "--day",
            "2030-01-01",
            "--output",
            output,
        )
        == 0
    )
    expected_sql = f"SELECT investor_id, state, accreditation, email FROM ({history_sql.SCD2_MERGE}) WHERE is_current"
    assert_matches_sql(spark.read.parquet(output), awkward_book, expected_sql)


def test_repair_backfills_versions_skipped_by_merge(run, warehouse, awkward_book):
    assert run("merge", "--source", awkward_book, "--batch", "next") == 0
    assert run("merge", "--source", awkward_book, "--batch", "next", "--repair") == 0
    assert_matches_sql(
        warehouse["dim_investor_scd2"].read(), awkward_book, ALL_VERSIONS
    )


def test_stream_ingests_available_files_once_and_stops(run, warehouse, csv_dir):
    (csv_dir / "transactions").mkdir()
    (csv_dir / "transactions" / "first.csv").write_text(
        (csv_dir / "transactions.csv").read_text()
    )
    for _ in range(2):
        assert run("stream", "ingest_transaction_files", "--landing", csv_dir) == 0
    assert collect_rows(warehouse["ingested_transactions"].read(), "cash_flow") == [
        (-100,)
    ]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        make_parser().parse_args(["job", "--help"])
    assert "investor_summary" in capsys.readouterr().out
