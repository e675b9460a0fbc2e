"""Tests for CSV parsing and validation. All input lines, including the malformed ones, are synthetic."""

from calendar import monthrange
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

from starmart.sources.csv_files import (
    DATE,
    ID,
    MONEY,
    TEXT,
    CsvLayout,
    is_data_line,
    list_files,
    mark_headers,
    add_line_numbers,
    read_lines,
)
from starmart.sources.scratch import materialize
from tests.helpers import assert_rows_equal, get_final_plan, collect_rows

LAYOUT = CsvLayout({"id": ID, "text": TEXT})


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", line) for line in lines], "file_name string, line_text string"
    )


def test_parse_preserves_text_of_well_formed_lines(spark):
    long_text = 'a "b", ' * 50_000
    cases = {
        "1, padded ": (1, " padded "),
        '"2","a, ""b"""': (2, 'a, "b"'),
        '"",""': (None, None),
        ",": (None, None),
        '003,""""': (3, '"'),
        "4,back\\slash": (4, "back\\slash"),
        '5,"' + long_text.replace('"', '""') + '"': (5, long_text),
    }
    assert_rows_equal(
        LAYOUT.parse(create_lines_df(spark, cases)).drop("file_name"), cases.values()
    )


def test_malformed_lines_are_quarantined_unchanged(spark):
    bad_lines = [
        '1,a"b',
        '1,"a',
        '1,"a"b',
        '1, "a"',
        '1,"""',
        "1",
        "1,a,",
        " 1,a",
        "-1,a",
        "id,text",
        " ",
    ]
    lines_df = create_lines_df(spark, bad_lines)
    assert LAYOUT.parse(lines_df).isEmpty()
    assert_rows_equal(
        LAYOUT.malformed(lines_df), [("f.csv", line) for line in bad_lines]
    )


def test_date_parsing_accepts_only_valid_calendar_dates(spark):
    candidates = list(
        product([0, 4, 1900, 2000, 2023, 2024, 2100, 9999], range(14), range(33))
    )
    candidates += [(year, 2, 29) for year in range(10_000)]
    expected = [
        (date(y, m, d),)
        for y, m, d in candidates
        if y and 1 <= m <= 12 and 1 <= d <= monthrange(y, m)[1]
    ]
    lines_df = create_lines_df(
        spark, [f"{y:04}-{m:02}-{d:02}" for y, m, d in candidates]
    )
    assert_rows_equal(
        CsvLayout({"day": DATE}).parse(lines_df).drop("file_name"), expected
    )


def test_reading_files_skips_only_headers_and_empty_lines(spark, tmp_path, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": "64"})
    lines = [
        '1,"a, b"',
        "id,text",
        '#2,"open',
        "  3,\\ ",
        '""',
        " ",
        "\t",
        *(f"{n},é" for n in range(40)),
    ]
    (tmp_path / "a b.csv").write_bytes("\r\n".join(["id,text", "", *lines]).encode())
    (tmp_path / "bare.csv").write_text("id,text\n")
    (tmp_path / "blank_header.csv").write_text("\n9,kept\n")
    marked_df = mark_headers(
        materialize(add_line_numbers(read_lines(spark.read, str(tmp_path))))
    )
    assert_rows_equal(
        marked_df.where("is_header").select("line_text"),
        zip(["id,text", "id,text", ""]),
    )
    data_df = marked_df.where(is_data_line())
    assert_rows_equal(data_df.select("line_text"), zip([*lines, "9,kept"]))
    all_files = set(collect_rows(list_files(spark.read, str(tmp_path))))
    assert [
        Path(name).name
        for (name,) in all_files - set(collect_rows(data_df, "file_name"))
    ] == ["bare.csv"]
    assert "Arrow" not in get_final_plan(
        add_line_numbers(read_lines(spark.read, str(tmp_path)))
    ) + get_final_plan(data_df)


def test_money_parsing_preserves_full_precision(spark):
    cases = {
        "123456789012345.1234567891": (Decimal("123456789012345.1234567891"), None),
        "-999999999999999": (Decimal("-999999999999999"), None),
        "2.4" + "9" * 30: (Decimal("2.4" + "9" * 22), "9" * 8),
    }
    assert_rows_equal(
        CsvLayout({"amount": MONEY})
        .parse(create_lines_df(spark, cases))
        .drop("file_name"),
        cases.values(),
    )
