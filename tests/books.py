"""Builders for small raw-table test datasets. All names, addresses and malformed lines are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plans.raw import ASSET_CLASSES, SCHEMAS, STATUSES, TRANSACTION_TYPES
from starmart.plans.staging import DATASETS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# Sample from small value pools so that ties, duplicates and nulls occur in every combination.
INVESTOR_IDS = [*range(-1, 22), 5_000_000_000]
FUND_IDS = [*range(9), 6_000_000_000]
DAYS = [
    date(2021, 12, 31),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 8, 31),
    date(2023, 9, 1),
    date(2024, 2, 29),
    date(2024, 3, 10),
    date(2024, 7, 1),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 30),
]
# 02:30 on 2024-03-10 does not exist in the test session's time zone (DST gap).
TIMES = [
    datetime(d.year, d.month, d.day, *time)
    for d in DAYS
    for time in [(), (2, 30), (23, 59, 59, 999_999)]
]
LOAD_DELAYS = [
    *(timedelta(days=days) for days in (0, 0, 1, 1, 2, 30, 31, 400)),
    timedelta(days=30, microseconds=1),
]
STATES = ["NY", "NY", "NJ", " ny ", "\N{NO-BREAK SPACE}ca", "\ttx", "", None]
DIRTY_STATUSES = [*STATUSES, "Accredited", "accredited", "", None]

CSV_BODIES = {
    "investors": [
        '1,Ana,"O""Neil, Jr.", ny ,2024-02-29,direct,',
        "1,Ana,Twice,NJ,2000-02-29,direct,2",
        '"2","","Ørsted","  ",,"",""',
        ",,,,,,",
        "3,Back\\,#slash,\N{NO-BREAK SPACE}ca,2021-01-31,null,007",
        '4,Stray"quote,B,NY,2021-01-01,direct,',
        '5,"Open,B,NY,2021-01-01,direct,',
        '6,"Closed" early,B,NY,2021-01-01,direct,',
        "7,A,B,NY,1900-02-29,direct,",
        " 8,A,B,NY,2021-01-01,direct,",
        "9,A,B,NY,2021-01-01,direct,,",
    ],
    "funds": [
        '1,"Keel, ""I""",Art,Open-End,M,2021,2021-01-01',
        '1,"""",art ,,,0999,',
        "2,Lantern,Farmland,Closed-End,M,,2021-04-30",
        "3,Short year,Art,Open-End,M,21,2021-01-01",
        "4,No such day,Art,Open-End,M,2021,2021-04-31",
    ],
    "nav_monthly": [
        "1,2021-01-01,100.125",
        "9,,0",
        ",2021-03-01,",
        "1,2021-02-01,1e3",
        "1,2021-2-1,5",
        "1,,.5",
    ],
    "transactions": [
        "1,1,1,2021-01-05,fee,2.5",
        "1,1,1,2021-01-05,fee,2.5",
        '2,2,2,2021-05-06,"distribution","-2.5"',
        "3,9,,,Fee ,2.4999999999999999999999999999999999999999999",
        "4,1,9,2021-01-07,redemption,-999999999999999.5",
        ",3,2,2021-01-07,capital_call,",
        '5,1,1,2021-01-07,fee,"12,500"',
        "6,1,1,2021-01-07,fee,n/a",
        "7,1,1,2021-01-07,fee,5\N{LINE SEPARATOR}",
        "\N{ARABIC-INDIC DIGIT EIGHT},1,1,2021-01-07,fee,5",
        "1234567890123456789,1,1,2021-01-07,fee,5",
        "9,1,1",
    ],
    "investor_status_updates": [
        "1,1,Pending,2024-03-10 02:30:00,portal",
        "1,1,Accredited,2024-03-10 02:30:00,",
        "2,,Pending,2024-03-11 00:00:00,portal",
        ",2,,,",
        "3,3,Pending,2024-03-10 24:00:00,portal",
        "4,4,Pending,2024-03-10T02:30:00,portal",
    ],
}


def write_raw_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every raw table to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_csv_lines() -> list[tuple]:
    files = {("ledgers", "unknown.csv"): ["a,b", "1,2"]}
    for dataset in DATASETS:
        header = dataset.layout.header
        body = CSV_BODIES[dataset.name]
        files[dataset.name, "first = 50%.csv"] = [header, *body[::2], "", header]
        files[dataset.name, "_second.csv"] = ["", *body[1::2]]
        files[dataset.name, "bare.csv"] = [header]
    lines = [
        (*file, line_no, text)
        for file, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate raw tables that satisfy only their data contracts, with a third of the rows skewed to one investor."""
    rng = Random(seed)
    choice = rng.choice

    def random_investor_id() -> int:
        return (
            1
            if rng.random() < 1 / 3
            else choice([*INVESTOR_IDS[:-3], INVESTOR_IDS[-1], 404])
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_transaction() -> tuple:
        event_time = choice(TIMES)
        return (
            rng.randrange(400),
            choice([random_investor_id()] * 9 + [None]),
            choice([*FUND_IDS, 404, None]),
            choice([event_time.date()] * 9 + [None]),
            choice([*TRANSACTION_TYPES * 3, "Fee", "", None]),
            choice([1, 70, 100, 100, 250, 3_000_000_000, 0, -40, None]),
            event_time + choice(LOAD_DELAYS),
        )

    def make_status_update(update_id: int) -> tuple:
        event_time = choice(TIMES)
        loaded_at = event_time + choice([*LOAD_DELAYS, timedelta(days=-700)])
        updated_at = choice([event_time] * 5 + [None])
        return (
            update_id,
            random_investor_id(),
            choice(DIRTY_STATUSES),
            updated_at,
            choice(["portal", "desk", None]),
            loaded_at,
        )

    def make_change_record(change_id: int, investor_id: int) -> tuple:
        email = choice(["a@mail.test"] * 4 + ["A@mail.test", None])
        values = (
            choice(["Ana", "Anna", None]),
            email,
            choice(["NY"] * 8 + STATES),
            choice(["Pending"] * 8 + DIRTY_STATUSES),
        )
        return change_id, investor_id, *values, choice([*DAYS, None, None])

    names = ["Ana", "Ørsted", "", None]
    transaction_versions = {
        (row[0], row[-1]): row for row in (make_transaction() for _ in range(600))
    }
    tied_updates = [
        (900 + n, 2, status, TIMES[-1], "portal", TIMES[-1 - 9 * n])
        for n, status in enumerate("ABA")
    ]
    return {
        "investors": [
            (
                n,
                choice(names),
                choice(names),
                choice(STATES),
                choice([*DAYS[:4], None]),
                choice(["ad", None]),
                referrer,
            )
            for n, referrer in (
                (n, choice([*INVESTOR_IDS, n, 404, None, None, None]))
                for n in INVESTOR_IDS
            )
        ],
        "funds": [
            (
                n,
                choice(names),
                asset_class,
                choice(["Open-End", None]),
                choice(["M", "m", None]),
                choice([2021, None]),
                choice(DAYS),
            )
            for n, asset_class in zip(
                FUND_IDS, [*ASSET_CLASSES, "Art", "art", "", None], strict=True
            )
        ],
        "nav_monthly": with_duplicates(
            [
                (
                    choice([*FUND_IDS[1:], 404]),
                    choice(DAYS),
                    choice([9.5, 10.0, 12.25, 0.0, -1.0, None]),
                )
                for _ in range(70)
            ]
        ),
        "fund_transactions": with_duplicates(list(transaction_versions.values())),
        "investor_status_updates": with_duplicates(
            [*map(make_status_update, range(200)), *tied_updates]
        ),
        "investor_feed": with_duplicates(
            [make_change_record(n, random_investor_id()) for n in range(120)]
        ),
        "incoming_batch": with_duplicates(
            [
                make_change_record(
                    n, choice([random_investor_id(), choice(INVESTOR_IDS)])
                )
                for n in range(70)
            ]
        ),
        "csv_lines": make_edge_case_csv_lines(),
        "investor_status_extracts": with_duplicates(
            [
                (
                    n,
                    choice(["Pending"] * 12 + DIRTY_STATUSES),
                    choice([*TIMES, None]),
                    extracted_at,
                )
                for extracted_at in TIMES[3::7]
                for n in rng.sample(INVESTOR_IDS[:-6], 11)
            ]
        ),
    }
