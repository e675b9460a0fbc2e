"""Test helpers for comparing results, querying raw tables with DuckDB and restarting crashed jobs."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starmart.plans.raw import SCHEMAS

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in `source_dir`."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with nulls last and floats used only as tiebreakers."""

    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual = collect_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            _is_close(a, b) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    result = connect(source_dir).execute(sql)
    expected_schema = [(column[0], str(column[1])) for column in result.description]
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_rows_equal(df, result.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


class Stopped(Exception):
    """Raised to simulate a killed job."""


def run_until_done(job: Callable[[], object]) -> int:
    """Restart the job after each simulated crash and return the number of restarts."""
    for n_restarts in range(30):
        try:
            job()
            return n_restarts
        except Stopped:
            continue
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
    raise AssertionError("the job never finished")
