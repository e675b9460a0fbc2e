"""Data quality checks: queries that return violating rows, and a report of failure counts across checks.

Only `not_null` checks for nulls, except that `grain` treats null keys as a group.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from starmart.operators.joins import lookup, union_all

# Aggregate expressions that count failures after a check's rows are grouped by its key.
_FAILURE_COUNT_EXPRS = {
    "rows": "sum(n)",
    "keys": "count_if(n > 0)",
    "repeated_keys": "count_if(n > 1)",
    "repeated_values": "count_if(n > 1 AND (number IS NOT NULL OR text IS NOT NULL))",
    "orphans": "sum(IF(in_parent, 0, n))",
}
# JSON truncates timestamps to milliseconds by default, which would make distinct keys collide.
_TIMESTAMP_FORMAT_OPTIONS = "map('timestampFormat', 'y-M-d H:m:s.SSSSSSXXXXX', 'timestampNTZFormat', 'y-M-d H:m:s.SSSSSS')"


def grain(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count `n`."""
    return rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their row count `n`."""
    return grain(rows.where(F.col(column).isNotNull()), [column])


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.where(F.col(column).isNull())


def accepted_values(rows: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return non-null values that are not in `values`, with their row count `n`."""
    return (
        rows.where(~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )


def relationships(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphan rows, whose non-null `column` has no match in the parent table."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return lookup(
        rows.where(F.col(column).isNotNull()), parent_keys, [column], "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """A named data quality check. If only `rows` is given, each row counts as one failure.

    Otherwise the rows matching `where` are grouped by `key`, which must also exist in any `parent`,
    and `failures` selects how failures are counted.
    """

    model: str
    column: str
    name: str
    rows: DataFrame
    where: Column | None = None
    key: tuple[str, ...] = ()
    parent: DataFrame | None = None
    failures: str = "rows"


@dataclass(frozen=True)
class Expect:
    """Builder for the standard checks on one model."""

    model: str
    rows: DataFrame

    def unique(self, column: str) -> Check:
        return Check(
            self.model,
            column,
            "unique",
            self.rows,
            key=(column,),
            failures="repeated_values",
        )

    def not_null(self, column: str) -> Check:
        return Check(self.model, column, "not_null", self.rows, F.isnull(column))

    def identifiers(self, *columns: str) -> list[Check]:
        """Build a `unique` and a `not_null` check for each column."""
        return [
            check
            for column in columns
            for check in (self.unique(column), self.not_null(column))
        ]

    def accepted_values(self, column: str, values: Sequence[str]) -> Check:
        is_invalid = ~F.col(column).isin(*values)
        return Check(
            self.model,
            column,
            "accepted_values",
            self.rows,
            is_invalid,
            (column,),
            failures="keys",
        )

    def relationships(self, column: str, parent: DataFrame) -> Check:
        """Build a referential integrity check. `parent` must have a column of the same name and type."""
        return Check(
            self.model,
            column,
            "relationships",
            self.rows,
            F.isnotnull(column),
            (column,),
            parent,
            "orphans",
        )

    def grain(self, *key: str) -> Check:
        return Check(
            self.model,
            ", ".join(key),
            "grain",
            self.rows,
            key=key,
            failures="repeated_keys",
        )


class ChecksFailed(Exception):
    """Raised when required data quality checks fail."""


@dataclass(frozen=True)
class CheckReport:
    """The outcome of a set of checks. `results` has one row per check."""

    results: DataFrame

    @cached_property
    def failed(self) -> list[Row]:
        return sorted(self.results.where(~F.col("passed")).collect())

    @property
    def passed(self) -> bool:
        return not self.failed

    def describe(self) -> str:
        lines = [
            f"{row.check_name} {row.model}({row.column_name}): {row.failures}"
            for row in self.failed
        ]
        return f"{len(lines)} failed: {'; '.join(lines)}" if lines else "all passed"

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailed(self.describe())


def evaluate(checks: Sequence[Check]) -> CheckReport:
    """Count the `failures` of all checks with one scan per table, one large shuffle and no joins.

    Each check counts rows by key, and checks that need the same counts share a group, identified by
    the `tally` column. Each scanned row emits an entry for every check group on its table. Parent keys
    are added to the child's group with a count of zero. Hot keys are pre-aggregated before the shuffle.
    """
    check_groups: dict[tuple, list[Check]] = defaultdict(list)
    for check in checks:
        check_groups[
            id(check.rows), id(check.where), check.key, id(check.parent)
        ].append(check)

    entries_by_table: dict[DataFrame, list[Column]] = defaultdict(list)
    for group_id, (check, *_) in enumerate(check_groups.values()):
        entry = _entry(group_id, check.rows, check.key, n=1)
        entries_by_table[check.rows].append(
            entry if check.where is None else F.when(check.where, entry)
        )
        if check.parent is not None:
            entries_by_table[check.parent].append(
                _entry(group_id, check.parent, check.key, n=0)
            )
    entry_dfs = [
        df.select(F.stack(F.lit(len(cols)), *cols).alias("entry"))
        for df, cols in entries_by_table.items()
    ]
    placeholders = (
        checks[0]
        .rows.sparkSession.range(len(check_groups), numPartitions=1)
        .selectExpr("int(id) AS tally", "0 AS n")
    )
    counts = (
        union_all(
            [
                union_all(entry_dfs).where("entry IS NOT NULL").select("entry.*"),
                placeholders,
            ]
        )
        .groupBy("tally", "number", "text")
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("in_parent"))
        .groupBy("tally")
        .agg(
            F.expr(
                "map("
                + ", ".join(
                    f"'{name}', {expr}" for name, expr in _FAILURE_COUNT_EXPRS.items()
                )
                + ") AS counts"
            )
        )
    )

    labels = [
        [[check.model, check.column, check.name, check.failures] for check in group]
        for group in check_groups.values()
    ]
    group_labels = F.from_json(
        F.lit(json.dumps(labels)), "array<array<array<string>>>"
    )[F.col("tally")]
    results = counts.select(
        "counts", F.explode(group_labels).alias("label")
    ).selectExpr(
        "label[0] AS model",
        "label[1] AS column_name",
        "label[2] AS check_name",
        "counts[label[3]] AS failures",
    )
    return CheckReport(results.withColumn("passed", F.col("failures") == 0))


def _entry(group_id: int, rows: DataFrame, key: Sequence[str], n: int) -> Column:
    """Build an entry struct, encoding a single integer key in `number` and any other key in `text`."""
    columns_sql = ", ".join(f"`{name}`" for name in key)
    number_sql = "NULL"
    text_sql = "NULL"
    if len(key) > 1:
        text_sql = f"to_json(struct({columns_sql}), {_TIMESTAMP_FORMAT_OPTIONS})"
    elif key and isinstance(rows.schema[key[0]].dataType, IntegralType):
        number_sql = columns_sql
    elif key and isinstance(rows.schema[key[0]].dataType, StringType):
        text_sql = columns_sql
    elif key:
        text_sql = f"nullif(to_json(struct({columns_sql}), {_TIMESTAMP_FORMAT_OPTIONS}), '{{}}')"
    return F.expr(
        f"struct({group_id} AS tally, bigint({number_sql}) AS number, string({text_sql}) AS text, {n} AS n)"
    )


def require_identifiers(model: str, columns: Sequence[str], rows: DataFrame) -> None:
    """Raise `ChecksFailed` unless each column is unique and non-null."""
    evaluate(Expect(model, rows).identifiers(*columns)).raise_if_failed()
