"""Schema inference for CSV files: columns are matched by header name and their types are inferred from all lines."""

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, union_all
from starmart.sources.csv_files import (
    DATE,
    INTEGER,
    NUMBER,
    TEXT,
    TIME,
    parse_fields,
    has_valid_quoting,
)

# Candidate types, in tie-breaking order.
INFERRED_TYPES = {"bigint": INTEGER, "double": NUMBER, "date": DATE, "timestamp": TIME}
TYPES = {**INFERRED_TYPES, "string": TEXT}

_FILE_KEY = ["dataset", "file_name"]


class InferredColumn(NamedTuple):
    dataset: str
    name: str
    data_type: str
    misfit_count: int


def get_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the `header` line and column `names` of each file whose header has no empty or duplicate names."""
    headers = (
        lines.where("is_header")
        .groupBy(*_FILE_KEY)
        .agg(F.min("line_text").alias("header"))
    )
    parsed = headers.where(has_valid_quoting(F.col("header"))).withColumn(
        "names", parse_fields(F.col("header"))
    )
    return parsed.where("size(array_distinct(array_compact(names))) = size(names)")


def parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each line except valid headers into a `fields` map. Rejected lines keep `line_text` and get a `reason`."""
    line, values = F.col("line_text"), F.col("values")
    rejection_reason = (
        F.when(F.isnull("header"), "no_sound_header")
        .when(line == "", "empty")
        .when(line == F.col("header"), "repeated_header")
        .when(~has_valid_quoting(line), "broken_quoting")
        .when(F.size(values) != F.size("names"), "field_count")
    )
    records = lookup(lines, headers, _FILE_KEY).where("header IS NULL OR NOT is_header")
    return (
        records.withColumn("values", parse_fields(line))
        .withColumn("reason", rejection_reason)
        .selectExpr(
            *_FILE_KEY,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "IF(reason IS NULL, map_from_arrays(names, values), NULL) AS fields",
        )
    )


def infer_columns(
    parsed: DataFrame,
    headers: DataFrame,
    overrides: Mapping[tuple[str, str], str],
    min_share: float,
) -> list[InferredColumn]:
    """Return every column in header order, with the type that matches the most of its values.

    A column falls back to string if fewer than `min_share` of its non-null values match that type, or
    if it has none. `overrides` sets explicit types, keyed by dataset and column name.
    """
    if unknown := set(overrides.values()) - set(TYPES):
        raise ValueError(
            f"a type is one of {', '.join(TYPES)}, not {', '.join(sorted(unknown))}"
        )
    positions = headers.select(
        "dataset", F.posexplode("names").alias("position", "name")
    )
    fields = parsed.select("dataset", F.explode("fields").alias("name", "value"))
    aggs = [
        F.count_if(field_type.fits(F.col("value"))).alias(data_type)
        for data_type, field_type in TYPES.items()
    ]
    counts = (
        union_all([positions, fields])
        .groupBy("dataset", "name")
        .agg(F.min("position").alias("position"), *aggs)
    )

    columns = []
    for stats in sorted(
        counts.collect(), key=lambda row: (row.dataset, row.position, row.name)
    ):
        best_type = max(INFERRED_TYPES, key=stats.__getitem__)
        meets_threshold = (
            stats[best_type] > 0
            and stats[best_type] >= Fraction(str(min_share)) * stats["string"]
        )
        data_type = overrides.get(
            (stats.dataset, stats.name), best_type if meets_threshold else "string"
        )
        columns.append(
            InferredColumn(
                stats.dataset, stats.name, data_type, stats["string"] - stats[data_type]
            )
        )
    return columns
