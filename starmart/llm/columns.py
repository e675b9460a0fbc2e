"""Helpers for building complex column expressions and adding their results to a DataFrame."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array without nulls. `combine` must be associative.

    Doubling the stride takes O(n log n) steps, whereas appending to an accumulator would copy O(n^2) values.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2.0, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call. `lit` would make a call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike `/` stays exact beyond 53 bits."""
    return F.call_function("div", dividend, F.lit(divisor))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct goes through `explode`, so a later filter on a field cannot make Spark evaluate it twice.
    """
    temp_col = temp_column_name()
    return _unpack(df.withColumn(temp_col, F.explode(F.array(struct_col))), temp_col)


def wrap(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `working_cols`."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unwrap(wrapped_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Restore the columns nested by `wrap` and add `extra_cols`, replacing any columns with the same names."""
    temp_col = temp_column_name()
    return _unpack(
        wrapped_df.withColumn(temp_col, F.struct(*extra_cols)).select(
            "row.*", temp_col
        ),
        temp_col,
    )


def _unpack(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(col_name)[field] for field in df.schema[col_name].dataType.names}
    ).drop(col_name)
