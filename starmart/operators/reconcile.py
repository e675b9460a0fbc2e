"""Reconciliation of two versions of a table, each with one row per key. Comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The `column_name` reported for a row that exists on only one side, and the value shown for that side.
WHOLE_ROW = "(row)"
PRESENT = "present"
# The `column_name` reported for a row count mismatch.
ROW_COUNT = "(row count)"


def full_outer_pairs(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on `key`, with non-key columns in `left` and `right` structs (null for a missing side)."""

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key]
        return df.select(
            F.struct(*key).alias("_key"), F.struct(*value_cols).alias(side)
        )

    return (
        pack_columns(left, "left")
        .join(pack_columns(right, "right"), "_key", "full")
        .select("_key.*", "left", "right")
    )


def row_differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changed rows with an `action` of 'inserted', 'updated' (both with new values) or 'deleted'."""
    old_row, new_row = F.col("left"), F.col("right")
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        full_outer_pairs(old.select(*new.columns), new, key)
        .where(~old_row.eqNullSafe(new_row))
        .select(
            *key, F.coalesce(new_row, old_row).alias("_row"), action.alias("action")
        )
        .select(*key, "_row.*", "action")
        .select(*new.columns, "action")
    )


def value_differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key and shared `column_name` that differs, with `old_value` and `new_value` as strings.

    A key that exists on only one side produces a single row labeled `WHOLE_ROW`.
    """
    shared_cols = [
        name for name in old.columns if name in new.columns and name not in key
    ]
    old_row, new_row = F.col("left"), F.col("right")

    def compare_values(name: str, left: Column, right: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            left.cast("string").alias("old_value"),
            right.cast("string").alias("new_value"),
            left.eqNullSafe(right).alias("_same"),
        )

    presence_diff = compare_values(
        WHOLE_ROW,
        F.when(old_row.isNotNull(), PRESENT),
        F.when(new_row.isNotNull(), PRESENT),
    )
    value_diffs = [
        compare_values(name, old_row[name], new_row[name]) for name in shared_cols
    ]
    diffs = F.when(
        old_row.isNull() | new_row.isNull(), F.array(presence_diff)
    ).otherwise(F.array(*value_diffs))
    pairs = full_outer_pairs(
        old.select(*key, *shared_cols), new.select(*key, *shared_cols), key
    )
    return pairs.select(*key, F.inline(diffs)).where(~F.col("_same")).drop("_same")


def row_count_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a single `ROW_COUNT` row, in the format of `value_differences`, if the row counts differ."""
    source_flags = old.select(F.lit(True).alias("is_old")).union(
        new.select(F.lit(False))
    )
    counts = source_flags.select(
        F.lit(ROW_COUNT).alias("column_name"),
        F.count_if("is_old").cast("string").alias("old_value"),
        F.count_if(~F.col("is_old")).cast("string").alias("new_value"),
    )
    return counts.where("old_value != new_value")
