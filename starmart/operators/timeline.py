"""Skew-resistant lag, lead and running totals per key.

A window shuffles all rows of a key to one task. That is safe when a key has one row per date, since
the date range bounds the row count. For any finer ordering, rows are range-partitioned into slices
of similar size, so a hot key spans many slices. The window is then evaluated within each slice,
and values carried across slice boundaries are computed from one summary row per key and slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starmart.operators.joins import join_on
from starmart.sources.scratch import materialize

_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending `order` within each `key`. Create with `Timeline.of` and get the result with `frame`."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Create a timeline from `df`, which must be unique on the combined `key` and `order` columns."""
        if [df.schema[name].dataType for name in order] == [DateType()]:
            return cls(df, key, order, sliced=False)
        # Range boundaries are sampled, so materialize the result to give every consumer the same slices.
        partitioned_df = df.repartitionByRange(*key, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), key, order, sliced=True)

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Later steps treat the remaining rows as adjacent."""
        return replace(self, rows=self.rows.where(condition))

    def changes_in(self, columns: Sequence[str]) -> Self:
        """Drop consecutive duplicates in `columns` using null-safe equality. A, B, A keeps all three rows."""
        values = F.struct(*columns)
        deduplicated = self.with_previous("_before", values).where(
            ~values.eqNullSafe(F.col("_before"))
        )
        return replace(self, rows=deduplicated.rows.drop("_before"))

    def with_previous(self, name: str, value: Column) -> Self:
        """Add `value` from the previous row (lag), or null for the first row of each key."""
        wrapped = _wrap_in_struct(value)
        last_value = F.max_by(wrapped, F.struct(*self.order))
        return self._with_neighbour(
            name, F.lag(wrapped).over(self._window()), last_value, forward=True
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add `value` from the next row (lead), or null for the last row of each key."""
        wrapped = _wrap_in_struct(value)
        first_value = F.min_by(wrapped, F.struct(*self.order))
        return self._with_neighbour(
            name, F.lead(wrapped).over(self._window()), first_value, forward=False
        )

    def with_running_totals(self, totals: Mapping[str, Column]) -> Self:
        """Add a cumulative sum for each entry in `totals`, including the current row and treating nulls as zero."""
        values = {name: F.coalesce(value, F.lit(0)) for name, value in totals.items()}
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        if self.sliced:
            slice_window = self._slices(forward=True)
            preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
            offsets = F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            )
            slice_sums = [F.sum(value).alias(name) for name, value in values.items()]
            df = self._carry(df, slice_sums, offsets, slice_window).withColumns(
                {
                    name: F.col(name) + F.coalesce(F.col(_CARRIED)[name], F.lit(0))
                    for name in values
                }
            )
        return replace(self, rows=df.drop(_CARRIED))

    def _with_neighbour(
        self, name: str, in_slice_value: Column, boundary_value: Column, forward: bool
    ) -> Self:
        df = self.rows.withColumn(name, in_slice_value)
        adjacent_value = F.col(name)
        if self.sliced:
            slice_window = self._slices(forward)
            df = self._carry(
                df,
                [boundary_value.alias("_edge")],
                F.lag("_edge").over(slice_window),
                slice_window,
            )
            adjacent_value = F.coalesce(name, _CARRIED)
        return replace(
            self, rows=df.withColumn(name, adjacent_value["value"]).drop(_CARRIED)
        )

    def _carry(
        self,
        df: DataFrame,
        aggregates: list[Column],
        carry_expr: Column,
        slice_window: WindowSpec,
    ) -> DataFrame:
        """Join each key's carry-over value from other slices. Only one key can span a given slice
        boundary, so the broadcast has at most one row per slice."""
        carryover_df = (
            self.rows.groupBy(*self.key, _SLICE)
            .agg(*aggregates)
            .withColumns(
                {
                    _CARRIED: carry_expr,
                    "_crosses": F.row_number().over(slice_window) > 1,
                }
            )
            .where("_crosses")
            .select(*self.key, _SLICE, _CARRIED)
        )
        return join_on(
            df, F.broadcast(carryover_df), [*self.key, _SLICE], match_nulls=True
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.key, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)

    def _slices(self, forward: bool) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(
            F.asc(_SLICE) if forward else F.desc(_SLICE)
        )


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a struct to distinguish a null in the adjacent row from a missing row."""
    return F.struct(value.alias("value"))
