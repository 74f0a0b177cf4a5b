"""Skew-aware window functions over per-key series that may be too large for one task.

A standard window sends all rows for a key to one task. This module splits hot keys into chunks,
evaluates the window within each chunk, and merges in carry-over values from a summary with one
row per chunk. Without hot keys, it uses a standard window.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.plans.skew import CHUNK_COL, find_hot_keys

_UNSPLIT_CHUNK = -1
_CARRIED_COL = "_carried"


@dataclass(frozen=True)
class Series:
    """Rows in ascending ``order`` within each ``key``. Transformations return a new series."""

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(cls, df: DataFrame, key: str, *order_cols: str) -> Self:
        """Split any hot keys into chunks. Checkpoint ``df`` first if it is expensive to compute."""
        hot_keys = find_hot_keys(df, key)
        if hot_keys is None:
            return cls(df, key, order_cols, is_cut=False)
        unsplit_df = hot_keys.outside(df).withColumn(CHUNK_COL, F.lit(_UNSPLIT_CHUNK))
        return cls(
            unsplit_df.unionByName(hot_keys.cut(df, *order_cols)),
            key,
            order_cols,
            is_cut=True,
        )

    def to_frame(self) -> DataFrame:
        return self.rows.drop(CHUNK_COL)

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> Self:
        return replace(self, rows=self.rows.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the preceding rows."""
        return self._nearest(name, value, F.max_by, F.asc)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the first non-null ``value`` from the following rows."""
        return self._nearest(name, value, F.min_by, F.desc)

    def with_greatest_before(self, **values: Column) -> Self:
        """Add the maximum of each named expression over the preceding rows."""
        return self._scan(values, F.max, F.max, F.greatest)

    def with_count_before(self, name: str, condition: Column) -> Self:
        """Add the count of preceding rows that satisfy ``condition``."""

        def add_counts(chunk_count: Column, carried_count: Column) -> Column:
            return F.zeroifnull(chunk_count) + F.zeroifnull(carried_count)

        counted = self._scan({name: condition.cast("long")}, F.sum, F.sum, add_counts)
        return counted.with_column(name, F.zeroifnull(name))

    def _nearest(
        self, name: str, value: Column, agg_func: Callable, direction: Callable
    ) -> Self:
        return self._scan(
            {name: value},
            running=lambda col: F.last(col, ignorenulls=True),
            summary=lambda col: agg_func(
                col, F.when(col.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
            direction=direction,
        )

    def _scan(
        self,
        values: dict[str, Column],
        running: Callable[[Column], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = F.asc,
    ) -> Self:
        """Compute a running aggregate of each value, excluding the current row.

        ``running`` is the window aggregate and ``summary`` is its equivalent over a whole chunk.
        ``combine`` merges a row's within-chunk result with the carry-over from preceding chunks.
        """

        def apply_window(
            df: DataFrame,
            partition_cols: list[str],
            order_cols: tuple[str, ...],
            exprs: dict,
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, order_cols)
            )
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {name: running(col).over(preceding) for name, col in exprs.items()}
            )

        if not self.is_cut:
            return replace(
                self, rows=apply_window(self.rows, [self.key], self.order, values)
            )

        chunk_key = [self.key, CHUNK_COL]
        summaries_df = (
            self.rows.where(F.col(CHUNK_COL) != _UNSPLIT_CHUNK)
            .groupBy(*chunk_key)
            .agg(*(summary(value).alias(name) for name, value in values.items()))
        )
        carry_df = apply_window(
            summaries_df,
            [self.key],
            (CHUNK_COL,),
            {name: F.col(name) for name in values},
        )
        carry_df = carry_df.select(*chunk_key, F.struct(*values).alias(_CARRIED_COL))
        df = apply_window(self.rows, chunk_key, self.order, values).join(
            F.broadcast(carry_df), chunk_key, "left"
        )
        combined = {
            name: combine(F.col(name), F.col(_CARRIED_COL)[name]) for name in values
        }
        return replace(self, rows=df.withColumns(combined).drop(_CARRIED_COL))
