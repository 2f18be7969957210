"""Skew-tolerant window functions over unbounded timelines, such as all downloads of one market.

A stored series has one row per day, so a regular window over it is safe. Downloads, versions and
chat events have no such bound: one key may hold a third of a table, and a regular window would
sort all of it in one task. ``apply_over_timelines`` detects hot keys from a sample,
range-partitions them into equal-sized slices, and seeds each slice with an aggregate of the
preceding slices. All other keys use a regular window and a single shuffle. Both paths give exact
results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crowdside.operators.skew import find_hot_keys, get_shuffle_partitions
from crowdside.sources.scratch import checkpoint


@dataclass(frozen=True)
class Timeline:
    """Lag and running aggregates partitioned by ``keys``. ``order`` must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's struct ``value`` as ``name``; null for a key's first row."""
        return df.withColumn(name, F.lag(value).over(self._window()))

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each value, including the current row. Values must be non-null."""
        return df.withColumns(
            {name: F.sum(v).over(self._so_far()) for name, v in values.items()}
        )

    def running_max(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum of each value, including the current row and ignoring nulls."""
        return df.withColumns(
            {name: F.max(v).over(self._so_far()) for name, v in values.items()}
        )

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class SlicedTimeline(Timeline):
    """A ``Timeline`` for rows whose ``slice`` column numbers consecutive ranges of each key."""

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        last_value = F.max_by(value, F.struct(*self.order))
        df = super().previous(self._carry(df, F.last, {name: last_value}), name, value)
        return self._absorb(df, [name], F.coalesce)

    def running_sum(self, df: DataFrame, **values: Column) -> DataFrame:
        slice_sums = {name: F.sum(value) for name, value in values.items()}
        df = super().running_sum(self._carry(df, F.sum, slice_sums), **values)
        return self._absorb(
            df,
            values,
            lambda partial_sum, offset: partial_sum + F.coalesce(offset, F.lit(0)),
        )

    def running_max(self, df: DataFrame, **values: Column) -> DataFrame:
        slice_maxes = {name: F.max(value) for name, value in values.items()}
        df = super().running_max(self._carry(df, F.max, slice_maxes), **values)
        return self._absorb(df, values, F.greatest)

    def _carry(
        self, df: DataFrame, agg_func: Callable, slice_aggs: dict[str, Column]
    ) -> DataFrame:
        """Join each row to the combined aggregates of its key's preceding slices."""
        slice_window = Window.partitionBy(*self.keys).orderBy("slice")
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over_df = (
            df.groupBy(*self.keys, "slice")
            .agg(*(agg_expr.alias(name) for name, agg_expr in slice_aggs.items()))
            .select(
                *self.keys,
                "slice",
                *(
                    agg_func(name).over(preceding_slices).alias(f"carried_{name}")
                    for name in slice_aggs
                ),
            )
        )
        # Safe to broadcast: slices are consecutive, so the row count is at most hot keys plus slices.
        return df.join(F.broadcast(carry_over_df), [*self.keys, "slice"])

    def _absorb(
        self, df: DataFrame, names: Iterable[str], combine: Callable
    ) -> DataFrame:
        combined_cols = {
            name: combine(F.col(name), F.col(f"carried_{name}")) for name in names
        }
        return df.withColumns(combined_cols).drop(
            *(f"carried_{name}" for name in combined_cols)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice").orderBy(*self.order)


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    look_back: Callable[[DataFrame, Timeline], DataFrame],
    collapse: Callable[[DataFrame, list[str]], DataFrame] = DataFrame.dropDuplicates,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Evaluate ``look_back(df, timeline)`` without any single task holding an entire hot key.

    ``keys`` must be non-null. ``collapse`` runs first: it receives the key and order columns and
    deduplicates the rows on them. If ``df`` is expensive to compute because it involves parsing,
    pass its source table as ``sized_by``: only that table's keys are sampled, and ``df`` is
    computed once.
    """
    keys, dedup_cols = list(keys), [*keys, *order]

    def apply_unsliced(input_df: DataFrame) -> DataFrame:
        return look_back(
            collapse(input_df.repartition(*keys), dedup_cols), Timeline(keys, order)
        )

    def apply_sliced(input_df: DataFrame) -> DataFrame:
        # Slices are hash-partitioned across tasks, so several per task are needed to balance evenly.
        ranged_df = collapse(input_df, dedup_cols).repartitionByRange(
            4 * get_shuffle_partitions(df), *dedup_cols
        )
        # Checkpoint to keep the sampled slice boundaries stable across later reads and retries.
        sliced_df = checkpoint(ranged_df.withColumn("slice", F.spark_partition_id()))
        return look_back(sliced_df, SlicedTimeline(keys, order)).drop("slice")

    hot_keys_df = find_hot_keys(df if sized_by is None else sized_by, keys)
    if hot_keys_df is None:
        return apply_unsliced(df)
    if sized_by is not None:
        df = checkpoint(df)
    regular_df, skewed_df = (
        df.join(hot_keys_df, keys, how) for how in ("left_anti", "left_semi")
    )
    return apply_unsliced(regular_df).unionByName(apply_sliced(skewed_df))
