"""Skew-tolerant window functions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from closebook.operators.groups import Crowds, top_per_key
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Apply window functions with bounded row frames to ordered, possibly skewed groups.

    A standard window sorts each group in one task. This class splits a skewed group into range
    partitions (slices) instead, and pads each slice with the ``before`` preceding rows and the
    ``after`` following rows, so the result is the same.

    ``order`` columns sort ascending with nulls last, and rows that tie on all of them must be
    interchangeable.
    """

    key: Sequence[str]
    order: Sequence[str]
    before: int
    after: int

    def apply(
        self, df: DataFrame, func: WindowStep, running_sum: str | None = None
    ) -> DataFrame:
        """Add window columns by calling ``func(df, window)``.

        If ``running_sum`` names one of them, it is replaced by its running sum within the group.
        """
        skew = Crowds.count(df, self.key)
        if not skew.sizes:
            return self._whole(df, func, running_sum)
        unskewed_df = self._whole(df.filter(f"{skew.parts} = 1"), func, running_sum)
        # Wrap the key in a struct to make joins on it null-safe.
        skewed_df = df.filter(f"{skew.parts} > 1").withColumn("_key", struct(*self.key))
        num_slices = math.ceil(sum(skew.sizes.values()) / skew.limit)
        sliced_df = replace(self, key=["_key"])._sliced(
            skewed_df, num_slices, func, running_sum
        )
        return unskewed_df.unionByName(sliced_df.drop("_key"))

    @property
    def window(self) -> WindowSpec:
        """The standard window spec, for groups that are known to be small."""
        return _window(self.key, self.order)

    def _whole(
        self, df: DataFrame, func: WindowStep, running_sum: str | None
    ) -> DataFrame:
        window = self.window
        return _with_running_sum(func(df, window), running_sum, window)

    def _sliced(
        self, df: DataFrame, num_slices: int, func: WindowStep, running_sum: str | None
    ) -> DataFrame:
        """Apply ``func`` to overlapping slices of each group.

        The partition count is explicit because duplicate rows compress so well that Spark would
        otherwise coalesce the partitions.
        """
        slice_key = [*self.key, "_slice"]
        # Row IDs let exact duplicates be split across slices. Materialize the IDs and the sampled
        # slice assignments before shuffling on them, so a retried task sees the same values.
        id_df = materialize(df.withColumn("_id", monotonically_increasing_id()))
        ranged_df = id_df.repartitionByRange(
            num_slices, *_ascending([*self.key, *self.order, "_id"])
        )
        sliced_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))

        padded_df = sliced_df.withColumn("_own", lit(True)).unionByName(
            self._borrowed(sliced_df).withColumn("_own", lit(False))
        )
        window = _window(slice_key, [*self.order, "_id"])
        windowed_df = func(
            padded_df.repartitionById(num_slices, "_slice"), window
        ).filter("_own")
        result_df = _with_running_sum(windowed_df, running_sum, window)
        if running_sum:
            preceding = _window(self.key, ["_slice"]).rowsBetween(
                Window.unboundedPreceding, -1
            )
            totals_df = windowed_df.groupBy(*slice_key).agg(
                F.sum(running_sum).alias("_total")
            )
            carry_df = totals_df.select(
                *slice_key, F.sum("_total").over(preceding).alias("_carry")
            )
            result_df = lookup(result_df, materialize(carry_df), slice_key).withColumn(
                running_sum, expr(f"{running_sum} + coalesce(_carry, 0)")
            )
        return result_df.drop("_id", "_slice", "_own", "_carry")

    def _borrowed(self, sliced_df: DataFrame) -> DataFrame:
        """Replicate each slice's boundary rows to every slice whose window frames may need them.

        A slice may hold a single row, so a frame of n rows can span n slices.
        """
        slice_key = [*self.key, "_slice"]
        slice_ids_df = sliced_df.select(*slice_key).distinct()

        def replicate_boundary(
            num_rows: int, direction: str, start: int, end: int
        ) -> DataFrame:
            order_by = ", ".join(
                f"{column} {direction}" for column in (*self.order, "_id")
            )
            neighbors = _window(self.key, ["_slice"]).rowsBetween(start, end)
            targets_df = slice_ids_df.withColumn(
                "_to", collect_list("_slice").over(neighbors)
            )
            boundary_df = top_per_key(sliced_df, slice_key, order_by, num_rows).join(
                targets_df, slice_key
            )
            target_slice_expr = "explode(array_remove(_to, _slice)) AS _slice"
            return boundary_df.selectExpr("* EXCEPT (_slice, _to)", target_slice_expr)

        tails_df = replicate_boundary(self.before, "DESC NULLS FIRST", 0, self.before)
        return tails_df.unionByName(
            replicate_boundary(self.after, "ASC NULLS LAST", -self.after, 0)
        )


def _ascending(columns: Sequence[str]) -> list:
    return [asc_nulls_last(column) for column in columns]


def _window(key_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key_cols).orderBy(*_ascending(order_cols))


def _with_running_sum(
    df: DataFrame, column: str | None, window: WindowSpec
) -> DataFrame:
    if column is None:
        return df
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(column, F.sum(column).over(cumulative_window))
