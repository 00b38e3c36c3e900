"""Global sorting and row numbering without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, spark_partition_id

from closebook.functions.sql import array_of
from closebook.sources.scratch import materialize


def sort_result(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort a small result that is expensive to compute.

    ``orderBy`` evaluates its input twice, first to sample range bounds. Shuffling beforehand means
    the second pass only rereads the shuffle output.
    """
    return df.hint("rebalance").orderBy(*order_cols)


def sort_with_ties(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort with the partition ID as a tiebreaker, so a skewed sort key does not go to one task."""
    return df.orderBy(*order_cols, spark_partition_id())


def number_rows(df: DataFrame, output_col: str, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based bigint row number in the given total order.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of
    the preceding partitions. Only those counts, one per shuffle partition, are collected.
    """
    ranged_df = df.hint("rebalance").repartitionByRange(*order_cols)
    sliced_df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
    counts = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    local_row_number = row_number().over(
        Window.partitionBy("_slice").orderBy(*order_cols)
    )
    return sliced_df.withColumn("_within", local_row_number).selectExpr(
        f"bigint({array_of(offsets)}[_slice]) + _within AS {output_col}", *df.columns
    )
