"""Exact median for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.functions.sql import array_of, exprs
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the median of ``value_col`` and any additional SQL aggregates per non-null key.

    Spark's ``median`` holds a whole group in one task's memory. Here a quantile sketch first bounds
    the median, with a rank error of at most 1 / ``accuracy``. Values outside the bounds are only
    counted, and the few inside are sorted. Values must be finite. ``df`` is read twice, so it
    should be materialized.
    """
    margin = min(0.5, 3 / accuracy)
    bounds = f"percentile_approx({value_col}, {array_of([0.5 - margin, 0.5 + margin])}, {accuracy})"
    group_stats = materialize(
        df.groupBy(*key).agg(
            *exprs("count(*) AS _size", f"{bounds} AS _bracket", *aggregates)
        )
    )
    clamped = lookup(df, group_stats.select(*key, "_size", "_bracket"), key).selectExpr(
        "*",
        f"""CASE WHEN {value_col} < _bracket[0] THEN double('-inf')
                 WHEN {value_col} > _bracket[1] THEN double('inf')
                 ELSE {value_col} END AS _class""",
    )
    # The upper of two middle values may exceed the upper bound. It is then that bucket's minimum.
    histogram = clamped.groupBy(*key, "_size", "_class").agg(
        *exprs("count(*) AS _count", f"min({value_col}) AS _value")
    )
    ranked = histogram.selectExpr(
        "*",
        f"sum(_count) OVER (PARTITION BY {', '.join(key)} ORDER BY _class) AS _rank",
    )
    middle_values = ranked.filter(
        "2 * _rank >= _size AND 2 * (_rank - _count) <= _size"
    )
    medians = middle_values.groupBy(*key).agg(*exprs(f"avg(_value) AS {output_col}"))
    return group_stats.drop("_size", "_bracket").join(medians, list(key))
