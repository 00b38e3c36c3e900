"""Approximate distinct counts for landed price feed data."""

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.ingest.bars import keyed_bars

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def distinct_estimates(raw_bars: DataFrame) -> DataFrame:
    """Count landed rows and estimate distinct tickers and keys per fetch day, week and overall.

    The bars are read once into daily HyperLogLog sketches, and only those are shuffled and merged.
    """
    daily_sketches = (
        keyed_bars(raw_bars)
        .groupBy(*exprs("date(fetched_at) AS day"))
        .agg(
            *exprs(
                "count(*) AS row_count",
                f"hll_sketch_agg(xxhash64(ticker), {_SKETCH_BITS}) AS tickers",
                f"hll_sketch_agg(xxhash64(ticker, date), {_SKETCH_BITS}) AS bar_keys",
            )
        )
    )
    periods = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'week', date_sub(day, weekday(day)), 'all', NULL) AS (grain, period)",
    )
    merged = periods.groupBy("grain", "period").agg(
        *exprs(
            "coalesce(period, min(day)) AS period_start",
            "sum(row_count) AS row_count",
            "hll_sketch_estimate(hll_union_agg(tickers)) AS tickers",
            "hll_sketch_estimate(hll_union_agg(bar_keys)) AS bar_keys",
        )
    )
    return merged.drop("period")
