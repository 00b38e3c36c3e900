"""Window metrics for daily time series.

These operators expect one row per series and date. Each series is then bounded by the number of
calendar days regardless of table size, so a standard window is safe.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.config import MEAN_ROWS, VOLATILITY_ROWS
from closebook.functions.numbers import percent_change
from closebook.functions.sql import exprs, literal
from closebook.operators.joins import lookup


def series_window_sql(
    key_cols: Sequence[str] = ("ticker",), dated_by: str = "price_date"
) -> str:
    """Return a SQL window spec partitioned by series and ordered by date."""
    return f"PARTITION BY {', '.join(key_cols)} ORDER BY {dated_by}"


BY_TICKER = series_window_sql()


def with_rolling_measures(df: DataFrame, window: str, value: str) -> DataFrame:
    """Add unrounded ``previous``, ``change_pct``, ``rolling_7_avg``, ``rolling_30_volatility``."""
    lagged_df = df.selectExpr("*", f"lag({value}) OVER ({window}) AS previous")
    changes_df = lagged_df.selectExpr(
        "*", f"{percent_change(value, 'previous')} AS change_pct"
    )
    return changes_df.selectExpr(
        "*",
        f"avg({value}) OVER ({window} ROWS {MEAN_ROWS - 1} PRECEDING) AS rolling_7_avg",
        f"stddev_samp(change_pct) OVER ({window} ROWS {VOLATILITY_ROWS - 1} PRECEDING)"
        " AS rolling_30_volatility",
    )


def with_lookback_closes(closes_df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add the date and price of the last close at least N calendar days before each row.

    The new columns are ``anchor_<N>d_date`` and ``anchor_<N>d_close``.
    """
    lookback_exprs = [
        f"last({column}) OVER ({BY_TICKER} RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING)"
        f" AS anchor_{days}d_{suffix}"
        for days in horizons
        for suffix, column in (("date", "price_date"), ("close", "close_price"))
    ]
    return closes_df.selectExpr("*", *lookback_exprs)


def latest_with_lookback_closes(
    closes_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return each ticker's latest row, with the columns added by ``with_lookback_closes``."""
    next_date_df = with_lookback_closes(closes_df, horizons).selectExpr(
        "*", f"lead(price_date) OVER ({BY_TICKER}) AS _next_date"
    )
    return next_date_df.filter("_next_date IS NULL").drop("_next_date")


def filter_to_lookback_window(closes_df: DataFrame, days: int) -> DataFrame:
    """Keep each ticker's rows starting at the last month-end at least ``days`` before its last row.

    The result includes every lookback close for that row. Older rows are dropped without being
    shuffled.
    """
    by_month = closes_df.groupBy(*exprs("ticker", "trunc(price_date, 'month')"))
    month_ends_df = by_month.agg(*exprs("max(price_date) AS month_end")).selectExpr(
        "ticker", "month_end", "max(month_end) OVER (PARTITION BY ticker) AS last_date"
    )
    start_expr = (
        f"max(month_end) FILTER (WHERE datediff(last_date, month_end) >= {days})"
    )
    start_dates_df = month_ends_df.groupBy("ticker").agg(
        *exprs(f"{start_expr} AS _start")
    )
    joined_df = lookup(closes_df, start_dates_df, ["ticker"], "left")
    return joined_df.filter("(price_date < _start) IS NOT TRUE").select(
        closes_df.columns
    )


def with_exponential_average(
    df: DataFrame,
    key_cols: Sequence[str],
    dated_by: str,
    value: str,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average, seeded with the first value.

    The recurrence is ``a[t] = decay * a[t-1] + (1 - decay) * value[t]``. Unrolled, ``a[t]`` is
    ``decay^t`` times a running sum of terms scaled by ``decay^-i``. That factor would overflow on a
    long series, so the sum is computed in blocks and the final values of all earlier blocks are
    carried forward with decay. No history is truncated.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(-150 / math.log10(decay)))
    rate = literal(decay)
    series_window = series_window_sql(key_cols, dated_by)
    indexed_df = df.selectExpr("*", f"row_number() OVER ({series_window}) - 1 AS _step")
    terms_df = indexed_df.selectExpr(
        "*",
        f"_step DIV {block_size} AS _block",
        f"_step % {block_size} AS _offset",
        f"({value}) * if(_step = 0, 1D, 1 - {rate}) AS _term",
    )
    block_window = (
        f"{series_window_sql([*key_cols, '_block'], dated_by)} ROWS UNBOUNDED PRECEDING"
    )
    partial_sums_df = terms_df.selectExpr(
        "*",
        f"pow({rate}, _offset) * sum(_term / pow({rate}, _offset)) OVER ({block_window}) AS _partial",
    )
    block_ends_df = partial_sums_df.selectExpr(
        "*",
        f"collect_list(if(_offset = {block_size - 1}, _partial, NULL))"
        f" OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _ends",
    )
    carry_expr = f"aggregate(_ends, 0D, (total, part) -> total * pow({rate}, {block_size}) + part)"
    return block_ends_df.selectExpr(
        *df.columns,
        f"_partial + pow({rate}, _offset + 1) * {carry_expr} AS {output_col}",
    )
