"""Time-series performance metrics for individual assets.

``closes`` and ``returns`` are the cleaned daily series from ``closebook.models.closes``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.config import MEAN_ROWS, RETURN_HORIZON_DAYS, VOLATILITY_ROWS
from closebook.functions.numbers import percent_change
from closebook.functions.sql import array_of, exprs, evaluate_once
from closebook.models.marts import BAR_ORDER
from closebook.operators.groups import first_per_key_in_series
from closebook.operators.series import (
    BY_TICKER,
    series_window_sql,
    with_lookback_closes,
    with_exponential_average,
)
from closebook.sources.warehouse import DAY_KEY

EWMA_DECAY = 0.94


def period_returns(
    closes: DataFrame, horizons: Sequence[int] = RETURN_HORIZON_DAYS
) -> DataFrame:
    """Compute each close's N-day returns from the last close at least N calendar days earlier."""
    columns = []
    for days in horizons:
        return_expr = percent_change("close_price", f"anchor_{days}d_close")
        columns += [f"anchor_{days}d_date", f"{return_expr} AS return_{days}d_pct"]
    return with_lookback_closes(closes, horizons).selectExpr(
        *DAY_KEY, "close_price", *columns
    )


def point_in_time_snapshots(closes: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute each ticker's latest close and returns using only data ingested before each cutoff.

    Deduplication keeps the earliest ingested close per key, so every snapshot that includes a key
    sees the same value, and the closes only need to be cleaned once.
    """

    def build_return_expr(days: int) -> str:
        anchor_candidates = (
            f"filter(newest, c -> datediff(newest[0].day, c.day) >= {days})"
        )
        return_expr = percent_change(
            "newest[0].close", f"get({anchor_candidates}, 0).close"
        )
        return f"{return_expr} AS return_{days}d_pct"

    close_struct = "struct(price_date AS day, close_price AS close, date(ingested_at) AS loaded_on)"
    closes_desc = expr(f"sort_array(collect_list({close_struct}), false) AS past")
    series = closes.groupBy("ticker").agg(closes_desc)
    # With at most one close per day, the N-day anchor is among the latest N + 1 closes.
    max_closes = max(RETURN_HORIZON_DAYS) + 1
    latest_expr = (
        f"slice(filter(past, c -> c.loaded_on < cutoff_date), 1, {max_closes})"
    )
    exploded = series.selectExpr("*", f"explode({array_of(cutoffs)}) AS cutoff_date")
    snapshots = exploded.selectExpr(
        "cutoff_date", "ticker", f"{evaluate_once(latest_expr)} AS newest"
    )
    return snapshots.filter("size(newest) > 0").selectExpr(
        "cutoff_date",
        "ticker",
        "newest[0].day AS latest_price_date",
        "newest[0].close AS latest_close",
        *map(build_return_expr, RETURN_HORIZON_DAYS),
    )


def compute_rolling_metrics(closes: DataFrame) -> DataFrame:
    """Compute the rolling mean and volatility over calendar-day windows.

    Also compute a row-based volatility that is null until the ticker has 30 rows.
    """
    return_expr = percent_change("close_price", "before")
    returns = closes.selectExpr(
        "*",
        f"lag(close_price) OVER ({BY_TICKER}) AS before",
        f"row_number() OVER ({BY_TICKER}) AS position",
    ).selectExpr("*", f"{return_expr} AS return_pct")
    week_window = f"{BY_TICKER} RANGE {MEAN_ROWS - 1} PRECEDING"
    month_window = f"{BY_TICKER} RANGE {VOLATILITY_ROWS - 1} PRECEDING"
    row_window = f"{BY_TICKER} ROWS {VOLATILITY_ROWS - 1} PRECEDING"
    return returns.selectExpr(
        *DAY_KEY,
        f"avg(close_price) OVER ({week_window}) AS avg_7_days",
        f"count(return_pct) OVER ({month_window}) AS returns_in_30_days",
        f"stddev_samp(return_pct) OVER ({month_window}) AS volatility_30_days",
        f"if(position >= {VOLATILITY_ROWS}, stddev_samp(return_pct) OVER ({row_window}), NULL)"
        " AS volatility_30_rows",
    )


def resample_bars(prices: DataFrame) -> DataFrame:
    """Resample staged daily bars to weekly and monthly bars with period-over-period returns."""
    dedup_order = ", ".join(f"{column} NULLS LAST" for column in BAR_ORDER[1:])
    daily_bars = first_per_key_in_series(prices, DAY_KEY, dedup_order).selectExpr(
        "*",
        "stack(2, 'week', date_sub(price_date, weekday(price_date)),"
        " 'month', trunc(price_date, 'month')) AS (grain, period_start)",
    )
    resampled = daily_bars.groupBy("ticker", "grain", "period_start").agg(
        *exprs(
            "min_by(open_price, price_date) AS open_price",
            "max(high_price) AS high_price",
            "min(low_price) AS low_price",
            "max_by(close_price, price_date) AS close_price",
            "try_sum(volume) AS volume",
            "count(*) AS trading_days",
        )
    )
    prev_close = f"lag(close_price) OVER ({series_window_sql(['ticker', 'grain'], 'period_start')})"
    return resampled.selectExpr(
        "*", f"{percent_change('close_price', prev_close)} AS return_pct"
    )


def drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum and current drawdown, with peak, trough and recovery dates."""
    with_peak = closes.selectExpr("*", f"max(close_price) OVER ({BY_TICKER}) AS peak")
    with_drawdown = with_peak.selectExpr(
        "*", "(peak - close_price) / peak * 100 AS fall"
    )
    with_trough = with_drawdown.selectExpr(
        "*",
        "min(if(fall > 0, struct(-fall, price_date, peak), NULL)) OVER (PARTITION BY ticker)"
        " AS trough",
    )
    at_peak = "close_price >= trough.peak"
    return with_trough.groupBy("ticker").agg(
        *exprs(
            "max(fall) AS max_drawdown_pct",
            f"min(price_date) FILTER (WHERE {at_peak}) AS peak_date",
            "min(trough.price_date) AS trough_date",
            f"min(price_date) FILTER (WHERE {at_peak} AND price_date > trough.price_date)"
            " AS recovery_date",
            "max_by(fall, price_date) AS current_drawdown_pct",
        )
    )


def weighted_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute volatility as the square root of the EWMA of squared returns."""
    with_variance = with_exponential_average(
        returns, ["ticker"], "price_date", "return_pct * return_pct", decay, "variance"
    )
    return with_variance.selectExpr(
        *DAY_KEY, "return_pct", "sqrt(variance) AS ewma_volatility"
    )
