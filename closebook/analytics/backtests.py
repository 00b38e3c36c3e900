"""Backtests for value at risk (VaR) and equal-weight portfolios."""

from pyspark.sql import DataFrame

from closebook.config import BENCHMARK
from closebook.functions.sql import exprs, literal
from closebook.operators.asof import AsOfLookup
from closebook.operators.joins import lookup
from closebook.operators.series import BY_TICKER, series_window_sql

RISK_HISTORY_RETURNS = 100
RISK_TAIL_RETURNS = 5
INITIAL_VALUE = 100.0

# Tolerance so that a loss equal to the VaR up to rounding error does not count as a breach.
_BREACH_MARGIN = 1e-6


def value_at_risk(
    returns: DataFrame,
    window_size: int = RISK_HISTORY_RETURNS,
    tail_size: int = RISK_TAIL_RETURNS,
) -> DataFrame:
    """Backtest historical VaR using the ``window_size`` returns preceding each return.

    The tail is the ``tail_size`` lowest returns in that window. VaR is the smallest loss in the
    tail, and expected shortfall is its mean loss.
    """
    prior_window = f"{BY_TICKER} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"
    windowed = returns.selectExpr(
        "*", f"collect_list(return_pct) OVER ({prior_window}) AS earlier"
    )
    tails = windowed.filter(f"size(earlier) = {window_size}").selectExpr(
        "ticker",
        "price_date",
        "return_pct",
        f"slice(sort_array(earlier), 1, {tail_size}) AS worst",
    )
    risk_metrics = tails.selectExpr(
        "* EXCEPT (worst)",
        "0 - array_max(worst) AS value_at_risk",
        f"aggregate(worst, 0D, (total, value) -> total - value) / {tail_size} AS expected_shortfall",
        f"array_max(worst) - return_pct > {literal(_BREACH_MARGIN)} AS breach",
    )
    return risk_metrics.selectExpr(
        "*", f"avg(int(breach)) OVER ({BY_TICKER}) AS breach_rate"
    )


def equal_weight_portfolios(
    usd_closes: DataFrame, registry: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Backtest each watchlist as an equal-weight portfolio rebalanced at every month end.

    An asset is bought if it had a price in that month, and is valued at its latest price. Missing
    dates are not forward-filled: price changes are summed per watchlist and day, and the running
    total covers only those daily sums, so the window size is bounded by the number of dates.
    """
    prices = usd_closes.select("ticker", "price_date", "close_usd").dropna()
    watchlist_assets = registry.filter("watchlist_id IS NOT NULL").select(
        "ticker", "watchlist_id"
    )
    daily_gains = _daily_gains(lookup(prices, watchlist_assets, ["ticker"]))

    month_window = "PARTITION BY watchlist_id, month"
    watchlist_window = series_window_sql(["watchlist_id"])
    month_to_date = daily_gains.selectExpr(
        "*",
        f"sum(bought) OVER ({month_window}) AS holdings",
        f"sum(bought + gain) OVER ({month_window} ORDER BY price_date NULLS FIRST) AS worth",
        f"price_date = max(price_date) OVER ({month_window}) AS ends_month",
    ).filter("price_date IS NOT NULL")
    prior_log_return = (
        "sum(if(ends_month, ln(worth / holdings), 0))"
        f" OVER ({watchlist_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    values = month_to_date.selectExpr(
        "watchlist_id",
        "price_date",
        "holdings",
        f"{INITIAL_VALUE}D * exp(coalesce({prior_log_return}, 0)) * worth / holdings AS portfolio_value",
        "date_sub(first_month, 1) AS first_bought",
    )

    benchmark_prices = prices.filter(f"ticker = {literal(benchmark)}")
    asof_lookup = AsOfLookup(benchmark_prices, "ticker", "price_date", "close_usd")
    values = asof_lookup.attach(
        values, literal(benchmark), "first_bought", {"paid": "close_usd"}
    )
    values = asof_lookup.attach(
        values, literal(benchmark), "price_date", {"quoted": "close_usd"}
    )
    return values.selectExpr(
        "watchlist_id",
        "price_date",
        "holdings",
        "portfolio_value",
        f"{INITIAL_VALUE}D * quoted / paid AS benchmark_value",
    )


def _daily_gains(prices: DataFrame) -> DataFrame:
    """Aggregate the daily ``gain`` per watchlist, as a fraction of the amount invested per asset.

    Each watchlist and month also gets a row with a null date that counts the assets ``bought``.
    """
    lagged = prices.selectExpr("*", "trunc(price_date, 'month') AS month").selectExpr(
        "*",
        f"lag(close_usd) OVER ({BY_TICKER}) AS previous",
        f"lag(month) OVER ({BY_TICKER}) AS previous_month",
    )
    cost_basis = "if(previous_month = add_months(month, -1), previous, NULL)"
    gains = lagged.selectExpr(
        "*",
        f"(close_usd - previous) / max({cost_basis}) OVER (PARTITION BY ticker, month) AS gain",
    )
    events = gains.selectExpr(
        "watchlist_id",
        """stack(2, month, price_date, 0L, gain,
                 add_months(month, 1), NULL, 1L, if(month <=> previous_month, NULL, 0D))
           AS (month, price_date, bought, gain)""",
    )
    return (
        events.filter("gain IS NOT NULL")
        .groupBy("watchlist_id", "month", "price_date")
        .agg(*exprs("sum(bought) AS bought", "sum(gain) AS gain"))
        .selectExpr("*", "min(month) OVER (PARTITION BY watchlist_id) AS first_month")
    )
