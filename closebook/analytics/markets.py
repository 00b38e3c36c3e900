"""Market-level analytics. ``returns`` holds daily returns with each ticker's ``market`` column."""

from pyspark.sql import DataFrame

from closebook.functions.sql import array_of, exprs
from closebook.operators.groups import top_per_key
from closebook.operators.median import exact_median
from closebook.operators.series import series_window_sql
from closebook.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_MARKET_DAY = ("market", "price_date")


def median_index(returns: DataFrame) -> DataFrame:
    """Compute advancers, decliners, median return and its compounded index per market and day."""
    daily_stats = exact_median(
        materialize(returns.select(*_MARKET_DAY, "return_pct")),
        _MARKET_DAY,
        "return_pct",
        "median_return_pct",
        "count(*) AS assets",
        "count_if(return_pct > 0) AS advancers",
        "count_if(return_pct < 0) AS decliners",
    )
    growth = f"exp(sum(log1p(median_return_pct / 100)) OVER ({series_window_sql(['market'])}))"
    return daily_stats.selectExpr("*", f"100 * {growth} AS index_level")


def top_movers(returns: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` gainers and losers per market and day."""
    movers = returns.filter("return_pct != 0").selectExpr(
        "*", "if(return_pct > 0, 'gainer', 'loser') AS side"
    )
    group_cols = [*_MARKET_DAY, "side"]
    ranked = top_per_key(
        movers, group_cols, "abs(return_pct) DESC, ticker", places, "place"
    )
    return ranked.select(*group_cols, "place", "ticker", "close_price", "return_pct")


def monthly_quantiles(returns: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Compute approximate quantiles of daily returns per market and month.

    The relative rank error is at most 1 / ``accuracy``.
    """
    quantiles_expr = (
        f"percentile_approx(return_pct, {array_of(QUANTILES.values())}, {accuracy})"
    )
    monthly = returns.groupBy(
        *exprs("market", "trunc(price_date, 'month') AS month_start")
    ).agg(*exprs("count(*) AS return_count", f"{quantiles_expr} AS estimates"))
    quantile_cols = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return monthly.selectExpr("* EXCEPT (estimates)", *quantile_cols)
