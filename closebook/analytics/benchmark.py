"""Correlation and regression of asset returns against the benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.config import BENCHMARK, CHART_DAYS
from closebook.functions.sql import exprs, literal
from closebook.functions.stats import has_distinct_values
from closebook.models.closes import (
    daily_returns,
    deduplicate_closes,
    positive_closes,
    close_to_close_returns,
)
from closebook.operators.series import BY_TICKER
from closebook.sources.warehouse import DAY_KEY


def join_benchmark_returns(history: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Join each non-benchmark ticker's ``return_pct`` to the ``benchmark_pct`` for the same date.

    The benchmark has one row per date, so it is small enough to broadcast.
    """
    is_benchmark = f"ticker = {literal(benchmark)}"
    benchmark_returns = close_to_close_returns(
        deduplicate_closes(positive_closes(history.filter(is_benchmark)))
    )
    benchmark_by_date = benchmark_returns.selectExpr(
        "price_date", "return_pct AS benchmark_pct"
    )
    asset_returns = daily_returns(history.filter(f"NOT {is_benchmark}"))
    paired_returns = asset_returns.join(broadcast(benchmark_by_date), "price_date")
    return paired_returns.select(*DAY_KEY, "return_pct", "benchmark_pct")


def rolling_correlation(paired_returns: DataFrame, days: int = CHART_DAYS) -> DataFrame:
    """Compute each ticker's benchmark correlation over each date and the preceding ``days``."""
    window = f"OVER ({BY_TICKER} RANGE {days} PRECEDING)"
    stddev_product = (
        f"sqrt(var_pop(return_pct) {window} * var_pop(benchmark_pct) {window})"
    )
    return paired_returns.selectExpr(
        *DAY_KEY,
        f"count(*) {window} AS pairs",
        f"try_divide(covar_pop(return_pct, benchmark_pct) {window}, {stddev_product}) AS correlation",
    )


def fit_market_model(paired_returns: DataFrame) -> DataFrame:
    """Estimate each ticker's alpha, beta, R-squared and residual volatility by OLS regression."""
    moments = paired_returns.groupBy("ticker").agg(
        *exprs(
            "count(*) AS pairs",
            "avg(return_pct) AS mean",
            "avg(benchmark_pct) AS benchmark_mean",
            f"if({has_distinct_values('return_pct')}, var_pop(return_pct), 0) AS variance",
            f"if({has_distinct_values('benchmark_pct')}, var_pop(benchmark_pct), 0) AS benchmark_variance",
            f"if({has_distinct_values('return_pct')}, covar_pop(return_pct, benchmark_pct), 0) AS covariance",
        )
    )
    fitted = moments.filter("pairs >= 3 AND benchmark_variance > 0").selectExpr(
        "*", "covariance / benchmark_variance AS beta"
    )
    return fitted.selectExpr(
        "ticker",
        "pairs",
        "mean - beta * benchmark_mean AS alpha",
        "beta",
        "try_divide(beta * covariance, variance) AS r_squared",
        "sqrt(greatest(variance - beta * covariance, 0) * pairs / (pairs - 2))"
        " AS residual_volatility",
    )
