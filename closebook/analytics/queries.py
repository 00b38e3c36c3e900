"""Analytics queries over a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import (
    anomalies,
    backtests,
    benchmark,
    currency,
    markets,
    performance,
)
from closebook.config import DEFAULT_AS_OF
from closebook.models.assets import with_market
from closebook.models.closes import (
    daily_closes,
    daily_returns,
    deduplicate_closes,
    positive_closes,
)
from closebook.models.fx import DollarRates
from closebook.models.staging import staged_prices, staged_rates
from closebook.sources.folder import InputFolder


def period_returns_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over 7 and 30 calendar days for every date in the price history."""
    return performance.period_returns(
        daily_closes(_read_price_history(spark, data_dir))
    )


def summary_as_known_at(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build monthly point-in-time snapshots of the latest prices and returns.

    The cutoffs are the first day of the month after ``as_of`` and of the twelve months before that.
    """
    next_month = as_of.year * 12 + as_of.month
    cutoffs = [
        date(m // 12, m % 12 + 1, 1) for m in range(next_month - 12, next_month + 1)
    ]
    return performance.point_in_time_snapshots(
        daily_closes(_read_price_history(spark, data_dir)), cutoffs
    )


def calendar_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-day rolling metrics and a row-based volatility that needs a full window."""
    return performance.compute_rolling_metrics(
        daily_closes(_read_price_history(spark, data_dir))
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with their returns."""
    return performance.resample_bars(
        staged_prices(_read_price_history(spark, data_dir))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and its recovery date, if any."""
    return performance.drawdowns(daily_closes(_read_price_history(spark, data_dir)))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted volatility of each asset's daily returns."""
    return performance.weighted_volatility(
        daily_returns(_read_price_history(spark, data_dir))
    )


def price_unit_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated closes quoted in cents instead of units, or vice versa, and suggest a fix."""
    return anomalies.detect_price_unit_errors(
        daily_closes(_read_price_history(spark, data_dir))
    )


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more identical closes, which suggest a stale feed."""
    return anomalies.detect_stale_price_runs(
        daily_closes(_read_price_history(spark, data_dir))
    )


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that are outliers relative to the asset's trailing volatility."""
    return anomalies.detect_return_outliers(
        daily_returns(_read_price_history(spark, data_dir))
    )


def fx_asof_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed currency's latest USD rate on or before every trading date."""
    inputs = InputFolder(spark, data_dir)
    return currency.rates_by_trading_day(
        staged_prices(inputs.price_history), staged_rates(inputs.exchange_rates)
    )


def usd_prices_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closes in all currencies to USD."""
    inputs = InputFolder(spark, data_dir)
    closes = deduplicate_closes(positive_closes(inputs.price_history))
    rates = DollarRates(inputs.exchange_rates)
    return currency.convert_closes_to_usd(closes, inputs.asset_registry, rates)


def currency_return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose non-USD assets' monthly USD returns into local return and currency effect."""
    inputs = InputFolder(spark, data_dir)
    rates = DollarRates(inputs.exchange_rates)
    return currency.monthly_attribution(
        inputs.price_history, inputs.asset_registry, rates
    )


def home_currency_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest prices and 30-day returns in each listed currency."""
    inputs = InputFolder(spark, data_dir)
    closes = daily_closes(inputs.price_history)
    rates = DollarRates(inputs.exchange_rates)
    return currency.returns_in_home_currencies(closes, inputs.asset_registry, rates)


def fx_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change, rolling mean and volatility of each USD exchange rate."""
    return currency.rate_performance(InputFolder(spark, data_dir).exchange_rates)


def benchmark_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily returns to benchmark returns by date, as input for beta and correlation."""
    return benchmark.join_benchmark_returns(_read_price_history(spark, data_dir))


def rolling_benchmark_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling 90-day correlation with the benchmark."""
    return benchmark.rolling_correlation(benchmark_pairs(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's beta to the benchmark and its residual volatility."""
    return benchmark.fit_market_model(benchmark_pairs(spark, data_dir))


def market_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and a median-return index per market."""
    return markets.median_index(_market_returns(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per market and trading day."""
    return markets.top_movers(_market_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per market and month."""
    return markets.monthly_quantiles(_market_returns(spark, data_dir))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's one-day 95% historical value at risk and its breach rate."""
    return backtests.value_at_risk(daily_returns(_read_price_history(spark, data_dir)))


def watchlist_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watchlist as an equal-weight USD portfolio against a buy-and-hold benchmark."""
    registry = InputFolder(spark, data_dir).asset_registry
    return backtests.equal_weight_portfolios(
        usd_prices_all_currencies(spark, data_dir), registry
    )


def _read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).price_history


def _market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputFolder(spark, data_dir)
    return with_market(daily_returns(inputs.price_history), inputs.asset_registry)
