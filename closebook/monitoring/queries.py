"""Monitoring queries over a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.config import DEFAULT_AS_OF
from closebook.monitoring import completeness, feed, run_log
from closebook.sources.folder import InputFolder


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors, empty loads, record counts and run durations per day and source."""
    return run_log.daily_health(InputFolder(spark, data_dir).ingestion_log)


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed loads into outages, with their start, length and recovery time."""
    return run_log.outages(InputFolder(spark, data_dir).ingestion_log)


def load_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record counts, flagging those far above or below the source's baseline."""
    return run_log.volume_drift(InputFolder(spark, data_dir).ingestion_log)


def load_missed_nights(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find days on which a source had no successful load, including days with no runs."""
    return run_log.missed_load_days(InputFolder(spark, data_dir).ingestion_log, as_of)


def ticker_freshness(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each asset as fresh, stale, never loaded or unregistered."""
    inputs = InputFolder(spark, data_dir)
    return completeness.freshness(inputs.price_history, inputs.asset_registry, as_of)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the price history, ignoring weekends and holidays."""
    inputs = InputFolder(spark, data_dir)
    return completeness.history_gaps(inputs.price_history, inputs.asset_registry)


def fx_rate_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find gaps with no valid rate for a listed currency, and the rate drift across each gap."""
    return completeness.rate_gaps(InputFolder(spark, data_dir).exchange_rates, as_of)


def late_bar_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bar ingestion delays, to check whether the lookback window is long enough."""
    inputs = InputFolder(spark, data_dir)
    return completeness.arrival_delays(inputs.price_history, inputs.asset_registry)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and bars landed per day, per week and overall."""
    return feed.distinct_estimates(InputFolder(spark, data_dir).price_bars)
