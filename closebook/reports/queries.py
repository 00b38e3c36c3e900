"""Report queries that run directly against a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from closebook.config import CHART_DAYS, DEFAULT_AS_OF
from closebook.models.marts import returns_from, snapshot_from_staging
from closebook.models.queries import build_models_from_inputs
from closebook.models.staging import staged_prices, staged_rates
from closebook.reports import charts
from closebook.reports.dashboard import describe_dashboard, publish_dashboard
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse


def report_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price, returns and volatility, by one-day return descending."""
    return charts.market_overview(_snapshot(spark, data_dir))


def report_indexed_prices(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = CHART_DAYS,
) -> DataFrame:
    """Return charted asset prices over the last ``days`` days (default 90), rebased to 100."""
    inputs = InputFolder(spark, data_dir)
    prices = staged_prices(inputs.price_history)
    return charts.indexed_prices(prices, inputs.asset_registry, as_of, days)


def report_indexed_prices_year(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return charted asset prices over the last year, rebased to 100."""
    return report_indexed_prices(spark, data_dir, as_of, days=365)


def report_fx_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each currency's exchange rate over the last 30 days."""
    return charts.fx_trend(
        staged_rates(InputFolder(spark, data_dir).exchange_rates), as_of
    )


def report_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets sorted by their latest 30-row rolling volatility, highest first."""
    return charts.volatility_ranking(_snapshot(spark, data_dir))


def report_benchmark_correlation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each asset's daily return correlation with the benchmark over the last 90 days."""
    prices = staged_prices(InputFolder(spark, data_dir).price_history)
    return charts.benchmark_correlation(
        returns_from(prices, as_of - timedelta(CHART_DAYS)), as_of
    )


def report_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by 30-day return."""
    return charts.return_ranking(_snapshot(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the models in a sandbox, publish the five datasets, and describe their columns."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    models = build_models_from_inputs(inputs, warehouse)
    return describe_dashboard(
        publish_dashboard(warehouse, models, inputs.asset_registry, as_of)
    )


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_from_staging(
        staged_prices(InputFolder(spark, data_dir).price_history)
    )
