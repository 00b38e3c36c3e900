"""Queries that replay input tables through the streaming jobs into a sandbox warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.sql import exprs
from closebook.models.incremental import refresh_models
from closebook.plans.queries import create_sandbox_warehouse
from closebook.sources.folder import InputFolder
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse
from closebook.streaming.alerts import start_load_alerts
from closebook.streaming.loads import (
    start_dollar_prices,
    start_price_load,
    start_rate_load,
    start_warehouse_refresh,
)
from closebook.streaming.performance import start_live_board, start_live_performance
from closebook.streaming.replay import replay


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price table after streaming in overlapping and duplicate deliveries."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    start_query = partial(
        start_price_load, warehouse, registry=lambda: inputs.asset_registry
    )
    replay([inputs.price_bars], "fetched_at", start_query)
    return warehouse.price_history.read()


def stream_fx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rate table after a streaming load that quarantines invalid payloads."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    replay([inputs.fx_payloads], "fetched_at", partial(start_rate_load, warehouse))
    return warehouse.exchange_rates.read()


def stream_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into a prebuilt warehouse and summarize the marts by ticker."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs, "price_history", "exchange_rates")
    refresh_models(warehouse, inputs.asset_registry)
    start_query = partial(
        start_warehouse_refresh, warehouse, registry=lambda: inputs.asset_registry
    )
    replay([inputs.price_bars, inputs.fx_payloads], "fetched_at", start_query)

    def aggregate_by_ticker(mart: Table, *aggregates: str) -> DataFrame:
        return mart.read().groupBy("ticker").agg(*exprs(*aggregates))

    daily_stats = aggregate_by_ticker(
        warehouse.mart_daily_performance,
        "count(*) AS daily_rows",
        "avg(rolling_30d_volatility) AS mean_volatility",
    )
    currency_stats = aggregate_by_ticker(
        warehouse.mart_currency_impact,
        "count(*) AS currency_rows",
        "avg(close_price_usd) AS mean_close_usd",
        "sum(datediff(price_date, fx_rate_date)) AS rate_age_days",
    )
    summary = warehouse.mart_executive_summary.read()
    return (
        summary.join(daily_stats, "ticker", "left")
        .join(currency_stats, "ticker", "left")
        .select(
            *(
                "ticker",
                "latest_price_date",
                "latest_close",
                "return_30d_pct",
                "volatility_30d",
            ),
            *(
                "daily_rows",
                "currency_rows",
                "mean_volatility",
                "mean_close_usd",
                "rate_age_days",
            ),
        )
    )


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, mean price and volatility incrementally as bars are ingested."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    replay(
        [inputs.price_history],
        "ingested_at",
        partial(start_live_performance, warehouse),
    )
    return warehouse.live_performance.read().drop("ingested_at")


def stream_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live board with each asset's latest close and one-day return."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    start_query = partial(
        start_live_board, warehouse, registry=lambda: inputs.asset_registry
    )
    replay([inputs.price_bars], "fetched_at", start_query)
    return warehouse.live_board.read().drop("bars")


def stream_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each incoming bar's close to USD at the stored rate for its trading date."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    registry = lambda: inputs.asset_registry
    rates = lambda: inputs.exchange_rates
    start_query = partial(
        start_dollar_prices, warehouse, registry=registry, raw_rates=rates
    )
    replay([inputs.price_bars], "fetched_at", start_query)
    return warehouse.live_usd_prices.read()


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each source and hour with failed loads."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    replay(
        [inputs.ingestion_log], "completed_at", partial(start_load_alerts, warehouse)
    )
    return warehouse.load_alerts.read()
