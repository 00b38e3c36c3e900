"""Model queries over a folder of input tables. Marts are written to a sandbox warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.sql import literal
from closebook.models import publish
from closebook.models.incremental import refresh_daily_performance
from closebook.models.marts import snapshot_from_staging
from closebook.models.staging import staged_prices, staged_rates
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse


def stg_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of valid bars, with columns renamed and prices rounded."""
    return publish.publish_staged_prices(InputFolder(spark, data_dir).price_history)


def stg_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view of exchange rates, rounded to six decimal places."""
    return publish.publish_staged_rates(InputFolder(spark, data_dir).exchange_rates)


def mart_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous close, return, rolling mean and rolling volatility to each staged bar."""
    prices = staged_prices(InputFolder(spark, data_dir).price_history)
    return publish.publish_daily_performance(Warehouse.sandbox(spark), prices)


def mart_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each asset's latest close, returns over 1, 7 and 30 days, and volatility."""
    inputs = InputFolder(spark, data_dir)
    snapshot = snapshot_from_staging(staged_prices(inputs.price_history))
    return publish.publish_executive_summary(
        Warehouse.sandbox(spark), snapshot, inputs.asset_registry
    )


def mart_currency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ZAR closing prices to USD at the latest rate on or before each trading date."""
    inputs = InputFolder(spark, data_dir)
    return publish.publish_currency_impact(
        Warehouse.sandbox(spark),
        staged_prices(inputs.price_history),
        staged_rates(inputs.exchange_rates),
        inputs.asset_registry,
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two staging views and three marts, and return a summary row for each."""
    models = build_models_from_inputs(
        InputFolder(spark, data_dir), Warehouse.sandbox(spark)
    )
    return publish.describe_models(models)


def daily_performance_incremental(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 6, 20)
) -> DataFrame:
    """Return the rows upserted by one refresh of a daily mart last built at ``built_at``."""
    warehouse = Warehouse.sandbox(spark)
    history = InputFolder(spark, data_dir).price_history
    is_new = f"ingested_at >= {literal(built_at)}"
    warehouse.price_history.bulk_load(history.filter(f"({is_new}) IS NOT TRUE"))
    refresh_daily_performance(warehouse)
    warehouse.price_history.bulk_load(history.filter(is_new))
    return refresh_daily_performance(warehouse)


def build_models_from_inputs(
    inputs: InputFolder, warehouse: Warehouse
) -> publish.Models:
    """Publish all models directly from the raw tables of an input folder."""
    return publish.publish_models(
        warehouse, inputs.price_history, inputs.exchange_rates, inputs.asset_registry
    )
