"""Data quality checks over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from closebook.models.marts import currency_impact
from closebook.models.queries import build_models_from_inputs
from closebook.models.staging import staged_prices, staged_rates
from closebook.operators.union import union_all
from closebook.quality import audits
from closebook.quality.gate import check_models
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import REQUIRED_COLUMNS, Warehouse

IDENTIFYING_COLUMNS = {
    "asset_registry": "ticker_name",
    "price_bars": "bar_id",
    "fx_payloads": "payload_id",
    "ingestion_log": "run_id",
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models in a sandbox and run the 19 checks on them."""
    return check_models(
        build_models_from_inputs(InputFolder(spark, data_dir), Warehouse.sandbox(spark))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every raw table column and check that required columns have none."""
    inputs = InputFolder(spark, data_dir)
    return union_all(
        audits.null_counts(getattr(inputs, table), table, required_cols)
        for table, required_cols in REQUIRED_COLUMNS.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record IDs, and duplicate asset names that charts would group together."""
    inputs = InputFolder(spark, data_dir)
    return union_all(
        audits.find_duplicate_values(getattr(inputs, table), table, column)
        for table, column in IDENTIFYING_COLUMNS.items()
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys that fail the staging uniqueness checks."""
    inputs = InputFolder(spark, data_dir)
    return audits.find_duplicate_staging_keys(
        staged_prices(inputs.price_history), staged_rates(inputs.exchange_rates)
    )


def check_bar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose stored bars have invalid prices or volumes."""
    return audits.bar_rule_violations(InputFolder(spark, data_dir).price_history)


def check_ticker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers stored under multiple names, which charts would show as separate assets."""
    return audits.find_inconsistent_ticker_names(
        staged_prices(InputFolder(spark, data_dir).price_history)
    )


def check_currency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unconverted prices, stale rates and duplicate keys in the currency mart."""
    inputs = InputFolder(spark, data_dir)
    prices_df = staged_prices(inputs.price_history)
    rates_df = staged_rates(inputs.exchange_rates)
    return audits.conversion_gaps(
        currency_impact(prices_df, rates_df, inputs.asset_registry)
    )
