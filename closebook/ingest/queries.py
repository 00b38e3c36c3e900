"""Ingestion queries over a folder of input tables. All writes go to a sandbox warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.config import (
    DAILY_LOOKBACK_DAYS,
    DEFAULT_AS_OF,
    HISTORICAL_LOOKBACK_DAYS,
)
from closebook.ingest import accounting, bars, rates, store, text_files
from closebook.sources.folder import InputFolder
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse


def ingest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid landed bars as typed rows with their ticker name and local trading date."""
    inputs = InputFolder(spark, data_dir)
    return bars.valid_bars(bars.keyed_bars(inputs.price_bars), inputs.asset_registry)


def ingest_lookback_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the bars that the daily load would pass to the merge."""
    return _preview_load(InputFolder(spark, data_dir), as_of, DAILY_LOOKBACK_DAYS)


def ingest_lookback_historical(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the bars that a one-year backfill would pass to the merge."""
    return _preview_load(InputFolder(spark, data_dir), as_of, HISTORICAL_LOOKBACK_DAYS)


def ingest_bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bars and return them with their reject reasons."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.sandbox(spark)
    store.quarantine_bars(warehouse, inputs.price_bars, inputs.asset_registry)
    return warehouse.rejected_bars.read()


def ingest_csv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bars from landed CSV files and return the parse result for each line."""
    return _store_lines(
        spark, text_files.parse_csv_lines(InputFolder(spark, data_dir).bar_lines)
    )


def ingest_json_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bars from landed JSON Lines files and return the parse result for each line."""
    return _store_lines(
        spark, text_files.parse_json_lines(InputFolder(spark, data_dir).bar_lines)
    )


def ingest_ticker_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return feed coverage for each registered ticker, including those with no data."""
    inputs = InputFolder(spark, data_dir)
    return accounting.ticker_coverage(inputs.price_bars, inputs.asset_registry, as_of)


def ingest_fx_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid exchange-rate payloads to one row per listed currency."""
    parsed = rates.parse_payloads(InputFolder(spark, data_dir).fx_payloads)
    return rates.explode_rates(parsed).drop("fetched_at").distinct()


def ingest_fx_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected payloads and return them (as currency ``*``) with skipped currencies."""
    warehouse = Warehouse.sandbox(spark)
    parsed = rates.parse_payloads(InputFolder(spark, data_dir).fx_payloads)
    error_payloads = materialize(rates.payloads_with_errors(parsed))
    store.quarantine_payloads(warehouse, error_payloads)
    rejected = warehouse.refused_payloads.read().selectExpr(
        "payload_id", "fetch_date", "'*' AS quote_currency", "reason"
    )
    skipped = rates.skipped_currencies(error_payloads).selectExpr(
        "*", "'missing_rate' AS reason"
    )
    return rejected.unionByName(skipped)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per delivery that a merge would insert, skip as existing, or reject."""
    inputs = InputFolder(spark, data_dir)
    return accounting.delivery_counts(
        inputs.price_bars, inputs.asset_registry, inputs.price_history
    )


def _preview_load(inputs: InputFolder, as_of: date, lookback_days: int) -> DataFrame:
    recent_bars = bars.keyed_bars(
        bars.within_lookback(inputs.price_bars, as_of, lookback_days)
    )
    return bars.deduplicate_bars(recent_bars, inputs.asset_registry).select(
        bars.BAR_COLUMNS
    )


def _store_lines(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    return store.store_lines(Warehouse.sandbox(spark), parsed).drop(
        "file_name", "line_text"
    )
