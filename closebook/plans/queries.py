"""Dry runs of the jobs. Each runs against a sandbox copy of an input folder's raw tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from closebook.concurrency import run_concurrently
from closebook.config import DEFAULT_AS_OF, HISTORICAL_LOOKBACK_DAYS
from closebook.functions.sql import array_of, literal
from closebook.ingest.bars import keyed_bars
from closebook.ingest.rates import parse_payloads
from closebook.ingest.store import store_bars, store_rates
from closebook.models.metastore import describe_catalog
from closebook.plans.catch_up import run_catch_up
from closebook.plans.load import run_load
from closebook.plans.nightly import rebuild, run_nightly
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import RAW_TABLES, Warehouse

DEFAULT_LOAD_TIME = datetime(2025, 7, 1, 1)


def create_sandbox_warehouse(
    inputs: InputFolder, *tables: str, catalog_prefix: str | None = None
) -> Warehouse:
    """Create a sandbox warehouse with copies of the named raw tables (all three by default)."""
    warehouse = Warehouse.sandbox(inputs.spark, catalog_prefix)

    def copy_table(name: str) -> None:
        getattr(warehouse, name).bulk_load(getattr(inputs, name))

    run_concurrently(
        inputs.spark, *(partial(copy_table, name) for name in tables or RAW_TABLES)
    )
    return warehouse


def nightly_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the nightly job and return the executive summary with the number of failed checks."""
    inputs = InputFolder(spark, data_dir)
    result = run_nightly(inputs, create_sandbox_warehouse(inputs), as_of)
    return result.models.mart_executive_summary.selectExpr(
        "* EXCEPT (summary_generated_at)",
        f"bigint({len(result.failed_checks)}) AS checks_failed",
    )


def first_run_backfill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill an empty warehouse with a year of landed bars and return its daily mart."""
    inputs = InputFolder(spark, data_dir)
    result = run_nightly(inputs, Warehouse.sandbox(spark), as_of, historical=True)
    return result.models.mart_daily_performance


def ingest_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily load and return its two ingestion log rows."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs)
    run_ids = array_of(record.run_id for record in run_load(inputs, warehouse, as_of))
    log_df = warehouse.ingestion_log.read().filter(f"array_contains({run_ids}, run_id)")
    return log_df.drop("watchlist_id")


def ingest_warnings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily load and return its skipped-record warnings joined to the ingestion log."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs)
    run_ids = array_of(record.run_id for record in run_load(inputs, warehouse, as_of))
    log_df = warehouse.ingestion_log.read().filter(f"array_contains({run_ids}, run_id)")
    return (
        warehouse.load_warnings.read()
        .join(broadcast(log_df), ["run_id", "source"])
        .select(
            "source",
            "subject",
            "reason",
            "records",
            "run_id",
            "status",
            "records_loaded",
        )
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, prefix: str = "sandbox_"
) -> DataFrame:
    """Build the models, then describe the model and source catalog entries from a new session."""
    inputs = InputFolder(spark, data_dir)
    sources = ("price_history", "exchange_rates")
    models = rebuild(
        inputs, create_sandbox_warehouse(inputs, *sources, catalog_prefix=prefix)
    )
    return describe_catalog(spark.newSession(), prefix, [*sources, *vars(models)])


def ingest_historical(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill a year into an existing warehouse and return the inserted bars."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs)
    price_load, _ = run_load(inputs, warehouse, as_of, HISTORICAL_LOOKBACK_DAYS)
    return warehouse.price_history.read().filter(
        f"ingested_at = {literal(price_load.started_at)}"
    )


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every landed day and return one log entry per day and source."""
    inputs = InputFolder(spark, data_dir)
    return run_catch_up(
        inputs, create_sandbox_warehouse(inputs, "price_history", "exchange_rates")
    )


def merge_price_history(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the raw price table after an insert-only merge of all landed bars."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs, "price_history")
    store_bars(
        warehouse, keyed_bars(inputs.price_bars), inputs.asset_registry, loaded_at
    )
    return warehouse.price_history.read()


def merge_exchange_rates(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Return the raw rate table after an insert-only merge of all landed payloads."""
    inputs = InputFolder(spark, data_dir)
    warehouse = create_sandbox_warehouse(inputs, "exchange_rates")
    store_rates(warehouse, parse_payloads(inputs.fx_payloads), loaded_at)
    return warehouse.exchange_rates.read()
