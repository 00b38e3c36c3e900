"""Maintenance queries on a folder of input tables. Jobs that modify a table use a sandbox copy."""

from pyspark.sql import DataFrame, SparkSession

from closebook.maintenance import housekeeping, revisions, splits
from closebook.operators.days import flag_matching_keys
from closebook.operators.joins import join_large
from closebook.plans.queries import create_sandbox_warehouse
from closebook.sources.folder import InputFolder
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def upsert_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest corrections and return the raw price table with each row's action."""
    inputs = InputFolder(spark, data_dir)
    table = create_sandbox_warehouse(inputs, "price_history").price_history
    applied = revisions.apply_corrections(
        table, inputs.price_bars, inputs.asset_registry
    )
    actions = {action: f"action = '{action}'" for action in ("inserted", "updated")}
    return flag_matching_keys(table.read(), applied, table.key, **actions).selectExpr(
        *table.columns,
        "CASE WHEN inserted THEN 'inserted' WHEN updated THEN 'updated' ELSE 'kept' END AS action",
    )


def repair_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price table deduplicated by ticker and date, with removal counts per key."""
    warehouse = create_sandbox_warehouse(InputFolder(spark, data_dir), "price_history")
    repaired = housekeeping.deduplicate_keys(
        warehouse.price_history, warehouse.repeated_bars
    )
    return _annotate_with_changes(warehouse.price_history, repaired, "removed_rows", 0)


def compact_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the price table into monthly partitions and return statistics for each month."""
    table = Warehouse.sandbox(spark).price_history
    housekeeping.compact_into(table, InputFolder(spark, data_dir).price_history)
    return housekeeping.describe_months(table)


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored closing prices that the feed has since restated."""
    inputs = InputFolder(spark, data_dir)
    return revisions.restatements(inputs.price_history, inputs.price_bars)


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail of each bar's close across overlapping feed deliveries."""
    inputs = InputFolder(spark, data_dir)
    versions = revisions.close_versions(inputs.price_bars, inputs.asset_registry)
    return Warehouse.sandbox(spark).bar_versions.overwrite(versions)


def pending_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a rebase by listing the splits applied in the feed but not yet in the stored bars."""
    inputs = InputFolder(spark, data_dir)
    return splits.find_splits(
        inputs.price_history, inputs.price_bars, inputs.asset_registry
    )


def rebase_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust pre-split prices and return the raw price table with each row's adjustment factor."""
    inputs = InputFolder(spark, data_dir)
    table = create_sandbox_warehouse(inputs, "price_history").price_history
    applied = splits.rebase_splits(table, inputs.price_bars, inputs.asset_registry)
    return splits.with_split_factor(table.read(), applied)


def _annotate_with_changes(
    table: Table, changes: DataFrame, column: str, default: str | int
) -> DataFrame:
    joined = join_large(
        table.read(), changes.select(*table.key, column), table.key, "left"
    )
    return joined.select(*table.columns, column).fillna({column: default})
