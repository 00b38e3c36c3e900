"""Write valid landed rows to the raw layer and invalid rows to quarantine.

Every write is an insert-only merge, so each step is idempotent and safe to replay.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from closebook.concurrency import run_concurrently
from closebook.functions.sql import literal
from closebook.ingest.bars import deduplicate_bars, rejected_bars
from closebook.ingest.rates import deduplicate_rates, refused_payloads
from closebook.operators.merge import MergeCounts, insert_new
from closebook.sources.scratch import materialize
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def with_ingested_at(
    source: DataFrame, table: Table, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``ingested_at``, defaulting to ``fetched_at``, and select the raw table's columns."""
    ingested_at = "fetched_at" if loaded_at is None else literal(loaded_at)
    return source.selectExpr("*", f"{ingested_at} AS ingested_at").select(table.columns)


def store_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    registry: DataFrame,
    loaded_at: datetime | None = None,
) -> MergeCounts:
    """Insert the first-fetched keyed bar per ticker and date, skipping existing keys."""
    table = warehouse.price_history.prepare()
    return insert_new(
        table, with_ingested_at(deduplicate_bars(bars, registry), table, loaded_at)
    )


def store_rates(
    warehouse: Warehouse, parsed: DataFrame, loaded_at: datetime | None = None
) -> MergeCounts:
    """Insert the first-fetched rate per currency and date, skipping existing keys."""
    table = warehouse.exchange_rates.prepare()
    return insert_new(
        table, with_ingested_at(deduplicate_rates(parsed), table, loaded_at)
    )


def store_lines(warehouse: Warehouse, parsed_lines: DataFrame) -> DataFrame:
    """Store ``ok`` lines as typed bars and quarantine the rest.

    Returns all lines, materialized so that they are parsed only once.
    """
    lines = materialize(parsed_lines)

    def insert_lines(table: Table, condition: str) -> MergeCounts:
        return insert_new(
            table.prepare(), lines.filter(condition).select(table.columns)
        )

    run_concurrently(
        warehouse.spark,
        lambda: insert_lines(warehouse.file_bars, "status = 'ok'"),
        lambda: insert_lines(warehouse.rejected_lines, "status != 'ok'"),
    )
    return lines


def quarantine_bars(
    warehouse: Warehouse, landed: DataFrame, registry: DataFrame
) -> MergeCounts:
    """Insert rejected bars into their quarantine table."""
    return insert_new(
        warehouse.rejected_bars.prepare(), rejected_bars(landed, registry)
    )


def quarantine_payloads(warehouse: Warehouse, parsed: DataFrame) -> MergeCounts:
    """Insert rejected payloads into their quarantine table."""
    return insert_new(warehouse.refused_payloads.prepare(), refused_payloads(parsed))
