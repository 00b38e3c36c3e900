"""Key deduplication and file compaction for the raw price table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from closebook.functions.sql import exprs
from closebook.models.staging import VALID_BAR_CONDITION
from closebook.operators.groups import first_per_key
from closebook.operators.joins import join_large
from closebook.operators.merge import upsert
from closebook.sources.scratch import materialize
from closebook.sources.table import Table
from closebook.sources.warehouse import BAR_KEY

_TIE_BREAKERS = ("ingested_at", "close", "open", "high", "low", "volume", "ticker_name")
_DEDUP_ORDER = ", ".join(
    [
        f"({VALID_BAR_CONDITION}) IS NOT TRUE",
        *(f"{column} NULLS LAST" for column in _TIE_BREAKERS),
    ]
)


class DuplicateKeysError(RuntimeError):
    """Raised when duplicate keys remain after deduplication, indicating a concurrent writer."""


def repeated_keys(history: DataFrame) -> DataFrame:
    """Return the duplicate (ticker, date) keys with their ``count``."""
    return history.groupBy(*BAR_KEY).count().filter("count > 1")


def deduplicate_keys(table: Table, quarantine: Table) -> DataFrame:
    """Keep one whole row per ticker and date, preferring valid rows, then the earliest ingested.

    Duplicates are quarantined before removal, so an interrupted run loses no data, and a rerun
    appends only rows not yet quarantined. Returns the repaired keys with their ``removed_rows``.
    """
    history = table.prepare().read()
    duplicate_keys = materialize(repeated_keys(history))
    # row_id distinguishes exact duplicates. Materialize it so both uses below see the same ids.
    candidates = materialize(
        join_large(history, duplicate_keys, BAR_KEY, "semi").withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    deduped = first_per_key(candidates, BAR_KEY, f"{_DEDUP_ORDER}, row_id")
    removed = candidates.join(deduped.select("row_id"), "row_id", "anti").select(
        quarantine.columns
    )
    quarantine.append(removed.exceptAll(quarantine.prepare().read()))
    upsert(table, deduped)
    if not repeated_keys(table.read()).isEmpty():
        raise DuplicateKeysError(table.path)
    return duplicate_keys.selectExpr(*BAR_KEY, "count - 1 AS removed_rows")


def compact(table: Table, months: Collection[date] | None = None) -> None:
    """Compact a table, or only the given months, into a few sorted files, preserving all rows."""
    compact_into(table, table.prepare().read(months))


def compact_into(table: Table, df: DataFrame) -> None:
    """Overwrite the month partitions present in ``df`` after verifying the new files' row count."""
    table.rewrite(df, expected_count=df.count())


def describe_months(table: Table) -> DataFrame:
    """Return row, ticker, key and file counts and the latest ingestion time for each month."""
    bars = table.read().selectExpr(
        "*", f"{table.month_of_row} AS month_start", "input_file_name() AS file"
    )
    per_ticker = bars.groupBy("month_start", "ticker").agg(
        *exprs(
            "count(*) AS size",
            "bit_count(bit_or(shiftleft(1L, day(date)))) AS days",
            "max(ingested_at) AS ingested_at",
        )
    )
    per_month = per_ticker.groupBy("month_start").agg(
        *exprs(
            "sum(size) AS row_count",
            "count(*) AS tickers",
            "sum(days) AS bar_keys",
            "max(ingested_at) AS last_ingested_at",
        )
    )
    file_counts = bars.groupBy("month_start").agg(
        expr("count(DISTINCT file) AS file_count")
    )
    return per_month.join(file_counts, "month_start")
