"""Backfill daily loads missed during downtime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.concurrency import run_concurrently
from closebook.config import DAILY_LOOKBACK_DAYS
from closebook.functions.sql import exprs, literal
from closebook.ingest.bars import deduplicate_bars, keyed_bars
from closebook.ingest.rates import deduplicate_rates, parse_payloads
from closebook.ingest.store import with_ingested_at
from closebook.operators.merge import new_rows
from closebook.operators.union import union_all
from closebook.plans.load import NO_VALID_PAYLOAD_MESSAGE
from closebook.sources.folder import InputFolder
from closebook.sources.scratch import materialize
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse


def run_catch_up(
    landing: InputFolder, warehouse: Warehouse, lookback_days: int = DAILY_LOOKBACK_DAYS
) -> DataFrame:
    """Backfill every landed day as if its daily load had run, and return the log entries.

    Days are not replayed individually. Insert-only merges always keep the earliest record for a
    key, so a single merge per source produces the same tables regardless of the length of the
    downtime. Log entries are timestamped at the start of their run date, and a rerun adds none.
    """
    warehouse.create_raw_tables()
    bars_df = landing.price_bars
    payloads_df = parse_payloads(landing.fx_payloads)
    on_time_df = keyed_bars(bars_df).filter(
        f"datediff(date(fetched_at), date) BETWEEN 0 AND {lookback_days - 1}"
    )
    new_bars_df, new_rates_df = run_concurrently(
        warehouse.spark,
        lambda: _insert(
            warehouse.price_history,
            deduplicate_bars(on_time_df, landing.asset_registry),
        ),
        lambda: _insert(warehouse.exchange_rates, deduplicate_rates(payloads_df)),
    )
    entries_df = materialize(
        _build_daily_log_entries(bars_df, payloads_df, new_bars_df, new_rates_df)
    )
    _append_new_log_entries(warehouse.ingestion_log, entries_df)
    return entries_df


def _append_new_log_entries(run_log: Table, entries_df: DataFrame) -> None:
    """Append log entries with deterministic run IDs derived from the run date and source.

    An entry that is already logged is appended again, with a random ID, only if it loaded new rows.
    """
    digest = "md5(concat('catch-up ', run_date, ' ', source))"
    as_uuid = f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.*)', '$1-$2-$3-$4-$5')"
    log_df = entries_df.selectExpr(
        "*",
        f"{as_uuid} AS run_id",
        f"if(status = 'error', {literal(NO_VALID_PAYLOAD_MESSAGE)}, NULL) AS error_message",
        "run_date AS started_at",
        "run_date AS completed_at",
        "bigint(NULL) AS watchlist_id",
    )
    new_df = new_rows(run_log, log_df).select(log_df.columns)
    rerun_df = (
        log_df.filter("records_loaded > 0")
        .subtract(new_df)
        .withColumn("run_id", expr("uuid()"))
    )
    run_log.append(new_df.union(rerun_df))


def _insert(table: Table, source_df: DataFrame) -> DataFrame:
    inserted_df = materialize(new_rows(table, with_ingested_at(source_df, table)))
    table.append(inserted_df)
    return inserted_df


def _build_daily_log_entries(
    bars_df: DataFrame,
    payloads_df: DataFrame,
    new_bars_df: DataFrame,
    new_rates_df: DataFrame,
) -> DataFrame:
    events_df = union_all(
        df.selectExpr(f"{date_expr} AS run_date", f"{event_expr} AS event")
        for df, date_expr, event_expr in (
            (bars_df, "date(fetched_at)", "'landed'"),
            (payloads_df, "fetch_date", "if(reason IS NULL, 'good payload', 'landed')"),
            (new_bars_df, "date(ingested_at)", "'new bar'"),
            (new_rates_df, "rate_date", "'new rate'"),
        )
    )
    daily_df = events_df.groupBy("run_date").agg(
        *exprs(
            "count_if(event = 'new bar') AS bars",
            "count_if(event = 'new rate') AS rates",
            "if(bool_or(event = 'good payload'), 'success', 'error') AS fx_status",
        )
    )
    return daily_df.selectExpr(
        "run_date",
        "stack(2, 'prices', 'success', bars, 'fx', fx_status, rates)"
        " AS (source, status, records_loaded)",
    )
