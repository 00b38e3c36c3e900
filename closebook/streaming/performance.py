"""Live prices and returns, with support for late and out-of-order bars."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.numbers import percent_change
from closebook.ingest.bars import LAST_FETCHED_ORDER, keyed_bars, filter_registered
from closebook.models.closes import CLOSE_COLUMNS, deduplicate_closes, positive_closes
from closebook.models.reach import Reach, recent_days
from closebook.operators.groups import first_per_key, top_per_key
from closebook.operators.merge import merge_changes
from closebook.operators.series import BY_TICKER, with_rolling_measures
from closebook.sources import schemas
from closebook.sources.table import Table
from closebook.sources.warehouse import BAR_KEY, Warehouse
from closebook.streaming.inbox import Inbox, TableReader


def start_live_performance(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Update returns, mean price and volatility from rows appended to the price table."""
    closes = positive_closes(inbox.read(warehouse.spark, schemas.PRICE_HISTORY))
    merge_batch = partial(update_performance, warehouse)
    return inbox.start(closes, warehouse.progress_path("performance"), merge_batch)


def update_performance(warehouse: Warehouse, arrived: DataFrame) -> None:
    """Recompute each ticker from its earliest close in the batch and merge the changed rows."""
    table = warehouse.live_performance.prepare()
    state_table = warehouse.live_recent_days.prepare()
    if not state_table.is_complete() and table.files():
        state_table.overwrite(recent_days(table.read()))
    scope = Reach.of(arrived, state_table)
    if scope.first_read is None:
        return
    history = scope.needed(table.read_from(scope.first_read))
    closes = deduplicate_closes(history.select(CLOSE_COLUMNS).unionByName(arrived))
    metrics = with_rolling_measures(closes, BY_TICKER, "close_price")
    recomputed = scope.affected(metrics).withColumnRenamed("change_pct", "return_pct")
    existing = table.read_from(scope.first_affected)
    if existing.inputFiles():
        merge_changes(table, scope.affected(existing), recomputed)
    else:
        # A backfill or a new month partition has no existing rows to diff against.
        table.bulk_load(recomputed)


def start_live_board(
    warehouse: Warehouse, inbox: Inbox, registry: TableReader
) -> StreamingQuery:
    """Maintain each asset's latest close and one-day return, applying revisions from the feed."""
    bars = keyed_bars(inbox.read(warehouse.spark, schemas.PRICE_BARS))
    return inbox.start(
        bars.filter("close > 0 AND volume >= 1").select(
            *BAR_KEY, "close", "fetched_at", "bar_id"
        ),
        warehouse.progress_path("board"),
        lambda df: update_board(warehouse.live_board, df, registry()),
    )


def update_board(table: Table, arrived: DataFrame, registry: DataFrame) -> None:
    """Merge incoming bars into the board, keeping the two latest dates for each ticker.

    A date that falls out of the latest two can never re-enter, so no other state is needed.
    """
    existing_bars = table.prepare().read().selectExpr("ticker", "inline(bars)")
    deduplicated = first_per_key(
        existing_bars.unionByName(arrived), BAR_KEY, LAST_FETCHED_ORDER
    )
    latest_by_ticker = top_per_key(deduplicated, ["ticker"], "date DESC", 2).groupBy(
        "ticker"
    )
    latest_bars = latest_by_ticker.agg(
        expr(
            "sort_array(collect_list(struct(date, close, fetched_at, bar_id)), false) AS bars"
        )
    )
    table.rewrite(
        filter_registered(latest_bars, registry, "ticker_name").selectExpr(
            "*",
            "bars[0].date AS latest_price_date",
            "bars[0].close AS latest_close",
            "get(bars, 1).close AS prev_close",
            f"{percent_change('bars[0].close', 'get(bars, 1).close')} AS return_1d_pct",
            "bars[0].fetched_at AS fetched_at",
        )
    )
