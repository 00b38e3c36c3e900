"""Streaming loads that keep the first row per key. The target table is their only state."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.concurrency import run_concurrently
from closebook.config import BASE_CURRENCY
from closebook.ingest.bars import keyed_bars, filter_registered
from closebook.ingest.rates import parse_payloads
from closebook.ingest.store import quarantine_payloads, store_bars, store_rates
from closebook.models.fx import DollarRates
from closebook.models.incremental import refresh_models
from closebook.operators.merge import insert_new
from closebook.sources import schemas
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse
from closebook.streaming.inbox import Inbox, TableReader


def start_price_load(
    warehouse: Warehouse, inbox: Inbox, registry: TableReader
) -> StreamingQuery:
    """Merge incoming bars into the raw price table."""
    bars = keyed_bars(inbox.read(warehouse.spark, schemas.PRICE_BARS))
    checkpoint_path = warehouse.progress_path("prices")
    return inbox.start(
        bars, checkpoint_path, lambda df: store_bars(warehouse, df, registry())
    )


def start_rate_load(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Merge incoming payloads into the raw rate table and quarantine the invalid ones."""
    payloads = parse_payloads(inbox.read(warehouse.spark, schemas.FX_PAYLOADS))
    return inbox.start(
        payloads, warehouse.progress_path("fx"), partial(_merge_payloads, warehouse)
    )


def start_warehouse_refresh(
    warehouse: Warehouse, bar_inbox: Inbox, payload_inbox: Inbox, registry: TableReader
) -> StreamingQuery:
    """Merge both feeds into the raw layer and refresh all three marts after each batch.

    The feeds are unioned into one stream so that the marts have a single writer.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        assets = registry()
        bars, payloads = (
            batch_df.filter(f"{feed} IS NOT NULL").select(f"{feed}.*")
            for feed in ("bar", "payload")
        )
        # Every action on the batch scans both feeds, so materialize the payloads once.
        parsed_payloads = parse_payloads(payloads).selectExpr(
            "* EXCEPT (body)", "if(reason IS NULL, NULL, body) AS body"
        )
        run_concurrently(
            warehouse.spark,
            lambda: store_bars(warehouse, keyed_bars(bars), assets),
            lambda: _merge_payloads(warehouse, materialize(parsed_payloads)),
        )
        refresh_models(warehouse, assets)

    bars = bar_inbox.read(warehouse.spark, schemas.PRICE_BARS).selectExpr(
        "struct(*) AS bar"
    )
    payloads = payload_inbox.read(warehouse.spark, schemas.FX_PAYLOADS)
    feeds = bars.unionByName(
        payloads.selectExpr("struct(*) AS payload"), allowMissingColumns=True
    )
    return bar_inbox.start(feeds, warehouse.progress_path("warehouse"), merge_batch)


def start_dollar_prices(
    warehouse: Warehouse, inbox: Inbox, registry: TableReader, raw_rates: TableReader
) -> StreamingQuery:
    """Insert each incoming bar once, converting its close to USD at its trading date's rate."""

    def merge_batch(bars: DataFrame) -> None:
        registered = filter_registered(bars.distinct(), registry(), "currency")
        with_rates = DollarRates(raw_rates()).attach(
            registered.fillna({"currency": BASE_CURRENCY})
        )
        usd_prices = with_rates.selectExpr("*", "close / rate AS close_usd")
        insert_new(warehouse.live_usd_prices.prepare(), usd_prices)

    bars = keyed_bars(inbox.read(warehouse.spark, schemas.PRICE_BARS)).filter(
        "close IS NOT NULL"
    )
    closes = bars.selectExpr("bar_id", "ticker", "date AS price_date", "close")
    return inbox.start(closes, warehouse.progress_path("usd_prices"), merge_batch)


def _merge_payloads(warehouse: Warehouse, parsed: DataFrame) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: store_rates(warehouse, parsed),
        lambda: quarantine_payloads(warehouse, parsed),
    )
