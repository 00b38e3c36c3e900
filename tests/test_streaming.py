"""Streaming output must be unaffected by arrival order, restarts and micro-batch replays."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from closebook.sources.folder import InputFolder
from closebook.streaming.alerts import start_load_alerts
from closebook.streaming.inbox import Inbox
from closebook.streaming.loads import (
    start_dollar_prices,
    start_price_load,
    start_rate_load,
)
from closebook.streaming.performance import start_live_board, start_live_performance
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    run_spec,
    capture_writes,
)


class CrashingInbox(Inbox):
    """Fails after merging a micro-batch but before the checkpoint commit, forcing a replay."""

    def start(self, stream_df, checkpoint_path, merge_batch):
        def merge_and_crash(batch_df):
            merge_batch(batch_df)
            raise RuntimeError("made-up crash")

        return super().start(stream_df, checkpoint_path, merge_and_crash)


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputFolder(spark, awkward_dir)


@pytest.fixture
def deliver(tmp_path):
    def deliver_in_two_batches(df, first_batch_filter, start_query):
        path = str(tmp_path / "inbox")
        df.filter(first_batch_filter).write.parquet(path)
        start_query(Inbox(path)).awaitTermination()
        df.filter(f"({first_batch_filter}) IS NOT TRUE").write.mode("append").parquet(
            path
        )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(CrashingInbox(path)).awaitTermination()
        resumed_query = start_query(Inbox(path))
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1]
        return resumed_query

    return deliver_in_two_batches


def test_price_load(inputs, warehouse, deliver):
    start_query = partial(
        start_price_load, warehouse, registry=lambda: inputs.asset_registry
    )
    deliver(inputs.price_bars, "date(fetched_at) < '2025-06-27'", start_query)
    assert_matches_spec(
        warehouse.price_history.read(), "stream_price_ingest", inputs.path
    )


def test_rate_load_stores_rates_and_quarantines_invalid_payloads(
    inputs, warehouse, deliver
):
    deliver(
        inputs.fx_payloads,
        "fetch_date < '2025-06-27'",
        partial(start_rate_load, warehouse),
    )
    assert_matches_spec(
        warehouse.exchange_rates.read(), "stream_fx_ingest", inputs.path
    )
    _, rejects = run_spec("ingest_fx_rejects", inputs.path)
    expected = [
        (payload_id, reason) for payload_id, _, quote, reason in rejects if quote == "*"
    ]
    quarantined_df = warehouse.refused_payloads.read().select("payload_id", "reason")
    assert_same_rows(quarantined_df.collect(), expected)


def test_usd_prices(inputs, warehouse, deliver):
    get_registry = lambda: inputs.asset_registry
    get_rates = lambda: inputs.exchange_rates
    start_query = partial(
        start_dollar_prices, warehouse, registry=get_registry, raw_rates=get_rates
    )
    deliver(inputs.price_bars, "rand(1) < 0.5", start_query)
    assert_matches_spec(
        warehouse.live_usd_prices.read(), "stream_usd_prices", inputs.path
    )


def test_live_performance(inputs, warehouse, deliver):
    is_late = "date > '2025-05-20' AND hash(ticker, date, close, ingested_at) % 3 = 0"
    deliver(
        inputs.price_history,
        f"NOT ({is_late})",
        partial(start_live_performance, warehouse),
    )
    performance_df = warehouse.live_performance.read().drop("ingested_at")
    assert_matches_spec(performance_df, "stream_daily_performance", inputs.path)


def test_live_board(inputs, warehouse, deliver):
    start_query = partial(
        start_live_board, warehouse, registry=lambda: inputs.asset_registry
    )
    deliver(inputs.price_bars, "rand(1) < 0.5", start_query)
    overview_df = warehouse.live_board.read().drop("bars")
    assert_matches_spec(overview_df, "stream_market_overview", inputs.path)


def test_load_alerts(inputs, warehouse, deliver):
    start_query = partial(start_load_alerts, warehouse)
    writes, resumed_query = capture_writes(
        lambda: deliver(inputs.ingestion_log, "rand(1) < 0.5", start_query)
    )
    assert not resumed_query.lastProgress.stateOperators
    assert not any("Arrow" in write.plan or "Python" in write.plan for write in writes)
    assert_matches_spec(warehouse.load_alerts.read(), "stream_load_alerts", inputs.path)
