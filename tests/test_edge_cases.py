"""Edge case tests for monitors and metrics, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from closebook.analytics.anomalies import detect_price_unit_errors
from closebook.analytics.benchmark import fit_market_model
from closebook.analytics.markets import top_movers
from closebook.analytics.performance import drawdowns, point_in_time_snapshots
from closebook.maintenance.revisions import close_versions
from closebook.models.closes import daily_closes
from closebook.monitoring.completeness import freshness, history_gaps
from closebook.monitoring.run_log import outages, volume_drift
from closebook.sources import schemas
from tests.support import (
    assert_same_rows,
    asset,
    make_df,
    landed_bar,
    nightly_load_time,
    stored_bar,
)


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


@pytest.fixture
def history(spark):
    """Return a price history builder that takes daily closes per ticker; None skips a day."""

    def make_history_df(**closes_by_ticker):
        bars = [
            stored_bar(ticker, day(offset), close)
            for ticker, closes in closes_by_ticker.items()
            for offset, close in enumerate(closes)
            if close is not None
        ]
        return make_df(spark, schemas.PRICE_HISTORY, bars)

    return make_history_df


@pytest.fixture
def registry(spark):
    return make_df(
        spark, schemas.ASSET_REGISTRY, [asset(ticker, market="m") for ticker in "ABC"]
    )


def make_run_log_df(spark, runs):
    rows = [
        (f"run-{n}", "fx", row_count, status, None, nightly_load_time(day(n)), None, 1)
        for n, status, row_count in runs
    ]
    return make_df(spark, schemas.INGESTION_LOG, rows)


def test_bar_on_non_trading_day_does_not_end_gap(history, registry):
    market_closes = [1, 1, 1, None, 1, 1, 1, 1]
    history_df = history(
        A=[1, None, None, 1, None, 1, None, 1], B=market_closes, C=market_closes
    )
    assert_same_rows(
        history_gaps(history_df, registry).collect(),
        [("A", "m", day(1), day(4), 3), ("A", "m", day(6), day(6), 1)],
    )


def test_trading_day_requires_more_than_half_of_active_tickers(history, registry):
    assert history_gaps(
        history(A=[1, None, 1], B=[1, 1, 1], C=[None, None, 1]), registry
    ).isEmpty()


def test_ticker_is_stale_outside_daily_load_lookback(history, registry):
    result_df = freshness(history(A=[1], B=[1, 1], X=[1]), registry, as_of=day(7))
    expected = {"A": "stale", "B": "fresh", "C": "never_loaded", "X": "unregistered"}
    assert dict(result_df.select("ticker", "status").collect()) == expected


def test_only_successful_run_ends_outage(spark):
    statuses = {0: "error", 1: None, 5: "error", 6: "success", 7: "success", 8: "error"}
    result_df = outages(
        make_run_log_df(spark, [(n, status, 0) for n, status in statuses.items()])
    )
    assert_same_rows(
        result_df.select("first_run_id", "failed_runs", "recovered_at").collect(),
        [("run-0", 2, nightly_load_time(day(6))), ("run-8", 1, None)],
    )


def test_exactly_half_or_double_baseline_volume_is_normal(spark):
    row_counts = {0: 10, 1: 999, 7: 10, 14: 20, 21: 40, 28: 10, 35: 9}
    result_df = volume_drift(
        make_run_log_df(
            spark, [(n, "success", count) for n, count in row_counts.items()]
        )
    )
    verdicts = [row.verdict for row in result_df.orderBy("run_date").collect()]
    assert verdicts == ["unknown"] * 3 + ["normal", "high", "normal", "low"]


def test_close_reverting_to_previous_value_creates_new_version(spark, registry):
    closes = [100.0, 100.009, 100.018, 101.0, 100.0]
    bars = [
        landed_bar(n, "A", day(0), close, fetched_at=nightly_load_time(day(n)))
        for n, close in enumerate(closes)
    ]
    versions_df = close_versions(make_df(spark, schemas.PRICE_BARS, bars * 2), registry)
    assert_same_rows(
        versions_df.drop("ticker", "date", "valid_from").collect(),
        [
            (1, 100.0, nightly_load_time(day(3)), 3),
            (2, 101.0, nightly_load_time(day(4)), 1),
            (3, 100.0, None, 1),
        ],
    )


def test_price_unit_errors_use_inclusive_bounds_and_ignore_level_shifts(history):
    history_df = history(
        A=[1.1, 55, 0.275], B=[1.1, 54.9999, 1.1], C=[200, 1, 50], D=[1, 100, 100]
    )
    assert_same_rows(
        detect_price_unit_errors(daily_closes(history_df))
        .select("ticker", "direction", "suggested_close")
        .collect(),
        [("A", "too_high", 0.55), ("C", "too_low", 100.0)],
    )


def test_max_drawdown_ties_resolve_to_earliest(history):
    history_df = history(A=[8, 10, 10, 5, 10, 20, 10], B=[1, 1, 2], C=[4, 3])
    assert_same_rows(
        drawdowns(daily_closes(history_df)).collect(),
        [
            ("A", 50.0, day(1), day(3), day(4), 50.0),
            ("B", 0.0, None, None, None, 0.0),
            ("C", 25.0, day(0), day(1), None, 25.0),
        ],
    )


def test_snapshot_includes_only_rows_ingested_before_cutoff_date(spark):
    load_times = [datetime(2025, 1, 31, 23, 59, 59), datetime(2025, 2, 1), None]
    bars = [
        stored_bar("A", day(7 * n), n + 1, ingested_at=ts)
        for n, ts in enumerate(load_times)
    ]
    cutoffs = [date(2025, month, 1) for month in (1, 2, 3)]
    closes_df = daily_closes(make_df(spark, schemas.PRICE_HISTORY, bars))
    assert_same_rows(
        point_in_time_snapshots(closes_df, cutoffs).collect(),
        [
            (cutoffs[1], "A", day(0), 1.0, None, None),
            (cutoffs[2], "A", day(7), 2.0, 100.0, None),
        ],
    )


def test_top_movers_breaks_ties_by_ticker(spark):
    returns = {"b": 2.0, "C": 2.0, "a": 2.0, "Z": 0.0, "Y": -1.0}
    schema = "market string, price_date date, ticker string, close_price double, return_pct double"
    returns_df = make_df(
        spark, schema, [("m", day(0), t, 1.0, pct) for t, pct in returns.items()]
    )
    assert_same_rows(
        top_movers(returns_df, places=2).select("side", "place", "ticker").collect(),
        [("gainer", 1, "C"), ("gainer", 2, "a"), ("loser", 1, "Y")],
    )


def test_market_model_has_zero_beta_for_constant_asset_and_skips_constant_benchmark(
    spark,
):
    pairs = [("LINE", 1 + 2 * x, x) for x in (1, 2, 4)] + [
        ("FLAT", 0.1, x) for x in (1, 2, 4)
    ]
    pairs += [("FLAT_BENCHMARK", x, 0.1) for x in (1, 2, 4)] + [
        ("SHORT", x, x) for x in (1, 2)
    ]
    returns_df = make_df(
        spark, "ticker string, return_pct double, benchmark_pct double", pairs
    )
    assert_same_rows(
        fit_market_model(returns_df.repartition(4)).collect(),
        [("LINE", 3, 1.0, 2.0, 1.0, 0.0), ("FLAT", 3, 0.1, 0.0, None, 0.0)],
    )
