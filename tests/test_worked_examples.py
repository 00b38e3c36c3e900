"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from closebook.catalog import find_queries
from tests.support import (
    TODAY,
    assert_same_rows,
    asset,
    days_ago,
    landed_bar,
    nightly_load_time,
    stored_bar,
    stored_rate,
    write_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return find_queries()[name](spark, write_folder(tmp_path, **tables)).collect()

    return run_query


def day(month_day):
    return date.fromisoformat(f"2025-{month_day}")


def make_dated_bars(ticker, closes_by_date):
    return [
        stored_bar(ticker, day(month_day), close)
        for month_day, close in closes_by_date.items()
    ]


def make_bars_ending_today(ticker, closes):
    return [
        stored_bar(ticker, days_ago(age), close)
        for age, close in enumerate(closes[::-1])
    ]


def make_bars_from_returns(ticker, returns_pct):
    closes = [1e9]
    for return_pct in returns_pct:
        closes.append(closes[-1] * (1 + return_pct / 100))
    return make_bars_ending_today(ticker, closes)


def make_log_row(
    run_id,
    start_time,
    duration_seconds,
    status,
    record_count=None,
    message=None,
    source="fx",
):
    started_at = datetime.fromisoformat(f"2025-{start_time}")
    completed_at = started_at + timedelta(seconds=duration_seconds)
    return (run_id, source, record_count, status, message, started_at, completed_at, 1)


def test_frozen_prices(run):
    history = (
        make_bars_ending_today("A", [1, 1, 1, 1, 2, 1, 1, 1, 1, 1])
        + make_bars_ending_today("B", [3] * 4) * 2
    )
    assert run("frozen_prices", price_history=history) == [
        ("A", 1, days_ago(4), TODAY, 5)
    ]


def test_fx_rate_gaps(run):
    rates_by_age = {7: 20.0, 6: 0.0, 3: 22.0, 2: 23.0}
    rates = [
        stored_rate("ZAR", days_ago(age), rate) for age, rate in rates_by_age.items()
    ]
    assert_same_rows(
        run(
            "fx_rate_gaps",
            exchange_rates=[*rates, stored_rate("CHF", days_ago(9), 1.0)],
        ),
        [
            ("ZAR", days_ago(6), days_ago(4), 3, 20, 10),
            ("ZAR", days_ago(1), TODAY, 2, 23, None),
        ],
    )


def test_check_ticker_names(run):
    history = make_bars_ending_today("A", [1, 1]) + make_bars_ending_today("B", [1])
    history.append(stored_bar("A", days_ago(2), 1, ticker_name="Old"))
    history.append(stored_bar("B", days_ago(2), None, ticker_name="Never staged"))
    assert_same_rows(
        run("check_ticker_names", price_history=history),
        [
            ("A", "A Ltd", days_ago(1), TODAY, 2),
            ("A", "Old", days_ago(2), days_ago(2), 1),
        ],
    )


def test_benchmark_pairs(run):
    history = make_dated_bars("SPY", {"06-02": 100, "06-03": 110, "06-04": 99})
    history += make_dated_bars("A", {"06-02": 10, "06-04": 12, "06-05": 13})
    assert_same_rows(
        run("benchmark_pairs", price_history=history), [("A", day("06-04"), 20, -10)]
    )


def test_merge_counts(run):
    first_batch = [landed_bar(1, "A", days_ago(1), 1.0), landed_bar(2, "A", TODAY, 1.0)]
    second_batch = [
        landed_bar(n, ticker, TODAY, 2.0, delivery_id=2)
        for n, ticker in enumerate("Aa", 3)
    ]
    rows = run(
        "merge_counts",
        asset_registry=[asset("A")],
        price_bars=first_batch * 2 + second_batch,
        price_history=[stored_bar("A", days_ago(1), 1.0)],
    )
    assert_same_rows(rows, [(1, 2, 1, 1, 0), (2, 2, 0, 1, 1)])


def test_load_health_daily(run):
    log = [
        make_log_row("a", "06-29 01:00", 1.5, "success", 0),
        make_log_row("b", "06-29 02:00", 4.5, "success", 7),
        make_log_row("c", "06-29 03:00", -9, "error", message="earlier id"),
        make_log_row("d", "06-29 03:00", 3, "error", message="later id"),
        make_log_row("e", "06-29 04:00", 99, "error", source=None),
    ]
    rows = run("load_health_daily", ingestion_log=log)
    assert rows == [(day("06-29"), "fx", 4, 2, 1, 7, 3.0, 4.5, "later id")]


def test_load_missed_nights(run):
    log = [
        make_log_row("a", "06-27 23:00", 1, "success"),
        make_log_row("b", "06-28 23:00", 1, "error"),
    ]
    log += [
        make_log_row("c", "06-28 23:30", 1, None),
        make_log_row("d", "06-29 00:10", 1, "success"),
    ]
    assert_same_rows(
        run("load_missed_nights", ingestion_log=log),
        [(1, "fx", day("06-28"), 2, "no_success"), (1, "fx", TODAY, 0, "no_run")],
    )


def test_late_bar_arrivals(run):
    bar_and_load_ages = [(9, 9), (9, 0), (8, 8), (7, 1), (10, 3)]
    history = [
        stored_bar(
            "A", days_ago(bar_age), 1, ingested_at=nightly_load_time(days_ago(load_age))
        )
        for bar_age, load_age in bar_and_load_ages
    ]
    assert_same_rows(
        run(
            "late_bar_arrivals",
            price_history=history,
            asset_registry=[asset("A", market="X")],
        ),
        [("X", 0, 2, 0.5, True), ("X", 6, 1, 0.75, True), ("X", 7, 1, 1, False)],
    )


def test_period_bars(run):
    history = make_dated_bars("A", {"05-30": 10, "06-01": 8, "06-02": 12})
    assert_same_rows(
        run("period_bars", price_history=[*history, history[0]]),
        [
            ("A", "week", day("05-26"), 10, 10, 8, 8, 20, 2, None),
            ("A", "week", day("06-02"), 12, 12, 12, 12, 10, 1, 50),
            ("A", "month", day("05-01"), 10, 10, 10, 10, 10, 1, None),
            ("A", "month", day("06-01"), 8, 12, 8, 12, 20, 2, 20),
        ],
    )


def test_calendar_rolling_metrics(run):
    history = make_dated_bars(
        "A", {"05-01": 100, "05-07": 110, "05-14": 143, "06-06": 143}
    )
    assert_same_rows(
        run("calendar_rolling_metrics", price_history=history),
        [
            ("A", day("05-01"), 100, 0, None, None),
            ("A", day("05-07"), 105, 1, None, None),
            ("A", day("05-14"), 143, 2, 20 / math.sqrt(2), None),
            ("A", day("06-06"), 143, 2, 30 / math.sqrt(2), None),
        ],
    )


ZAR_ASSET_TABLES = {
    "asset_registry": [asset("A", currency="ZAR")],
    "price_history": make_dated_bars("A", {"05-20": 100, "06-10": 110, "06-20": 150}),
    "exchange_rates": [
        stored_rate("ZAR", day("05-01"), 20.0),
        stored_rate("ZAR", day("06-15"), 25.0),
        stored_rate("ZAR", day("06-21"), 99.0),
        stored_rate("KES", day("05-01"), 100.0),
        stored_rate("NGN", day("06-01"), 1000.0),
    ],
}


def test_currency_return_attribution(run):
    assert_same_rows(
        run("currency_return_attribution", **ZAR_ASSET_TABLES),
        [("A", day("06-01"), "ZAR", day("05-20"), day("06-20"), 50, -20, 20)],
    )


def test_home_currency_returns(run):
    expected = {"ZAR": (150, 50), "KES": (600, 20), "NGN": (6000, None)}
    home_currencies = "ZAR EGP NGN KES ETB AED SAR QAR".split()
    assert_same_rows(
        run("home_currency_returns", **ZAR_ASSET_TABLES),
        [
            ("A", currency, day("06-20"), *expected.get(currency, (None, None)))
            for currency in home_currencies
        ],
    )


def test_return_outliers(run):
    baseline = [1, -1] * 15
    history = make_bars_from_returns("A", [*baseline, -5]) + make_bars_from_returns(
        "MILD", [*baseline, 4]
    )
    history += make_bars_from_returns(
        "YOUNG", [*baseline[1:], 50]
    ) + make_bars_from_returns("FLAT", [0] * 30 + [50])
    stddev = math.sqrt(30 / 29)
    assert_same_rows(
        run("return_outliers", price_history=history),
        [("A", TODAY, 0.95e9 * 0.9999**15, -5, stddev, -5 / stddev)],
    )


def test_rolling_benchmark_correlation(run):
    dates = ("03-01", "03-31", "04-01", "06-29", "06-30")
    history = make_dated_bars("SPY", dict(zip(dates, (100, 110, 132, 171.6, 188.76))))
    history += make_dated_bars("A", dict(zip(dates, (100, 110, 143, 171.6, 240.24))))
    assert_same_rows(
        run("rolling_benchmark_correlation", price_history=history),
        [
            ("A", day("03-31"), 1, None),
            ("A", day("04-01"), 2, 1),
            ("A", day("06-29"), 3, 0.5),
            ("A", day("06-30"), 3, -1),
        ],
    )


def test_check_currency_impact(run):
    history = make_dated_bars(
        "A", {"05-01": 1, "06-08": 1, "06-09": 1}
    ) + make_dated_bars("A", {"06-09": 2})
    rows = run(
        "check_currency_impact",
        asset_registry=[asset("A", currency="ZAR")],
        price_history=history + make_dated_bars("B", {"06-30": 1}),
        exchange_rates=[stored_rate("ZAR", day("06-01"), 20.0)],
    )
    assert_same_rows(
        rows,
        [
            ("ZAR", day("05-01"), 1, 1, 0, None, 0, False),
            ("ZAR", day("06-01"), 3, 0, 2, 8, 1, False),
            ("USD", day("06-01"), 1, 0, 0, None, 0, True),
        ],
    )


def test_check_bar_values(run):
    history = [
        stored_bar("A", days_ago(3), 5, low=6.0, volume=-1),
        stored_bar("A", days_ago(2), 5, low=0.0, high=4.0),
        stored_bar("A", days_ago(1), -1),
        stored_bar("A", TODAY, None),
    ]
    assert_same_rows(
        run("check_bar_values", price_history=history),
        [
            ("A", "high_below_low", 1, days_ago(3), days_ago(3)),
            ("A", "negative_volume", 1, days_ago(3), days_ago(3)),
            ("A", "close_outside_range", 1, days_ago(2), days_ago(2)),
            ("A", "nonpositive_price", 2, days_ago(2), days_ago(1)),
        ],
    )


def test_bar_restatements(run):
    incoming_closes = [
        (2, 100.05),
        (1, 50.0),
        (1, 100.0),
        (0, 100.0),
        (0, 50.0),
        (0, math.nan),
    ]
    raw_bars = [
        landed_bar(n, "A", days_ago(age), close)
        for n, (age, close) in enumerate(incoming_closes)
    ]
    rows = run(
        "bar_restatements",
        price_history=make_bars_ending_today("A", [100] * 3),
        price_bars=raw_bars,
    )
    assert rows == [("A", TODAY, 100, 50, 0.5, nightly_load_time(TODAY))]


def test_value_at_risk_backtest(run):
    history = make_bars_from_returns("A", [-9, -4, -3, -2, -2, *[1] * 95, -2, -6])
    assert_same_rows(
        run("value_at_risk_backtest", price_history=history),
        [("A", days_ago(1), -2, 2, 4, False, 0), ("A", TODAY, -6, 2, 2.6, True, 0.5)],
    )


def test_watchlist_portfolio_backtest(run):
    history = make_dated_bars(
        "A", {"01-10": 5, "01-20": 10, "02-03": 20, "04-01": 7, "05-02": 14}
    )
    history += make_dated_bars("B", {"01-15": 40, "02-04": 20}) + make_dated_bars(
        "LATE", {"02-05": 1, "03-03": 4}
    )
    history += make_dated_bars("SPY", {"01-30": 50, "02-04": 55})
    registry = [asset(ticker, watchlist_id=1) for ticker in ("A", "B", "LATE")]
    assert_same_rows(
        run(
            "watchlist_portfolio_backtest",
            price_history=history,
            asset_registry=registry,
        ),
        [
            (1, day("02-03"), 2, 150, 100),
            (1, day("02-04"), 2, 125, 110),
            (1, day("03-03"), 3, 250, 110),
            (1, day("05-02"), 1, 500, 110),
        ],
    )
