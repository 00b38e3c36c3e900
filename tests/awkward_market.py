"""A small synthetic market dataset with a high rate of edge cases.

Prices move in coarse steps, so ties and rounding midpoints are common. The data is skewed: a third
of the stored and landed bars share one key of the benchmark. Every nullable column contains nulls.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import (
    asset,
    days_ago,
    landed_bar,
    nightly_load_time,
    payload,
    stored_bar,
    stored_rate,
)

EDGE_CASE_REGISTRY = [
    asset("SPY", currency="USD", market="west"),
    asset("TWIN", currency="ZAR", market="west", watchlist_id=1),
    asset(
        "twin", ticker_name="TWIN Ltd", currency="ZAR", market="west", watchlist_id=1
    ),
    asset("HEDGE", ticker_name=None, market="west", watchlist_id=1, charted=False),
    asset("FLAT", currency="EGP", market="west", watchlist_id=1),
    asset(
        "ÖL", ticker_name='Öl, "Söhne"', currency="MAD", market="east", watchlist_id=2
    ),
    asset("THIN", currency="NGN", watchlist_id=2),
    asset("ONCE", currency="ZAR", market="east", watchlist_id=2),
    asset("NEVER", market="east", watchlist_id=3),
]


def make_edge_case_tables(seed=11):
    rng = random.Random(seed)
    return {
        "asset_registry": EDGE_CASE_REGISTRY,
        "price_history": _make_price_history(rng),
        "price_bars": _make_landed_bars(rng),
        "exchange_rates": _make_exchange_rates(rng),
        "fx_payloads": _make_fx_payloads(rng),
        "ingestion_log": _make_ingestion_log(rng),
    }


def _corrupt_row(rng, row, probability, **choices):
    return row | {
        key: rng.choice(values)
        for key, values in choices.items()
        if rng.random() < probability
    }


def _make_price_history(rng):
    days = [days_ago(age) for age in range(100, 2, -1)]
    steps = [rng.choice([-2, -1, 0, 1, 2]) for _ in days]
    random_walk = [128.0 + sum(steps[:n]) for n in range(len(days))]
    rows = [stored_bar("ONCE", days[5], 1.00005), stored_bar("GONE", days_ago(-1), 3.0)]
    for day, price in zip(days, random_walk):
        rows += [stored_bar(ticker, day, price * 2) for ticker in ("TWIN", "twin")]
        rows += [
            stored_bar("HEDGE", day, 300 - price),
            stored_bar("GONE", day, price + 40),
        ]
        closes = {
            "SPY": price,
            "FLAT": 0.1,
            "ÖL": rng.choice([1.005, 1.28, 2.00015, 2.5, 128.0]),
        }
        if rng.random() < 0.1:
            closes["THIN"] = price / 7
        for ticker, close in closes.items():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                spikes = [] if ticker == "FLAT" else [close * 100]
                bad_closes = [None, 0.0, -1.5, 0.00004, *spikes]
                row = _corrupt_row(
                    rng,
                    stored_bar(ticker, day, close),
                    0.08,
                    ticker_name=[None, "", "Renamed"],
                    close=bad_closes,
                    open=[None, 0.0],
                    high=[None, close / 2],
                    low=[None],
                    volume=[None, 0, -5, 7],
                    ingested_at=[
                        None,
                        nightly_load_time(days_ago(1)),
                        datetime(2025, 6, 1),
                    ],
                )
                rows.append(row)
    rows += [
        stored_bar("TWIN", days_ago(age), 256.0 + age % 3) for age in range(101, 125)
    ]
    hot_key_rows = [
        stored_bar("SPY", days[50], rng.choice([120.0, 120.0, 121.5]))
        for _ in rows[::2]
    ]
    return rows + hot_key_rows


def _make_landed_bars(rng):
    rows = []
    tickers = ["SPY", "TWIN", "twin", "HEDGE", "ÖL", "THIN", "FLAT"]
    for bar_id in range(600):
        ticker, age = (
            (rng.choice(tickers), rng.randrange(-1, 12)) if bar_id % 3 else ("SPY", 2)
        )
        if bar_id % 50 == 1:
            ticker, age = "ONCE", rng.choice([364, 365])
        delivery_id = rng.randrange(8)
        bar = landed_bar(
            bar_id,
            ticker,
            days_ago(age),
            rng.choice([100.0, 100.0, 100.005, 100.02, 130.0]),
            delivery_id=delivery_id,
            fetched_at=nightly_load_time(days_ago(delivery_id // 2 * 2)),
        )
        row = _corrupt_row(
            rng,
            bar,
            0.08,
            ticker=[None, "spy", " SPY", "GONE", ""],
            ts=[None, "", "2025-02-30", "2025-6-1T00:00", "0000-01-01", "2025-06-25"],
            close=[None, math.nan, math.inf, 0.0, -3.0],
            open=[None, math.nan, -math.inf],
            volume=[None, math.nan, math.inf, 0.9, -12.9, 0.0],
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 30 if bar_id == 300 else 1])
    return rows


def _make_exchange_rates(rng):
    rows = []
    for age in range(5, 80):
        for quote, rates in (
            ("ZAR", [16.0, 18.1234565]),
            ("EGP", [50.0]),
            ("AED", [3.6, 3.7]),
        ):
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                row = _corrupt_row(
                    rng,
                    stored_rate(quote, days_ago(age), rng.choice(rates)),
                    0.1,
                    base_currency=["EUR"],
                    quote_currency=["zar", "USD"],
                    rate=[0.0, -1.0, 0.0000004],
                    ingested_at=[None, nightly_load_time(days_ago(0))],
                )
                rows.append(row)
    return rows


def _make_fx_payloads(rng):
    rows = []
    for payload_id in range(80):
        rates = {
            "ZAR": 17 + payload_id / 8,
            "EGP": "5.1e1",
            "KES": 0,
            "zar": "x",
            "EUR": [1],
        }
        rates = _corrupt_row(
            rng, rates, 0.15, ZAR=[None, "", "1,5", {"mid": 1}, True, "NaN", "1e999"]
        )
        response = {"rates": rates, "result": "success"}
        bad_rates = [None, [], 5, {}, "{}"]
        response = _corrupt_row(
            rng, response, 0.1, result=[None, "Success", 1], rates=bad_rates
        )
        body = json.dumps(response)
        row = payload(payload_id, days_ago(rng.randrange(8)), body)
        bad_bodies = [
            None,
            "",
            body[:-1],
            f"[{body}]",
            body + "}",
            body + body,
            "<html>",
            "null",
        ]
        rows += [_corrupt_row(rng, row, 0.25, body=bad_bodies)] * rng.choice([1, 1, 2])
    return [*rows, payload(99, days_ago(9), "<html>")]


def _make_ingestion_log(rng):
    rows = []
    for run in range(400):
        # On 2025-03-09, daylight saving time skips 02:00-03:00 in the session time zone.
        day = rng.choice(
            [date(2025, 3, 9), days_ago(-1), *(days_ago(n) for n in range(1, 36))]
        )
        started_at = nightly_load_time(day) - timedelta(
            minutes=rng.choice([0, 0, 1, 1230])
        )
        row = {
            "run_id": f"run-{run:03}",
            "watchlist_id": rng.choice([1, 1, 1, 2, 3]),
            "source": rng.choice(["prices", "prices", "fx"]),
            "status": rng.choice(["success", "error"]),
            "records_loaded": rng.choice([0, 4, 8, 8, 16, 500]),
            "error_message": rng.choice([None, "", f"made-up failure\nof run {run}"]),
            "started_at": started_at,
            "completed_at": started_at
            + timedelta(seconds=rng.choice([-1, 0, 2.5, 3600])),
        }
        nullable = ("source", "records_loaded", "started_at", "completed_at")
        rows.append(
            _corrupt_row(
                rng, row, 0.05, status=[None, "Error"], **{c: [None] for c in nullable}
            )
        )
    return rows
