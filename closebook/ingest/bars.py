"""Cast, validate and deduplicate landed price bars.

A bar is valid if its ticker exactly matches a registry entry and its timestamp starts with a valid
date. Missing or invalid numbers never cause a rejection; staging decides what is usable.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from closebook.functions.dates import extract_local_date
from closebook.functions.numbers import finite_or_null, truncate_to_bigint
from closebook.functions.sql import evaluate_once
from closebook.operators.groups import first_per_key
from closebook.operators.joins import lookup
from closebook.sources.schemas import PRICES
from closebook.sources.warehouse import BAR_KEY

FIRST_FETCHED_ORDER = "fetched_at, bar_id"
LAST_FETCHED_ORDER = "fetched_at DESC, bar_id DESC"
BAR_COLUMNS = [
    "bar_id",
    "ticker",
    "ticker_name",
    "date",
    *PRICES,
    "volume",
    "fetched_at",
]


def cast_bars(landed: DataFrame) -> DataFrame:
    """Extract the trading date, set non-finite prices to null and truncate volume to bigint."""
    return landed.selectExpr(
        "bar_id",
        "delivery_id",
        "ticker",
        f"{evaluate_once(extract_local_date('ts'))} AS date",
        *(f"{finite_or_null(price)} AS {price}" for price in PRICES),
        f"{truncate_to_bigint('volume')} AS volume",
        "fetched_at",
    )


def keyed_bars(landed: DataFrame) -> DataFrame:
    """Return typed bars with a non-null ticker and date, including unregistered tickers."""
    return cast_bars(landed).filter("ticker IS NOT NULL AND date IS NOT NULL")


def within_lookback(landed: DataFrame, as_of: date, days: int) -> DataFrame:
    """Filter landed bars to the ``days`` calendar days up to and including ``as_of``.

    ISO dates sort lexicographically, so the filter compares raw strings, which allows predicate
    pushdown to the Parquet scan.
    """
    end = as_of + timedelta(1)
    return landed.filter(f"ts >= '{end - timedelta(days)}' AND ts < '{end}'")


def filter_registered(
    bars: DataFrame, registry: DataFrame, *attributes: str
) -> DataFrame:
    """Filter bars to registered tickers and add the given registry columns."""
    return lookup(bars, registry.select("ticker", *attributes), ["ticker"])


def valid_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Deduplicate keyed bars across deliveries, keep registered tickers and add ``ticker_name``."""
    deduplicated = bars.drop("delivery_id").distinct()
    return filter_registered(deduplicated, registry, "ticker_name").select(BAR_COLUMNS)


def deduplicate_bars(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the first-fetched keyed bar per registered ticker and date, and add ``ticker_name``.

    Deliveries overlap heavily, so the bars are deduplicated before the registry join.
    """
    return filter_registered(
        first_per_key(bars, BAR_KEY, FIRST_FETCHED_ORDER), registry, "ticker_name"
    )


def with_reject_reason(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each bar's first validation failure, or null if it is valid."""
    flagged = lookup(
        landed, registry.selectExpr("ticker", "true AS _listed"), ["ticker"], "left"
    )
    return flagged.selectExpr(
        *landed.columns,
        f"""CASE WHEN ticker IS NULL THEN 'no_ticker'
                 WHEN _listed IS NULL THEN 'unknown_ticker'
                 WHEN {extract_local_date("ts")} IS NULL THEN 'bad_date' END AS reason""",
    )


def rejected_bars(landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct invalid bars with their reject reasons."""
    keys = landed.select("bar_id", "delivery_id", "ticker", "ts")
    return with_reject_reason(keys, registry).filter("reason IS NOT NULL").distinct()
