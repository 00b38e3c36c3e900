"""Deduplicated daily series: one positive close per ticker and date, and close-to-close returns.

The marts keep duplicate keys so that data quality checks can detect them. Analytics uses these
series instead, which have at most one row per ticker and calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame

from closebook.functions.numbers import percent_change
from closebook.functions.sql import literal
from closebook.models.staging import staged_prices
from closebook.operators.groups import first_per_key, first_per_key_in_series
from closebook.operators.series import BY_TICKER
from closebook.sources.warehouse import DAY_KEY

CLOSE_COLUMNS = ["ticker", "price_date", "close_price", "ingested_at"]

_FIRST_LOADED_ORDER = "ingested_at NULLS LAST, close_price"


def positive_closes(history: DataFrame) -> DataFrame:
    """Return the positive staged closes, including duplicates."""
    return staged_prices(history).select(CLOSE_COLUMNS).filter("close_price > 0")


def deduplicate_closes(closes: DataFrame) -> DataFrame:
    """Keep the first-loaded close per ticker and date, matching insert-only load semantics."""
    return first_per_key(closes, DAY_KEY, _FIRST_LOADED_ORDER)


def daily_closes(history: DataFrame) -> DataFrame:
    """Return one positive ``close_price`` per ticker and ``price_date``, partitioned by ticker."""
    return first_per_key_in_series(
        positive_closes(history), DAY_KEY, _FIRST_LOADED_ORDER
    )


def close_to_close_returns(closes: DataFrame) -> DataFrame:
    """Compute each close's unrounded ``return_pct`` relative to the ticker's previous close."""
    lagged = closes.selectExpr("*", f"lag(close_price) OVER ({BY_TICKER}) AS before")
    return lagged.filter("before IS NOT NULL").selectExpr(
        *DAY_KEY,
        "close_price",
        f"{percent_change('close_price', 'before')} AS return_pct",
    )


def daily_returns(history: DataFrame) -> DataFrame:
    """Compute daily close-to-close returns from the raw price table."""
    return close_to_close_returns(daily_closes(history))


def returns_since(history: DataFrame, start_date: date) -> DataFrame:
    """Compute daily returns from ``start_date`` on, shuffling only one older close per ticker."""
    closes = positive_closes(history)
    is_recent = f"price_date >= {literal(start_date)}"
    older = closes.filter(f"NOT {is_recent}")
    prior_closes = first_per_key(
        older, ["ticker"], f"price_date DESC, {_FIRST_LOADED_ORDER}"
    )
    return close_to_close_returns(
        deduplicate_closes(closes.filter(is_recent)).unionByName(prior_closes)
    )
