"""Staging models: rename, round and filter raw rows. Duplicates are kept for the quality checks."""

from pyspark.sql import DataFrame

from closebook.config import PRICE_PLACES, RATE_PLACES
from closebook.functions.numbers import round_half_up
from closebook.sources.schemas import PRICES

# Returns require a close price, and a bar without volume is a placeholder, not a trading day.
VALID_BAR_CONDITION = "close IS NOT NULL AND volume > 0"
PRICE_COLUMNS = (
    "ticker",
    "ticker_name",
    "date AS price_date",
    *(f"{round_half_up(price, PRICE_PLACES)} AS {price}_price" for price in PRICES),
    "volume",
    "ingested_at",
)

VALID_RATE_CONDITION = "rate IS NOT NULL"
RATE_COLUMNS = (
    "base_currency",
    "quote_currency",
    f"{round_half_up('rate', RATE_PLACES)} AS rate",
    "rate_date",
    "ingested_at",
)


def staged_prices(history: DataFrame) -> DataFrame:
    """Return valid bars with prices rounded to four decimal places."""
    return history.filter(VALID_BAR_CONDITION).selectExpr(*PRICE_COLUMNS)


def staged_rates(rates: DataFrame) -> DataFrame:
    """Return non-null rates rounded to six decimal places."""
    return rates.filter(VALID_RATE_CONDITION).selectExpr(*RATE_COLUMNS)
