"""Enrich rows with registry attributes by ticker. Unregistered tickers get a default value."""

from pyspark.sql import DataFrame

from closebook.config import BASE_CURRENCY
from closebook.operators.joins import lookup


def with_currency(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``currency`` that the ticker is priced in, defaulting to USD."""
    return _with_attribute(df, registry, "currency", BASE_CURRENCY)


def with_market(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ticker's ``market``, defaulting to ``unknown``."""
    return _with_attribute(df, registry, "market", "unknown")


def _with_attribute(
    df: DataFrame, registry: DataFrame, name: str, default: str
) -> DataFrame:
    return lookup(df, registry.select("ticker", name), ["ticker"], "left").fillna(
        {name: default}
    )
