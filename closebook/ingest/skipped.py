"""Warnings for data that a load skips, each with a ``subject``, ``reason`` and ``records`` count.

A subject is a registered ticker, a listed currency or ``*``, so the number of warnings stays
bounded even if a feed is broken.
"""

from datetime import date

from pyspark.sql import DataFrame

from closebook.ingest.bars import keyed_bars, rejected_bars, within_lookback
from closebook.ingest.rates import payloads_with_errors

REASONS = (
    *("no_data", "no_ticker", "unknown_ticker", "bad_date"),
    *("bad_json", "not_success", "no_rates", "bad_rate", "missing_rate"),
)


def price_warnings(
    landed: DataFrame, registry: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Report registered tickers with no bars in the lookback window, and all rejected bars."""
    received = (
        keyed_bars(within_lookback(landed, as_of, lookback_days))
        .select("ticker")
        .distinct()
    )
    missing = registry.join(received, "ticker", "anti").selectExpr(
        "ticker AS subject", "'no_data' AS reason", "0L AS records"
    )
    rejected = rejected_bars(landed, registry).selectExpr(
        "if(reason = 'bad_date', ticker, '*') AS subject", "reason"
    )
    return missing.unionByName(_count_by_reason(rejected))


def rate_warnings(parsed: DataFrame) -> DataFrame:
    """Report rejected payloads, and listed currencies missing from valid payloads."""
    missing = "filter(quotes, quote -> quote.rate IS NULL).quote_currency"
    errors = payloads_with_errors(parsed).selectExpr(
        "payload_id",
        f"explode(if(reason IS NULL, {missing}, array('*'))) AS subject",
        "coalesce(reason, 'missing_rate') AS reason",
    )
    return _count_by_reason(errors.distinct())


def _count_by_reason(errors: DataFrame) -> DataFrame:
    return (
        errors.groupBy("subject", "reason")
        .count()
        .withColumnRenamed("count", "records")
    )
