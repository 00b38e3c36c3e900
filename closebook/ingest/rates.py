"""Parse and validate landed JSON responses from the exchange-rate feed.

A payload is valid if it is a single JSON object whose result is ``success`` and, in its ``rates``
object, each listed currency is absent, null or a finite number (optionally quoted).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.config import BASE_CURRENCY, LISTED_CURRENCIES
from closebook.functions.json import parse_json_object
from closebook.functions.numbers import finite_or_null, is_number
from closebook.functions.sql import literal, evaluate_once
from closebook.operators.groups import first_per_key
from closebook.sources.warehouse import RATE_KEY


def parse_payloads(
    payloads: DataFrame, currencies: Sequence[str] = LISTED_CURRENCIES
) -> DataFrame:
    """Add a ``quotes`` array with one entry per listed currency, and a reject ``reason``.

    Rates are read as strings because a numeric type would drop quoted values.
    """
    rate_fields = ", ".join(f"`{currency}` string" for currency in currencies)
    document = parse_json_object("body", f"result string, rates struct<{rate_fields}>")
    # Reparse only bodies that fail the schema, to distinguish invalid JSON from malformed rates.
    result_only = parse_json_object("body", "result string")
    response = f"if(document IS NULL, {result_only}, struct(document.result AS result))"
    parsed = payloads.selectExpr("*", f"{evaluate_once(document)} AS document")
    parsed = parsed.selectExpr(
        "*", "document.rates AS rates", f"{evaluate_once(response)} AS answer"
    )

    def build_quote_struct(currency: str) -> str:
        text = f"rates.`{currency}`"
        rate = f"if({is_number(text)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
        return f"struct({literal(currency)} AS quote_currency, {text} AS text, {rate} AS rate)"

    quotes = f"array({', '.join(map(build_quote_struct, currencies))})"
    return parsed.selectExpr("*", f"{evaluate_once(quotes)} AS quotes").selectExpr(
        *payloads.columns,
        "quotes",
        """CASE WHEN answer IS NULL THEN 'bad_json'
                WHEN NOT answer.result <=> 'success' THEN 'not_success'
                WHEN rates IS NULL THEN 'no_rates'
                WHEN exists(quotes, q -> q.text IS NOT NULL AND q.rate IS NULL) THEN 'bad_rate'
           END AS reason""",
    )


def valid_payloads(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL")


def payloads_with_errors(parsed: DataFrame) -> DataFrame:
    """Return payloads that are rejected or are missing a listed currency."""
    return parsed.filter("reason IS NOT NULL OR exists(quotes, q -> q.rate IS NULL)")


def explode_rates(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads to one row per non-null rate, with the fetch date as ``rate_date``."""
    quotes = valid_payloads(parsed).selectExpr(
        "payload_id", "fetched_at", "fetch_date", "inline(quotes)"
    )
    return quotes.filter("rate IS NOT NULL").selectExpr(
        "payload_id",
        f"{literal(BASE_CURRENCY)} AS base_currency",
        "quote_currency",
        "rate",
        "fetch_date AS rate_date",
        "fetched_at",
    )


def deduplicate_rates(parsed: DataFrame) -> DataFrame:
    """Keep the first-fetched rate per currency and date."""
    return first_per_key(explode_rates(parsed), RATE_KEY, "fetched_at, payload_id")


def refused_payloads(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads with their bodies and reject reasons."""
    rejected = parsed.filter("reason IS NOT NULL")
    return rejected.select("payload_id", "fetch_date", "body", "reason").distinct()


def skipped_currencies(parsed: DataFrame) -> DataFrame:
    """Return the listed currencies that are missing or null in each valid payload."""
    quotes = valid_payloads(parsed).selectExpr(
        "payload_id", "fetch_date", "inline(quotes)"
    )
    return quotes.filter("rate IS NULL").drop("text", "rate").distinct()
