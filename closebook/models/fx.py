"""As-of lookups for USD exchange rates."""

from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, lit

from closebook.config import BASE_CURRENCY
from closebook.functions.sql import literal
from closebook.models.staging import staged_rates
from closebook.operators.asof import AsOfLookup
from closebook.operators.groups import first_per_key

_FIRST_LOADED_ORDER = "ingested_at NULLS LAST, rate"
_DOLLAR_BASED = f"base_currency = {literal(BASE_CURRENCY)}"


def rate_timeline(staged: DataFrame) -> AsOfLookup:
    """Build an as-of lookup of staged USD rates by quote currency.

    Duplicate keys resolve to the first-loaded rate.
    """
    rates = staged.filter(_DOLLAR_BASED).drop("base_currency")
    return AsOfLookup(rates, "quote_currency", "rate_date", _FIRST_LOADED_ORDER)


def effective_periods(
    new_rates: DataFrame, staged: DataFrame, currency: str
) -> list[tuple[date, date | None]]:
    """Return the sorted date ranges in which a currency's new staged USD rates are in effect.

    Each range is ``(start, end)``. ``end`` is exclusive, or None if no later rate supersedes it.
    """
    rates = new_rates.withColumn("is_new", lit(True)).unionByName(
        staged.withColumn("is_new", lit(False))
    )
    pair_rates = rates.filter(
        f"{_DOLLAR_BASED} AND quote_currency = {literal(currency)}"
    )
    rate_dates = (
        pair_rates.dropna(subset="rate_date")
        .groupBy("rate_date")
        .agg(bool_or("is_new"))
    )
    boundaries = []
    for rate_date, is_new in sorted(rate_dates.collect()):
        if is_new != bool(len(boundaries) % 2):
            boundaries.append(rate_date)
    return list(zip_longest(boundaries[::2], boundaries[1::2]))


def positive_dollar_rates(rates: DataFrame) -> DataFrame:
    """Stage the raw rates and keep the positive USD-based ones, which are safe to divide by."""
    return staged_rates(rates).filter(f"{_DOLLAR_BASED} AND rate > 0")


def daily_dollar_rates(rates: DataFrame) -> DataFrame:
    """Return the first-loaded positive USD rate per quote currency and date."""
    key = ["quote_currency", "rate_date"]
    return first_per_key(positive_dollar_rates(rates), key, _FIRST_LOADED_ORDER)


class DollarRates:
    """As-of USD rate lookup built from raw rates. A zero rate falls back to an earlier one."""

    def __init__(self, rates: DataFrame):
        self._timeline = rate_timeline(positive_dollar_rates(rates))

    def attach(
        self,
        df: DataFrame,
        currency_col: str = "currency",
        on: str = "price_date",
        prefix: str = "",
    ) -> DataFrame:
        """Add the as-of ``rate`` (units per USD) and ``fx_rate_date``. The rate for USD is 1."""
        rate_col = f"{prefix}rate"
        date_col = f"{prefix}fx_rate_date"
        usd = literal(BASE_CURRENCY)
        joined = self._timeline.attach(
            df,
            f"nullif({currency_col}, {usd})",
            on,
            {rate_col: "rate", date_col: "rate_date"},
        )
        return joined.withColumn(
            rate_col, expr(f"if({currency_col} = {usd}, 1D, {rate_col})")
        )
