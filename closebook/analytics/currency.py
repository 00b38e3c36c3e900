"""Currency conversion and FX return attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.config import BASE_CURRENCY, LISTED_CURRENCIES
from closebook.functions.numbers import percent_change
from closebook.functions.sql import array_of, exprs, literal
from closebook.models.assets import with_currency
from closebook.models.closes import daily_closes
from closebook.models.fx import DollarRates, daily_dollar_rates, rate_timeline
from closebook.operators.joins import lookup
from closebook.operators.series import (
    series_window_sql,
    latest_with_lookback_closes,
    with_rolling_measures,
)
from closebook.sources.warehouse import DAY_KEY


def rates_by_trading_day(
    prices: DataFrame, rates: DataFrame, currencies: Sequence[str] = LISTED_CURRENCIES
) -> DataFrame:
    """Look up each currency's staged rate as of every date in the staged prices."""
    dates = prices.select("price_date").distinct()
    date_spine = dates.selectExpr(
        "*", f"explode({array_of(currencies)}) AS quote_currency"
    )
    asof_rates = rate_timeline(rates).attach(
        date_spine,
        "quote_currency",
        "price_date",
        {"rate": "rate", "fx_rate_date": "rate_date"},
    )
    return asof_rates.selectExpr("*", "datediff(price_date, fx_rate_date) AS age_days")


def convert_closes_to_usd(
    closes: DataFrame, registry: DataFrame, rates: DollarRates
) -> DataFrame:
    """Convert each close to USD at its as-of rate. ``close_usd`` is null if there is no rate."""
    return rates.attach(with_currency(closes, registry)).selectExpr(
        *DAY_KEY,
        "currency",
        "close_price",
        "rate",
        "fx_rate_date",
        "close_price / rate AS close_usd",
    )


def monthly_attribution(
    history: DataFrame, registry: DataFrame, rates: DollarRates
) -> DataFrame:
    """Decompose each non-USD asset's monthly USD return into local return and currency effect."""
    foreign_assets = registry.filter(f"currency != {literal(BASE_CURRENCY)}")
    closes = daily_closes(
        lookup(history, foreign_assets.select("ticker"), ["ticker"], "semi")
    )
    month_ends = closes.groupBy(
        *exprs("ticker", "trunc(price_date, 'month') AS month_start")
    ).agg(
        *exprs(
            "max(price_date) AS end_date",
            "max_by(close_price, price_date) AS end_close",
        )
    )
    window = series_window_sql(["ticker"], "month_start")
    months = month_ends.selectExpr(
        "*",
        f"lag(end_date) OVER ({window}) AS start_date",
        f"lag(end_close) OVER ({window}) AS start_close",
    ).filter("start_date IS NOT NULL")
    months = rates.attach(
        with_currency(months, foreign_assets), on="start_date", prefix="start_"
    )
    months = rates.attach(months, on="end_date", prefix="end_")
    return months.selectExpr(
        "ticker",
        "month_start",
        "currency",
        "start_date",
        "end_date",
        f"{percent_change('end_close', 'start_close')} AS local_return_pct",
        f"{percent_change('1 / end_rate', '1 / start_rate')} AS currency_effect_pct",
        f"{percent_change('end_close / end_rate', 'start_close / start_rate')} AS usd_return_pct",
    )


def returns_in_home_currencies(
    closes: DataFrame,
    registry: DataFrame,
    rates: DollarRates,
    home_currencies: Sequence[str] = LISTED_CURRENCIES,
) -> DataFrame:
    """Compute each asset's latest close and 30-day return in each investor home currency."""

    def convert_to_home(
        df: DataFrame, close_col: str, date_col: str, output_col: str
    ) -> DataFrame:
        with_rates = rates.attach(df, "currency", date_col, prefix="asset_")
        with_rates = rates.attach(with_rates, "home_currency", date_col, prefix="home_")
        value = f"if(currency = home_currency, {close_col}, {close_col} * home_rate / asset_rate)"
        return with_rates.selectExpr(*df.columns, f"{value} AS {output_col}")

    latest = with_currency(latest_with_lookback_closes(closes, [30]), registry)
    home_prices = latest.selectExpr(
        "*", f"explode({array_of(home_currencies)}) AS home_currency"
    )
    home_prices = convert_to_home(
        home_prices, "close_price", "price_date", "home_close"
    )
    home_prices = convert_to_home(
        home_prices, "anchor_30d_close", "anchor_30d_date", "home_anchor"
    )
    return home_prices.selectExpr(
        "ticker",
        "home_currency",
        "price_date AS latest_price_date",
        "home_close",
        f"{percent_change('home_close', 'home_anchor')} AS return_30d_pct",
    )


def rate_performance(raw_rates: DataFrame) -> DataFrame:
    """Compute the daily change, rolling mean and volatility of each USD exchange rate.

    A rising rate means the quote currency is weakening.
    """
    daily_rates = daily_dollar_rates(raw_rates)
    return with_rolling_measures(
        daily_rates, series_window_sql(["quote_currency"], "rate_date"), "rate"
    ).selectExpr(
        "quote_currency",
        "rate_date",
        "rate",
        "previous AS prev_rate",
        "change_pct",
        "rolling_7_avg",
        "rolling_30_volatility",
    )
