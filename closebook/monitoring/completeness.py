"""Freshness, completeness and timeliness checks for stored prices and rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.config import DAILY_LOOKBACK_DAYS, LISTED_CURRENCIES
from closebook.functions.numbers import percent_change
from closebook.functions.sql import array_of, exprs, literal
from closebook.models.assets import with_market
from closebook.models.fx import daily_dollar_rates
from closebook.models.staging import VALID_BAR_CONDITION
from closebook.operators.joins import lookup
from closebook.operators.series import series_window_sql
from closebook.sources.scratch import materialize


def freshness(history: DataFrame, registry: DataFrame, as_of: date) -> DataFrame:
    """Report each ticker's last valid bar date, marked ``stale`` if outside the daily lookback."""
    latest = (
        history.filter(VALID_BAR_CONDITION)
        .groupBy("ticker")
        .agg(
            *exprs(
                "max(date) AS last_price_date", "max(ingested_at) AS last_ingested_at"
            )
        )
    )
    days_behind = f"datediff({literal(as_of)}, last_price_date)"
    registered = registry.selectExpr("ticker", "true AS listed")
    return latest.join(registered, "ticker", "full").selectExpr(
        *latest.columns,
        f"{days_behind} AS days_behind",
        f"""CASE WHEN listed IS NULL THEN 'unregistered'
                 WHEN last_price_date IS NULL THEN 'never_loaded'
                 WHEN {days_behind} >= {DAILY_LOOKBACK_DAYS} THEN 'stale'
                 ELSE 'fresh' END AS status""",
    )


def history_gaps(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days missing within each ticker's stored history.

    Only the endpoints of each candidate gap are joined to the market calendar, which avoids a
    cross join of tickers and days.
    """
    markets = registry.filter("market IS NOT NULL").select("ticker", "market")
    series = history.groupBy("ticker").agg(
        expr("sort_array(collect_set(date)) AS dates")
    )
    series = materialize(series.join(markets, "ticker"))
    date_pairs = series.selectExpr(
        "ticker",
        "market",
        "dates[0] AS first_date",
        "inline(arrays_zip(dates, slice(dates, 2, size(dates)))) AS (date, next_date)",
    )
    calendar = materialize(_market_calendar(date_pairs))
    starts = calendar.selectExpr(
        "market", "date", "trading_days_through", "next_trading_day"
    )
    ends = calendar.selectExpr(
        "market", "date AS next_date", "trading_days_before", "previous_trading_day"
    )
    candidates = lookup(
        date_pairs.filter("datediff(next_date, date) > 1"), starts, ["market", "date"]
    )
    segments = (
        lookup(candidates, ends, ["market", "next_date"])
        .selectExpr("*", "trading_days_before - trading_days_through AS missing")
        .filter("missing > 0")
    )
    # A bar on a non-trading day does not end a gap: merge segments with no trading-day bar between.
    gap_id = f"trading_days_before - sum(missing) OVER ({series_window_sql(dated_by='date')})"
    gaps = segments.selectExpr("*", f"{gap_id} AS kept").groupBy(
        "ticker", "market", "kept"
    )
    return gaps.agg(
        *exprs(
            "min(next_trading_day) AS gap_start",
            "max(previous_trading_day) AS gap_end",
            "sum(missing) AS missing_days",
        )
    ).drop("kept")


def _market_calendar(date_pairs: DataFrame) -> DataFrame:
    """Return running trading-day counts and adjacent trading days per market and stored date.

    A market trades on a date if more than half of the tickers whose history spans it have a bar.
    """
    days = date_pairs.groupBy("market", "date").agg(
        *exprs(
            "count(*) AS present",
            "count_if(date = first_date) AS starting",
            "count_if(next_date IS NULL) AS ending",
        )
    )
    window = series_window_sql(["market"], "date")
    active_count = f"sum(starting - ending) OVER ({window}) + ending"
    days = days.selectExpr(
        "market", "date", f"if(2 * present > {active_count}, date, NULL) AS traded"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return days.selectExpr(
        "market",
        "date",
        f"count(traded) OVER ({window}) AS trading_days_through",
        f"count(traded) OVER ({window} {preceding_frame}) AS trading_days_before",
        f"max(traded) OVER ({window} {preceding_frame}) AS previous_trading_day",
        f"min(traded) OVER ({window} DESC {preceding_frame}) AS next_trading_day",
    )


def rate_gaps(
    raw_rates: DataFrame, as_of: date, currencies: Sequence[str] = LISTED_CURRENCIES
) -> DataFrame:
    """Find date ranges with no valid USD rate, from each currency's first rate through ``as_of``.

    Rates cannot be backfilled, so conversions on those days use ``stale_rate`` permanently.
    ``drift_pct`` is the percent change from it to the next rate, or null while the gap is open.
    """
    as_of_sql = literal(as_of)
    rates = daily_dollar_rates(raw_rates).filter(
        f"array_contains({array_of(currencies)}, quote_currency) AND rate_date <= {as_of_sql}"
    )
    window = series_window_sql(["quote_currency"], "rate_date")
    intervals = rates.selectExpr(
        "*",
        f"coalesce(date_sub(lead(rate_date) OVER ({window}), 1), {as_of_sql}) AS gap_end",
        f"lead(rate) OVER ({window}) AS next_rate",
    )
    return intervals.filter("gap_end > rate_date").selectExpr(
        "quote_currency",
        "date_add(rate_date, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, rate_date) AS missing_days",
        "rate AS stale_rate",
        f"{percent_change('next_rate', 'rate')} AS drift_pct",
    )


def arrival_delays(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distribution of days between a bar's date and its first ingestion, per market."""
    arrivals = (
        history.filter("ingested_at IS NOT NULL")
        .groupBy("ticker", "date")
        .agg(expr("datediff(date(min(ingested_at)), date) AS delay_days"))
    )
    delays = with_market(arrivals, registry).groupBy("market", "delay_days").count()
    return delays.selectExpr(
        "market",
        "delay_days",
        "count AS bars",
        "sum(count) OVER (PARTITION BY market ORDER BY delay_days)"
        " / sum(count) OVER (PARTITION BY market) AS cumulative_share",
        f"delay_days BETWEEN 0 AND {DAILY_LOOKBACK_DAYS - 1} AS within_lookback",
    )
