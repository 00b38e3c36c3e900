"""The three marts: daily performance, the executive summary, and currency impact."""

from datetime import date, datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lead

from closebook.config import (
    BASE_CURRENCY,
    MEAN_ROWS,
    PRICE_PLACES,
    RATE_PLACES,
    RETURN_HORIZON_DAYS,
    VOLATILITY_ROWS,
)
from closebook.functions.numbers import round_half_up, rounded_return, to_ticks
from closebook.functions.sql import exprs, literal
from closebook.models.assets import with_currency
from closebook.models.closes import CLOSE_COLUMNS
from closebook.models.fx import rate_timeline
from closebook.operators.groups import first_per_key, top_per_key
from closebook.operators.ordered import OrderedGroups
from closebook.operators.series import latest_with_lookback_closes
from closebook.sources import schemas
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import DAY_KEY

# Sort order within a ticker. The columns after the date are tie-breakers for duplicate keys.
BAR_ORDER = (
    "price_date",
    "ingested_at",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "volume",
    "ticker_name",
)
NEWEST_BAR_FIRST = ", ".join(f"{column} DESC NULLS FIRST" for column in BAR_ORDER)
PERFORMANCE_COLUMNS = [
    name for name in schemas.DAILY_PERFORMANCE.names if name != "is_last_of_day"
]

# Look back a full frame, since the oldest return in a volatility frame needs its previous close.
_TICKER_BARS = OrderedGroups(["ticker"], BAR_ORDER, before=VOLATILITY_ROWS, after=1)
_DAILY_RETURN = f"{rounded_return('close_price', 'prev_close_price', PRICE_PLACES)} AS daily_return_pct"


def daily_performance(staged: DataFrame, min_returns: int = 2) -> DataFrame:
    """Add the previous close, return, 7-row mean and 30-row volatility to each staged bar.

    Volatility is the sample standard deviation of the rounded returns, not annualised, and is null
    until its window frame has ``min_returns`` returns. ``is_last_of_day`` flags the bar to use for
    a date when there are duplicate keys.
    """
    metrics = _with_rolling_measures(
        _TICKER_BARS.apply(staged, _with_rolling_sums), min_returns
    )
    is_last_of_day = "NOT next_date <=> price_date AS is_last_of_day"
    return metrics.selectExpr(*PERFORMANCE_COLUMNS, is_last_of_day)


def returns_from(staged: DataFrame, start_date: date) -> DataFrame:
    """Compute daily mart returns from ``start_date``, shuffling only one older bar per ticker."""
    is_recent = f"price_date >= {literal(start_date)}"
    older = staged.filter(f"NOT {is_recent}").select(CLOSE_COLUMNS)
    newest_first = "price_date DESC, ingested_at DESC NULLS FIRST, close_price DESC"
    prior_closes = first_per_key(older, ["ticker"], newest_first)
    bars = materialize(
        staged.filter(is_recent).unionByName(prior_closes, allowMissingColumns=True)
    )
    lagged = _TICKER_BARS.apply(bars, _with_previous_close).filter(is_recent)
    return lagged.selectExpr("ticker", "ticker_name", "price_date", _DAILY_RETURN)


def _with_previous_close(bars: DataFrame, window: WindowSpec) -> DataFrame:
    return bars.withColumn("prev_close_price", lag("close_price").over(window))


def _with_rolling_sums(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous close, next date, return, and rolling sums for the mean and volatility.

    Prices and returns are summed as ticks. This is exact except for extreme spikes, so halfway
    values round correctly, and it is cheaper than a rolling standard deviation.
    """
    mean_frame = window.rowsBetween(1 - MEAN_ROWS, 0)
    volatility_frame = window.rowsBetween(1 - VOLATILITY_ROWS, 0)
    close_columns = {
        "prev_close_price": lag("close_price").over(window),
        "next_date": lead("price_date").over(window),
        "closes": count("close_price").over(mean_frame),
        "close_sum": expr(f"sum({to_ticks('close_price')})").over(mean_frame),
    }
    return_columns = {
        "returns": count("return_ticks").over(volatility_frame),
        "return_sum": F.sum("return_ticks").over(volatility_frame),
        "square_sum": expr("sum(return_ticks * return_ticks)").over(volatility_frame),
    }
    return _with_return(bars.withColumns(close_columns)).withColumns(return_columns)


def _with_return(bars: DataFrame) -> DataFrame:
    returns = bars.selectExpr("*", _DAILY_RETURN)
    return returns.selectExpr("*", f"{to_ticks('daily_return_pct')} AS return_ticks")


def _with_rolling_measures(rolling_sums: DataFrame, min_returns: int = 2) -> DataFrame:
    scale = f"1e{PRICE_PLACES}"
    mean = f"close_sum / (closes * {scale})"
    variance_numerator = "greatest(returns * square_sum - return_sum * return_sum, 0D)"
    volatility = (
        f"sqrt(try_divide({variance_numerator}, returns * (returns - 1))) / {scale}"
    )
    return rolling_sums.selectExpr(
        "*",
        f"{round_half_up(mean, PRICE_PLACES)} AS rolling_7d_avg_price",
        f"if(returns >= {min_returns}, {round_half_up(volatility, PRICE_PLACES)}, NULL)"
        " AS rolling_30d_volatility",
    )


def latest_snapshot(performance: DataFrame) -> DataFrame:
    """Return each ticker's latest bar, with returns over one bar and over 7 and 30 calendar days.

    Tickers with short or stale histories are kept. A return is null if no close is old enough.
    """
    return _select_snapshot_columns(
        latest_with_lookback_closes(
            performance.filter("is_last_of_day"), RETURN_HORIZON_DAYS
        )
    )


def _select_snapshot_columns(latest: DataFrame) -> DataFrame:
    return latest.selectExpr(
        "ticker",
        "ticker_name",
        "price_date AS latest_price_date",
        "close_price AS latest_close",
        f"{round_half_up('daily_return_pct', 2)} AS return_1d_pct",
        *(
            f"{rounded_return('close_price', f'anchor_{days}d_close', 2)} AS return_{days}d_pct"
            for days in RETURN_HORIZON_DAYS
        ),
        "rolling_7d_avg_price",
        "rolling_30d_volatility AS volatility_30d",
    )


def snapshot_from_staging(staged: DataFrame) -> DataFrame:
    """Compute ``latest_snapshot`` directly from staged bars, without building the daily mart.

    A ticker's last 31 dates cover both its 30-day lookback close and its volatility window, so no
    map task shuffles more than that. Duplicates are capped per input partition first, so that a
    heavily skewed date is never processed in full by a single task.
    """
    limit = max(VOLATILITY_ROWS, *RETURN_HORIZON_DAYS) + 1
    ranked = staged.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY ticker, task ORDER BY price_date DESC) AS age",
    )
    recent = top_per_key(
        ranked.filter(f"age <= {limit}"), [*DAY_KEY, "task"], NEWEST_BAR_FIRST, limit
    )
    return _select_snapshot_columns(
        _with_rolling_measures(_latest_rolling_sums(recent))
    )


def _latest_rolling_sums(bars: DataFrame) -> DataFrame:
    """Compute the rolling sums and lookback closes for each ticker's latest bar only."""
    newest_first = f"PARTITION BY ticker ORDER BY {NEWEST_BAR_FIRST}"
    ranked = bars.selectExpr(
        *DAY_KEY,
        "close_price",
        f"row_number() OVER ({newest_first}) AS place",
        f"lead(close_price) OVER ({newest_first}) AS prev_close_price",
        f"first(ticker_name) OVER ({newest_first} ROWS UNBOUNDED PRECEDING) AS latest_name",
        f"first(price_date) OVER ({newest_first} ROWS UNBOUNDED PRECEDING) AS latest_date",
    )
    mean_filter, volatility_filter = (
        f"FILTER (WHERE place <= {n})" for n in (MEAN_ROWS, VOLATILITY_ROWS)
    )
    aggregations = exprs(
        "min_by(close_price, place) AS close_price",
        "min_by(daily_return_pct, place) AS daily_return_pct",
        f"count(close_price) {mean_filter} AS closes",
        f"sum({to_ticks('close_price')}) {mean_filter} AS close_sum",
        f"count(return_ticks) {volatility_filter} AS returns",
        f"sum(return_ticks) {volatility_filter} AS return_sum",
        f"sum(return_ticks * return_ticks) {volatility_filter} AS square_sum",
        *(
            f"min_by(close_price, place) FILTER (WHERE price_date <= latest_date - {days})"
            f" AS anchor_{days}d_close"
            for days in RETURN_HORIZON_DAYS
        ),
    )
    group_keys = exprs(
        "ticker", "latest_name AS ticker_name", "latest_date AS price_date"
    )
    return _with_return(ranked).groupBy(*group_keys).agg(*aggregations)


def executive_summary(
    snapshot: DataFrame, registry: DataFrame, generated_at: datetime
) -> DataFrame:
    """Add each asset's currency and the build time to the snapshot. ``generated_at`` is in UTC."""
    summary = with_currency(snapshot, registry).selectExpr(
        "*",
        "currency AS price_currency",
        f"TIMESTAMP '{generated_at.isoformat()}Z' AS summary_generated_at",
    )
    return summary.select(schemas.EXECUTIVE_SUMMARY.names)


def currency_impact(
    prices: DataFrame, rates: DataFrame, registry: DataFrame
) -> DataFrame:
    """Convert staged ZAR closes to USD at the latest staged rate on or before their date.

    USD closes pass through. Closes in other currencies, or without a usable rate, get null.
    """
    zar_lookup = rate_timeline(rates.filter("quote_currency = 'ZAR'"))
    joined = zar_lookup.attach(
        with_currency(prices, registry),
        series="'ZAR'",
        on="price_date",
        columns={"zar_rate": "rate", "fx_rate_date": "rate_date"},
    )
    close, rate = (
        to_ticks(column, RATE_PLACES) for column in ("close_price", "zar_rate")
    )
    close_usd = f"try_divide({close}, {rate})"
    return joined.selectExpr(
        "ticker",
        "ticker_name",
        "price_date",
        "currency AS original_currency",
        "close_price AS original_close",
        f"""CASE currency WHEN {literal(BASE_CURRENCY)} THEN close_price
                          WHEN 'ZAR' THEN {round_half_up(close_usd, PRICE_PLACES)}
            END AS close_price_usd""",
        "zar_rate",
        "fx_rate_date",
    )
