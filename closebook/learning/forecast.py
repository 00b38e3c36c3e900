"""Forecast next month's volatility with a single model trained across all assets."""

from datetime import date

from pyspark.sql import DataFrame

from closebook.config import VOLATILITY_ROWS
from closebook.functions.sql import exprs, literal
from closebook.operators.regression import fit_huber
from closebook.operators.series import series_window_sql
from closebook.sources.scratch import materialize

PERIOD_DAYS = 30
MIN_PERIOD_RETURNS = 10

# Volatilities are compared on a log scale; the offset avoids log(0) for a constant series.
_OFFSET = "0.01D"
# Cap absolute returns at this multiple of the period median so feed spikes can't dominate features.
_CAP = 5
_DAILY_DECAY = "0.9D"
_FEATURES = (
    "usual",
    *(f"{level} - usual" for level in ("late", "month", "quarter", "uncapped")),
)


def forecast_volatility(returns: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each ticker's volatility over the 30 days from ``cutoff``, using earlier returns.

    History is split into 30-day periods ending at the cutoff, and each consecutive pair forms a
    training example. The model starts from a ticker's long-run level and learns how much of a
    recent deviation persists. Huber loss limits the influence of feed spikes in the labels.

    ``baseline`` is the trailing 30-row volatility. ``actual`` is the realised volatility, computed
    from ``actual_returns`` observations, and is null while the period is still in the future.
    """
    examples = materialize(_build_training_examples(returns, cutoff))
    training = examples.filter(
        f"next_period = period + 1 AND next_period < 0 AND actual_returns >= {MIN_PERIOD_RETURNS}"
    )
    log_change = fit_huber(
        training, _FEATURES, f"ln(actual + {_OFFSET}) - usual", threshold=0.2
    )
    return examples.filter("coalesce(next_period, 0) = 0").selectExpr(
        "ticker",
        "baseline",
        f"greatest(exp(usual + {log_change}) - {_OFFSET}, 0D) AS predicted",
        "actual",
        "coalesce(actual_returns, 0) AS actual_returns",
    )


def backtest(returns: DataFrame, cutoff: date) -> DataFrame:
    """Return the forecasts at a past cutoff that have enough subsequent returns to evaluate."""
    forecasts = forecast_volatility(returns, cutoff)
    return forecasts.filter(f"actual_returns >= {MIN_PERIOD_RETURNS}").drop(
        "actual_returns"
    )


def _aggregate_periods(returns: DataFrame, cutoff: date) -> DataFrame:
    """Compute volatility and log features per ticker and period. Period 0 starts at the cutoff."""
    day_offset = f"datediff(price_date, {literal(cutoff)})"
    bucketed = returns.filter(f"{day_offset} < {PERIOD_DAYS}").selectExpr(
        "*",
        f"floor({day_offset} / {PERIOD_DAYS}) AS period",
        f"pow({_DAILY_DECAY}, -pmod({day_offset}, {PERIOD_DAYS})) AS recency",
        f"count_if({day_offset} < 0) OVER ({series_window_sql(dated_by='price_date DESC')}) AS age",
    )
    trailing_return = f"if(age BETWEEN 1 AND {VOLATILITY_ROWS}, return_pct, NULL)"
    median_abs_return = "median(abs(return_pct)) OVER (PARTITION BY ticker, period)"
    capped = bucketed.selectExpr(
        "*",
        f"stddev_samp({trailing_return}) OVER (PARTITION BY ticker) AS baseline",
        f"pow(least(abs(return_pct), {_CAP} * {median_abs_return}), 2) AS square",
    )
    return capped.groupBy("ticker", "period").agg(
        *exprs(
            "count(*) AS size",
            "max(baseline) AS baseline",
            "stddev_samp(return_pct) AS volatility",
            f"ln(sqrt(avg(square)) + {_OFFSET}) AS month",
            f"ln(sqrt(sum(square * recency) / sum(recency)) + {_OFFSET}) AS late",
            f"ln(sqrt(avg(return_pct * return_pct)) + {_OFFSET}) AS uncapped_month",
        )
    )


def _build_training_examples(returns: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and next-period volatility labels per ticker and past period."""
    period_window = series_window_sql(dated_by="period")
    examples = _aggregate_periods(returns, cutoff).selectExpr(
        "ticker",
        "period",
        "baseline",
        "late",
        "month",
        f"avg(month) OVER ({period_window} ROWS 2 PRECEDING) AS quarter",
        f"percentile(month, 0.5) OVER ({period_window}) AS usual",
        f"percentile(uncapped_month, 0.5) OVER ({period_window}) AS uncapped",
        f"sum(size) OVER ({period_window}) AS known_returns",
        f"lead(period) OVER ({period_window}) AS next_period",
        f"lead(size) OVER ({period_window}) AS actual_returns",
        f"lead(volatility) OVER ({period_window}) AS actual",
    )
    return examples.filter(f"period < 0 AND known_returns >= {VOLATILITY_ROWS}")
