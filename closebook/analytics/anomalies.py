"""Rule-based anomaly detection for closing prices and returns."""

from pyspark.sql import DataFrame

from closebook.config import VOLATILITY_ROWS
from closebook.functions.numbers import to_ticks
from closebook.functions.sql import exprs, literal
from closebook.operators.series import BY_TICKER
from closebook.sources.warehouse import DAY_KEY

MIN_STALE_CLOSES = 5
OUTLIER_SCORE = 4.0
MIN_VOLATILITY = 0.0001


def detect_price_unit_errors(closes: DataFrame) -> DataFrame:
    """Find closes 50 to 200 times above or below both neighbours, suggesting a cents/unit error."""

    def is_about_100x(large: str, small: str) -> str:
        return f"{to_ticks(large)} BETWEEN 50 * {to_ticks(small)} AND 200 * {to_ticks(small)}"

    neighbour_cols = ("prev_close", "next_close")
    too_high = " AND ".join(
        is_about_100x("close_price", column) for column in neighbour_cols
    )
    too_low = " AND ".join(
        is_about_100x(column, "close_price") for column in neighbour_cols
    )
    flagged = closes.selectExpr(
        *DAY_KEY,
        f"lag(close_price) OVER ({BY_TICKER}) AS prev_close",
        "close_price",
        f"lead(close_price) OVER ({BY_TICKER}) AS next_close",
    ).selectExpr(
        "*",
        f"CASE WHEN {too_high} THEN 'too_high' WHEN {too_low} THEN 'too_low' END AS direction",
    )
    return flagged.filter("direction IS NOT NULL").selectExpr(
        "*",
        "if(direction = 'too_high', close_price / 100, close_price * 100) AS suggested_close",
    )


def detect_stale_price_runs(
    closes: DataFrame, min_closes: int = MIN_STALE_CLOSES
) -> DataFrame:
    """Find runs of identical closes across trading days. A stale feed understates risk."""
    flagged = closes.selectExpr(
        "*", f"close_price != lag(close_price) OVER ({BY_TICKER}) AS moved"
    )
    with_run_id = flagged.selectExpr(
        "*", f"count_if(moved) OVER ({BY_TICKER}) AS stretch"
    )
    runs = with_run_id.groupBy("ticker", "stretch", "close_price").agg(
        *exprs(
            "min(price_date) AS first_date",
            "max(price_date) AS last_date",
            "count(*) AS closes",
        )
    )
    return runs.filter(f"closes >= {min_closes}").drop("stretch")


def detect_return_outliers(
    returns: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Find returns whose magnitude exceeds ``threshold`` times the stddev of the previous 30."""
    prior_window = (
        f"{BY_TICKER} ROWS BETWEEN {VOLATILITY_ROWS} PRECEDING AND 1 PRECEDING"
    )
    with_volatility = returns.selectExpr(
        "*",
        f"stddev_samp(return_pct) OVER ({prior_window}) AS prior_volatility",
        f"row_number() OVER ({BY_TICKER}) AS position",
    )
    scored = with_volatility.filter(
        f"position > {VOLATILITY_ROWS} AND prior_volatility >= {literal(MIN_VOLATILITY)}"
    ).selectExpr(
        "* EXCEPT (position)", "try_divide(return_pct, prior_volatility) AS score"
    )
    return scored.filter(f"abs(score) > {literal(threshold)}")
