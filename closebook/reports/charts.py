"""One function per chart. ``snapshot`` is the executive summary, or ``marts.latest_snapshot``."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from closebook.config import BENCHMARK, CHART_DAYS, FX_TREND_DAYS
from closebook.functions.dates import since
from closebook.functions.numbers import round_half_up, to_ticks
from closebook.functions.sql import exprs, literal
from closebook.functions.stats import has_distinct_values
from closebook.models.closes import CLOSE_COLUMNS
from closebook.operators.groups import first_per_key
from closebook.operators.joins import lookup
from closebook.operators.ranking import number_rows, sort_result, sort_with_ties
from closebook.sources.scratch import materialize


def market_overview(snapshot: DataFrame) -> DataFrame:
    """Return each asset's latest price, returns and volatility, by one-day return descending."""
    overview = snapshot.selectExpr(
        "ticker_name AS asset",
        "ticker",
        "latest_close AS latest_price",
        "return_1d_pct",
        "return_7d_pct",
        "return_30d_pct",
        "volatility_30d",
        "latest_price_date AS as_of",
    )
    return sort_result(overview, desc_nulls_last("return_1d_pct"), "ticker")


def indexed_prices(
    prices: DataFrame, registry: DataFrame, as_of: date, days: int = CHART_DAYS
) -> DataFrame:
    """Rebase each charted asset's staged closes to 100 at its first close in the period."""
    charted = registry.filter("charted").select("ticker")
    closes = lookup(
        prices.filter(since("price_date", as_of, days)), charted, ["ticker"], "semi"
    )
    closes = materialize(closes.select("ticker_name", *CLOSE_COLUMNS))
    baselines = first_per_key(
        closes, ["ticker"], "price_date, ingested_at NULLS LAST, close_price"
    )
    joined = lookup(
        closes, baselines.selectExpr("ticker", "close_price AS start"), ["ticker"]
    )
    index = round_half_up(
        f"try_divide({to_ticks('close_price')} * 100, {to_ticks('start')})", 2
    )
    indexed = joined.selectExpr(
        "price_date", "ticker_name AS asset", f"{index} AS indexed_price"
    )
    return sort_with_ties(
        indexed, "price_date", asc_nulls_last("asset"), "indexed_price"
    )


def fx_trend(rates: DataFrame, as_of: date, days: int = FX_TREND_DAYS) -> DataFrame:
    """Return recent staged rates for each quote currency, regardless of base currency."""
    recent = rates.filter(since("rate_date", as_of, days))
    trend = recent.selectExpr(
        "rate_date", "quote_currency AS currency", "rate AS usd_rate"
    )
    return sort_with_ties(trend, "rate_date", "currency", "usd_rate")


def volatility_ranking(snapshot: DataFrame) -> DataFrame:
    """Return assets with a non-null volatility, sorted by volatility descending."""
    ranked = snapshot.filter("volatility_30d IS NOT NULL").selectExpr(
        "ticker_name AS asset", "volatility_30d", "latest_price_date AS as_of"
    )
    return sort_result(ranked, desc("volatility_30d"), asc_nulls_last("asset"))


def return_ranking(snapshot: DataFrame) -> DataFrame:
    """Rank all assets by 30-day return, highest first."""
    returns = snapshot.selectExpr(
        "ticker", "ticker_name AS asset", "return_30d_pct", "latest_price_date AS as_of"
    )
    ranked = number_rows(
        returns, "return_rank", desc_nulls_last("return_30d_pct"), "ticker"
    )
    return ranked.orderBy("return_rank")


def benchmark_correlation(
    performance: DataFrame,
    as_of: date,
    days: int = CHART_DAYS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute the correlation of recent daily returns with the benchmark, per asset name.

    Each return is paired with every benchmark return on the same date, so duplicate keys could
    cause join fan-out. To avoid it, the benchmark is pre-aggregated to one row per date, which
    bounds its size, and each return is weighted by those aggregates.
    """
    returns = performance.filter(
        f"{since('price_date', as_of, days)} AND daily_return_pct IS NOT NULL"
    ).selectExpr(
        "ticker", "ticker_name AS asset", "price_date", "daily_return_pct AS x"
    )
    benchmark_stats = (
        returns.filter(f"ticker = {literal(benchmark)}")
        .groupBy("price_date")
        .agg(
            *exprs("count(*) AS n", "sum(x) AS y", "sum(x * x) AS yy"),
            *exprs("min(x) AS lo", "max(x) AS hi"),
        )
    )
    moments = (
        returns.filter(f"ticker != {literal(benchmark)}")
        .join(broadcast(benchmark_stats), "price_date")
        .groupBy("asset")
        .agg(
            *exprs(
                "sum(x * y) - sum(n * x) * sum(y) / sum(n) AS sxy",
                "sum(n * x * x) - sum(n * x) * sum(n * x) / sum(n) AS sxx",
                "sum(yy) - sum(y) * sum(y) / sum(n) AS syy",
                f"{has_distinct_values('x')} AND min(lo) < max(hi) AS both_vary",
            )
        )
    )
    correlation = round_half_up("try_divide(sxy, sqrt(sxx * syy))", 3)
    result = moments.selectExpr(
        "asset", f"if(both_vary, {correlation}, NULL) AS correlation"
    )
    return result.orderBy(desc_nulls_first("correlation"), asc_nulls_last("asset"))
