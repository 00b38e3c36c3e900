"""Anomaly scoring to detect feed errors in stored bars.

Baselines are estimated per ticker for the market-adjusted daily return, high-low range and volume,
using medians so that the errors themselves do not bias them. A bar's score is its largest deviation
from a baseline, in robust standard deviations. Deviations are not summed, because a real market
shock increases range, return and volume at the same time.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs, literal
from closebook.models.assets import with_market
from closebook.operators.groups import first_per_key_in_series
from closebook.operators.joins import join_large, lookup
from closebook.operators.series import series_window_sql
from closebook.quality.audits import BAR_RULES
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import BAR_KEY

SUSPECT_SCORE = 10.0

_MIN_PEERS = 5
_MAD_TO_STDDEV = 1.4826
# Each estimated scale is shrunk towards a prior, weighted as this many days of observations.
_PRIOR_DAYS = 10
_PRIOR_SCALES = {"own_move": 0.02, "width": 0.02, "size": 0.7}
# Tolerance on top of an asset's own scale, as a fraction of the market return.
_MARKET_SLACK = 0.25

_BY_DATE = series_window_sql(dated_by="date")
_ANY_RULE_VIOLATED = " OR ".join(f"({rule})" for rule in BAR_RULES.values())

# Deviation per anomaly type, in units of the ticker's own scale. A move that reverts the next day
# is far more likely to be an error than one that persists, and the reversal itself is not an error.
_DEVIATIONS = {
    "impossible_value": f"if({_ANY_RULE_VIOLATED}, 100, 0)",
    "missing_close": "if(close IS NULL, 20, 0)",
    "price_spike": "if(move_in * move_out < 0, least(abs(move_in), abs(move_out)), 0) / move_scale",
    "level_shift": "least(abs(move_in), abs(level - level_two_before)) / 2 / move_scale",
    "odd_open": "least(abs(ln(open) - level), abs(ln(open) - level_before)) / move_scale",
    "wide_range": "greatest(width - usual_width, 0) / width_scale",
    "odd_volume": "abs(size - usual_size) / size_scale",
}


def score_bars(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a non-negative anomaly ``score``, its main ``reason`` and a ``suspect`` flag."""
    bars = history.selectExpr(
        "*", "ln(close) AS level", "ln(high) - ln(low) AS width", "ln(volume) AS size"
    )
    features = join_large(
        bars, materialize(_compute_baselines(bars, registry)), BAR_KEY
    ).selectExpr(
        "*",
        "level - level_before - market_in AS move_in",
        "level_after - level - market_out AS move_out",
        f"hypot(own_move_scale, {_MARKET_SLACK} * peers) AS move_scale",
    )
    deviations = ", ".join(
        f"struct(double(coalesce({deviation}, 0)) AS score, {literal(reason)} AS reason)"
        for reason, deviation in _DEVIATIONS.items()
    )
    scored = features.selectExpr("*", f"greatest({deviations}) AS worst")
    return scored.selectExpr(
        *history.columns,
        "worst.*",
        f"worst.score >= {literal(SUSPECT_SCORE)} AS suspect",
    )


def _compute_baselines(bars: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute adjacent log closes, market-driven returns and robust scales per ticker and date."""
    dedup_order = "level IS NULL, ingested_at NULLS LAST, level, width, size"
    daily_bars = first_per_key_in_series(bars, BAR_KEY, dedup_order).selectExpr(
        *BAR_KEY,
        "level",
        "width",
        "size",
        f"lag(level) IGNORE NULLS OVER ({_BY_DATE}) AS level_before",
        f"lag(level, 2) IGNORE NULLS OVER ({_BY_DATE}) AS level_two_before",
        f"lead(level) IGNORE NULLS OVER ({_BY_DATE}) AS level_after",
    )
    daily_bars = daily_bars.selectExpr("*", "level - level_before AS change")
    daily_bars = materialize(with_market(daily_bars, registry))
    market_returns = daily_bars.groupBy("market", "date").agg(
        *exprs(
            f"if(count(change) >= {_MIN_PEERS}, percentile_approx(change, 0.5), 0) AS peers"
        )
    )
    daily_bars = lookup(daily_bars, materialize(market_returns), ["market", "date"])

    over_ticker = "OVER (PARTITION BY ticker)"
    market_beta = f"coalesce(median(try_divide(change, peers)) {over_ticker}, 0)"
    baselines = daily_bars.selectExpr(
        "*",
        f"least(greatest({market_beta}, -3), 3) * peers AS market_in",
        f"median(width) {over_ticker} AS usual_width",
        f"median(size) {over_ticker} AS usual_size",
    )

    def build_scale_expr(name: str, deviation: str) -> str:
        num_obs = f"count({deviation}) {over_ticker}"
        mad_scale = (
            f"coalesce({_MAD_TO_STDDEV} * median(abs({deviation})) {over_ticker}, 0)"
        )
        prior = _PRIOR_DAYS * _PRIOR_SCALES[name]
        return f"({num_obs} * {mad_scale} + {prior}) / ({num_obs} + {_PRIOR_DAYS}) AS {name}_scale"

    return baselines.selectExpr(
        *BAR_KEY,
        "level_before",
        "level_two_before",
        "level_after",
        "peers",
        "market_in",
        f"lead(market_in, 1, 0D) OVER ({_BY_DATE}) AS market_out",
        "usual_width",
        "usual_size",
        build_scale_expr("own_move", "change - market_in"),
        build_scale_expr("width", "width"),
        build_scale_expr("size", "size - usual_size"),
    )
