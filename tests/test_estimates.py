"""Test approximate and ML queries against brute-force results or their stated accuracy bounds."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from closebook.analytics.queries import approx_return_quantiles
from closebook.learning import queries
from closebook.learning.bar_scores import score_bars
from closebook.learning.forecast import forecast_volatility
from closebook.learning.garch import fit_garch
from closebook.models.closes import daily_returns
from closebook.monitoring.queries import approx_distinct_bars
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    asset,
    days_ago,
    make_df,
    run_spec,
    stored_bar,
)


def run_spec_as_pandas(name, data_dir):
    columns, rows = run_spec(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    approx_rows = sorted(approx_distinct_bars(spark, data_dir).collect())
    exact_rows = sorted(run_spec("exact_distinct_bars", data_dir)[1])
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_quantiles_are_within_rank_error_bounds(spark, data_dir):
    returns_pdf = run_spec_as_pandas("market_returns", data_dir)
    groups = returns_pdf.groupby(
        ["market", returns_pdf.price_date.map(lambda day: day.replace(day=1))]
    )
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for market, month, count, *quantiles in estimates:
        values = sorted(groups.get_group((market, month)).return_pct)
        assert count == len(values)
        for probability, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count + 1), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_risk_groups_are_compact_clusters_ordered_by_risk(spark, large_dir):
    result_df = queries.asset_risk_groups(spark, large_dir)
    assert_matches_spec(result_df.drop("risk_group"), "risk_traits", large_dir)
    assets_pdf = result_df.toPandas()
    features = assets_pdf[["typical_move", "correlation"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(assets_pdf.risk_group).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.typical_move.is_monotonic_increasing
    )
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[assets_pdf.index, assets_pdf.risk_group - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * scaled_features.size


def test_risk_groups_handle_fewer_assets_than_clusters(spark, awkward_dir):
    result_df = queries.asset_risk_groups(spark, awkward_dir)
    assert_matches_spec(result_df.drop("risk_group"), "risk_traits", awkward_dir)
    groups = {row.ticker: row.risk_group for row in result_df.collect()}
    assert groups["TWIN"] == groups["twin"] < groups["ÖL"] == len(set(groups.values()))


def test_forecast_beats_trailing_volatility_baseline_on_holdout(spark, large_dir):
    result_df = queries.volatility_forecast(spark, large_dir)
    assert_matches_spec(result_df.drop("predicted"), "volatility_outcomes", large_dir)
    log_volatility = np.log(result_df.drop("ticker").toPandas() + 0.01)
    mae = log_volatility.sub(log_volatility.actual, axis=0).abs().mean(skipna=False)
    assert mae.predicted <= 0.97 * mae.baseline


def test_forecast_has_no_lookahead_bias(spark, data_dir):
    cutoff = date(2025, 5, 15)
    history_df = InputFolder(spark, data_dir).price_history
    with_future, without_future = (
        forecast_volatility(daily_returns(df), cutoff)
        .select("ticker", "predicted")
        .collect()
        for df in (history_df, history_df.where(col("date") < cutoff))
    )
    assert_same_rows(with_future, without_future)
    assert without_future and all(
        0 <= row.predicted < math.inf for row in without_future
    )


def garch_loss(returns, alpha, beta):
    long_run_variance = variance = np.mean(np.square(returns))
    loss = 0
    for value in returns:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_garch_fits_are_at_least_as_good_as_grid_search(spark, sample_dir):
    returns_pdf = run_spec_as_pandas("daily_returns", sample_dir).sort_values(
        "price_date"
    )
    series = returns_pdf.groupby("ticker").return_pct.apply(list)
    fits = queries.garch_volatility(spark, sample_dir).collect()
    eligible_tickers = {
        ticker
        for ticker, values in series.items()
        if len(values) >= 100 and any(values)
    }
    assert {fit.ticker for fit in fits} == eligible_tickers
    grid = np.array([(a, b) for a in range(20) for b in range(20) if a + b < 20]).T / 20
    for fit in fits:
        values = series[fit.ticker]
        assert fit.return_count == len(values)
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        recomputed = garch_loss(values, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_volatility) == pytest.approx(recomputed)
        assert fit.loss <= garch_loss(values, *grid)[0].min() + 1e-9


def test_garch_recovers_parameters_of_simulated_series(spark):
    variance = 1.0
    rows = [("FLAT", days_ago(age), 0.0) for age in range(200)]
    for step, shock in enumerate(np.random.default_rng(1).standard_normal(6000)):
        rows.append(("A", days_ago(6000 - step), shock * math.sqrt(variance)))
        variance = 0.1 + 0.17 * rows[-1][2] ** 2 + 0.73 * variance
    returns_df = make_df(
        spark, "ticker string, price_date date, return_pct double", rows
    )
    (fit,) = fit_garch(returns_df).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.17, 0.73), abs=0.04)


def test_only_injected_errors_are_flagged_despite_market_crash(spark):
    rng = np.random.default_rng(2)
    market_log_prices = np.cumsum(rng.normal(0, 0.01, 120))
    market_log_prices[60] -= 0.25
    bars = {}
    for ticker_id in range(20):
        closes = 100 * np.exp(market_log_prices + np.cumsum(rng.normal(0, 0.004, 120)))
        for step, close in enumerate(closes):
            volume = int(rng.uniform(5e3, 2e4))
            overrides = {"high": close * 1.01, "low": close * 0.99, "volume": volume}
            bars[ticker_id, step] = stored_bar(
                f"T{ticker_id}", days_ago(120 - step), close, **overrides
            )

    def scale_prices(key, factor):
        return {column: bars[key][column] * factor for column in schemas.PRICES}

    # Synthetic feed errors to inject.
    injected_errors = {
        (0, 10): ("price_spike", scale_prices((0, 10), 100)),
        (1, 20): ("price_spike", scale_prices((1, 20), 0.8)),
        (2, 30): ("impossible_value", {"high": 1.0}),
        (3, 40): ("missing_close", {"close": None}),
        (4, 50): ("odd_volume", {"volume": 10**10}),
        (5, 70): ("wide_range", {"high": 900.0}),
    }
    rows = [bar | injected_errors.get(key, (None, {}))[1] for key, bar in bars.items()]
    registry_df = make_df(
        spark, schemas.ASSET_REGISTRY, [asset(f"T{n}", market="m") for n in range(20)]
    )
    flagged_df = score_bars(
        make_df(spark, schemas.PRICE_HISTORY, rows), registry_df
    ).where("suspect")
    assert_same_rows(
        flagged_df.select("ticker", "date", "reason").collect(),
        [
            (bars[key]["ticker"], bars[key]["date"], reason)
            for key, (reason, _) in injected_errors.items()
        ],
    )


def test_every_price_history_row_is_scored(spark, awkward_dir, tight_limits):
    scored_rows = queries.bad_bar_scores(spark, awkward_dir).collect()
    assert all(0 <= row.score < math.inf and row.reason for row in scored_rows)
    history_df = InputFolder(spark, awkward_dir).price_history
    assert_same_rows([row[:-3] for row in scored_rows], history_df.collect())
