"""Per-asset GARCH(1, 1) volatility models, with variance targeting to the mean squared return."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from closebook.config import shuffle_partitions

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.05
_GRID = np.array([(a, b) for a in range(20) for b in range(20 - a)]) * _GRID_STEP
_NEIGHBOURS = np.array([(a, b) for a in (0, -1, 1, -2, 2) for b in (0, -1, 1, -2, 2)])
_REFINEMENTS = 4
_SERIES_BATCH_SIZE = 128


def fit_garch(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit a model per ticker and return its ``alpha``, ``beta``, loss and next-day volatility.

    ``alpha`` weights the last squared return and ``beta`` the last variance. The grid search runs a
    daily recurrence for hundreds of candidates, so it is vectorized in NumPy over ticker batches.
    """

    @pandas_udf("alpha double, beta double, loss double, next_volatility double")
    def fit(squares: pd.Series) -> pd.DataFrame:
        starts = range(0, len(squares), _SERIES_BATCH_SIZE)
        batches = (
            list(squares.iloc[start : start + _SERIES_BATCH_SIZE]) for start in starts
        )
        return pd.concat(map(_fit_series, batches), ignore_index=True)

    observations = "sort_array(collect_list(struct(price_date, return_pct * return_pct AS square)))"
    series = returns.groupBy("ticker").agg(expr(f"{observations}.square AS squares"))
    eligible = series.where(
        f"size(squares) >= {min_returns} AND array_max(squares) > 0"
    )
    # The series are small but CPU-intensive, so their partitions must not be coalesced by size.
    repartitioned = eligible.repartition(
        shuffle_partitions(returns.sparkSession), "ticker"
    )
    fitted = repartitioned.withColumn("model", fit("squares"))
    return fitted.selectExpr(
        "ticker", "bigint(size(squares)) AS return_count", "model.*"
    )


def _fit_series(series: list[np.ndarray]) -> pd.DataFrame:
    """Run a coarse grid search, then refine the grid around each series' best parameters."""
    squares = np.full((max(map(len, series)), len(series), 1), np.nan)
    for column, values in enumerate(series):
        squares[: len(values), column, 0] = values

    series_idx = np.arange(len(series))
    candidates = np.broadcast_to(_GRID, (len(series), *_GRID.shape))
    for refinement in range(1, _REFINEMENTS + 2):
        loss, variance = _evaluate(squares, candidates[..., 0], candidates[..., 1])
        best_idx = loss.argmin(axis=1)
        best_params = candidates[series_idx, best_idx]
        neighbours = best_params[:, None] + _NEIGHBOURS * _GRID_STEP / 2.5**refinement
        is_feasible = (neighbours.min(axis=2) >= 0) & (
            neighbours.sum(axis=2) <= MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible[..., None], neighbours, best_params[:, None])
    return pd.DataFrame(
        {
            "alpha": best_params[:, 0],
            "beta": best_params[:, 1],
            "loss": loss[series_idx, best_idx],
            "next_volatility": np.sqrt(variance[series_idx, best_idx]),
        }
    )


def _evaluate(
    squares: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return mean loss and final variance per series and candidate. Short series are NaN-padded."""
    mean_square = np.nanmean(squares, axis=0)
    omega = (1 - alpha - beta) * mean_square
    variance = np.ones(alpha.shape) * mean_square
    loss = np.zeros(alpha.shape)
    for square in squares:
        is_observed = ~np.isnan(square)
        np.add(loss, np.log(variance) + square / variance, out=loss, where=is_observed)
        np.copyto(variance, omega + alpha * square + beta * variance, where=is_observed)
    return loss / np.count_nonzero(~np.isnan(squares), axis=0), variance
