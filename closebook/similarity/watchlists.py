"""Compute a correlation matrix for each watchlist."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebook.operators.tiles import map_tiles
from closebook.similarity.profiles import align_to_date_axis
from closebook.sources.scratch import materialize

_SCHEMA = (
    "watchlist_id bigint, ticker_a string, ticker_b string,"
    " shared_days bigint, covariance double, correlation double"
)
_MIN_SPREAD = 1e-3


def correlation_matrices(
    series: DataFrame, registry: DataFrame, block_rows: int = 256
) -> DataFrame:
    """Compute pairwise return covariance and correlation per watchlist, over overlapping days.

    The output has one row per pair, so it is quadratic in watchlist size. No intermediate result
    is larger: series are shuffled as whole arrays rather than joined by date, and large watchlists
    are split across tasks.
    """
    members = registry.where("watchlist_id IS NOT NULL").select(
        "ticker", "watchlist_id"
    )
    member_series = materialize(series.join(members, "ticker"))
    return map_tiles(
        member_series, ["watchlist_id"], "ticker", block_rows, _correlate, _SCHEMA
    )


def _correlate(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    axis = np.unique(np.concatenate([*left["days"], *right["days"]]))
    x, y = (
        align_to_date_axis(side["days"], side["returns"], axis)
        for side in (left, right)
    )
    overlaps = np.isfinite(x).astype(float) @ np.isfinite(y).T
    i, j = np.nonzero(np.triu(overlaps, 1) if left is right else overlaps)
    n = overlaps[i, j]
    sxy, sxx, syy = _central_sums(x, y, i, j, n)
    first = left["ticker"].to_numpy()[i]
    second = right["ticker"].to_numpy()[j]
    # 0 / 0 gives NaN, which is converted to null in Spark.
    with np.errstate(invalid="ignore"):
        return pd.DataFrame(
            {
                "watchlist_id": left["watchlist_id"].iat[0],
                "ticker_a": np.minimum(first, second),
                "ticker_b": np.maximum(first, second),
                "shared_days": n.astype(np.int64),
                "covariance": sxy / (n - 1),
                "correlation": sxy / np.sqrt(sxx * syy),
            }
        )


def _central_sums(
    x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return centred xy, xx and yy sums of ``x[i]`` and ``y[j]`` over their ``n`` overlapping days.

    Matrix products compute these for a whole tile at once, but suffer catastrophic cancellation
    when a series is nearly constant over the overlap. Those pairs are recomputed from deviations.
    """
    has_x, has_y = np.isfinite(x), np.isfinite(y)
    a, b = np.nan_to_num(x), np.nan_to_num(y)
    sum_x, sum_y, sum_xy, sum_xx, sum_yy = (
        (p @ q.T)[i, j]
        for p, q in ((a, has_y), (has_x, b), (a, b), (a * a, has_y), (has_x, b * b))
    )
    sums = (
        np.array([sum_xy, sum_xx, sum_yy])
        - np.array([sum_x * sum_y, sum_x**2, sum_y**2]) / n
    )
    is_unstable = (sums[1] < _MIN_SPREAD * sum_xx) | (sums[2] < _MIN_SPREAD * sum_yy)
    overlap = has_x[i[is_unstable]] & has_y[j[is_unstable]]
    dx = _deviations(x[i[is_unstable]], overlap)
    dy = _deviations(y[j[is_unstable]], overlap)
    sums[:, is_unstable] = [
        (p * q).sum(axis=1) for p, q in ((dx, dy), (dx, dx), (dy, dy))
    ]
    return sums


def _deviations(values: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Mean-centre each row over the days in the ``overlap`` mask and set all other days to 0.

    Each row is first shifted by its first overlapping value so that constant rows yield exactly 0.
    """
    first = values[np.arange(len(values)), overlap.argmax(axis=1)]
    shifted = np.where(overlap, values - first[:, None], 0.0)
    shifted -= shifted.sum(axis=1, keepdims=True) / overlap.sum(axis=1, keepdims=True)
    return shifted * overlap
