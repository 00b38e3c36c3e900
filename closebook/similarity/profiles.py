"""Build one vector of recent returns per ticker."""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, pandas_udf

from closebook.config import CHART_DAYS
from closebook.models.closes import returns_since
from closebook.sources.scratch import materialize

MIN_PROFILE_RETURNS = 30


def recent_series(history: DataFrame, as_of: date, days: int = CHART_DAYS) -> DataFrame:
    """Collect each ticker's recent ``returns`` and their epoch ``days`` into date-sorted arrays."""
    recent = returns_since(history, as_of - timedelta(days))
    points = (
        "sort_array(collect_list(struct(unix_date(price_date) AS day, return_pct)))"
    )
    series = recent.groupBy("ticker").agg(expr(f"{points} AS points"))
    return series.selectExpr(
        "ticker", "points.day AS days", "points.return_pct AS returns"
    )


def align_to_date_axis(
    days: pd.Series, returns: pd.Series, axis: np.ndarray
) -> np.ndarray:
    """Build a matrix with one row per series over a sorted date axis, with NaN for missing days."""
    matrix = np.full((len(days), len(axis)), np.nan)
    rows = np.repeat(np.arange(len(days)), days.map(len))
    matrix[rows, np.searchsorted(axis, np.concatenate(days.array))] = np.concatenate(
        returns.array
    )
    return matrix


@dataclass(frozen=True)
class Profiles:
    """Normalized, scale-invariant vectors of each ticker's recent returns.

    ``rows`` holds a ``ticker`` and its ``profile``: mean-centred returns, zero-filled on missing
    days and scaled to unit norm. The dot product of two profiles is their cosine similarity.
    """

    rows: DataFrame
    width: int

    @classmethod
    def of(
        cls, series: DataFrame, min_returns: int = MIN_PROFILE_RETURNS
    ) -> "Profiles":
        """Build profiles from non-constant series with at least ``min_returns`` observations."""
        eligible = materialize(
            series.where(
                f"size(days) >= {min_returns} AND array_min(returns) < array_max(returns)"
            )
        )
        # Safe to collect: the axis has only one entry per distinct day.
        (all_days,) = (
            eligible.selectExpr("explode(days) AS day").agg(collect_set("day")).first()
        )
        axis = np.sort(all_days)

        @pandas_udf("array<double>")
        def normalize_returns(days: pd.Series, returns: pd.Series) -> pd.Series:
            values = align_to_date_axis(days, returns, axis)
            centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
            return pd.Series(
                list(centred / np.linalg.norm(centred, axis=1, keepdims=True))
            )

        df = eligible.select(
            "ticker", normalize_returns("days", "returns").alias("profile")
        )
        return cls(materialize(df), len(axis))
