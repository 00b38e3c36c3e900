"""Queries that fit models to a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.benchmark import join_benchmark_returns
from closebook.learning.bar_scores import score_bars
from closebook.learning.forecast import backtest
from closebook.learning.garch import fit_garch
from closebook.learning.risk_groups import cluster_by_risk
from closebook.models.closes import daily_returns
from closebook.sources.folder import InputFolder


def asset_risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into five risk groups by median absolute return and benchmark correlation."""
    return cluster_by_risk(
        join_benchmark_returns(InputFolder(spark, data_dir).price_history)
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 15)
) -> DataFrame:
    """Return the 30-day forecast from ``cutoff`` with the trailing and realised volatility."""
    return backtest(daily_returns(InputFolder(spark, data_dir).price_history), cutoff)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each asset's history and forecast its next-day volatility."""
    return fit_garch(daily_returns(InputFolder(spark, data_dir).price_history))


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored bar by how likely it is to be a feed error."""
    inputs = InputFolder(spark, data_dir)
    return score_bars(inputs.price_history, inputs.asset_registry)
