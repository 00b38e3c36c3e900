"""Co-movement queries on the last 90 days of returns, run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.config import DEFAULT_AS_OF
from closebook.similarity.clusters import families
from closebook.similarity.factor import factor_loadings
from closebook.similarity.profiles import Profiles, recent_series
from closebook.similarity.search import similar_pairs
from closebook.similarity.watchlists import correlation_matrices
from closebook.sources.folder import InputFolder


def watchlist_correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute pairwise covariance and correlation for the assets in each watchlist."""
    registry = InputFolder(spark, data_dir).asset_registry
    return correlation_matrices(_series(spark, data_dir, as_of), registry)


def correlation_clusters(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster assets across the market that are directly or transitively highly correlated."""
    return families(Profiles.of(_series(spark, data_dir, as_of)))


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find highly correlated or anti-correlated pairs across the market; a few may be missed."""
    return similar_pairs(Profiles.of(_series(spark, data_dir, as_of)))


def market_factor(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each asset's loading on the first principal component; no benchmark is needed."""
    return factor_loadings(Profiles.of(_series(spark, data_dir, as_of)))


def _series(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return recent_series(InputFolder(spark, data_dir).price_history, as_of)
