"""Cluster assets into risk groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.functions.sql import array_of, exprs, literal
from closebook.functions.stats import pearson
from closebook.sources.scratch import materialize_measured

GROUPS = 5
MIN_SHARED_DAYS = 30

_FEATURES = ("typical_move", "correlation")


def cluster_by_risk(
    returns: DataFrame, num_groups: int = GROUPS, seed: int = 7
) -> DataFrame:
    """Cluster tickers by their median absolute return and their correlation with the benchmark.

    Both features are scaled to unit variance for k-means. Group 1 is the least volatile.
    """
    features = returns.groupBy("ticker").agg(
        *exprs(
            "median(abs(return_pct)) AS typical_move",
            f"{pearson('return_pct', 'benchmark_pct')} AS correlation",
            "count(*) AS shared_days",
        )
    )
    assets, metrics = materialize_measured(
        features.filter(
            f"shared_days >= {MIN_SHARED_DAYS} AND correlation IS NOT NULL"
        ),
        "count(*) AS assets",
        *(f"stddev_pop({feature}) AS {feature}" for feature in _FEATURES),
    )
    if metrics["assets"] < 2:
        return assets.selectExpr("ticker", *_FEATURES, "1 AS risk_group")

    scaled = ", ".join(
        f"{feature} / {literal(metrics[feature] or 1.0)}" for feature in _FEATURES
    )
    points = assets.withColumn("features", array_to_vector(expr(f"array({scaled})")))
    clustered = (
        KMeans(k=num_groups, seed=seed, maxIter=100, tol=1e-3)
        .fit(points)
        .transform(points)
    )
    volatilities = dict(clustered.groupBy("prediction").avg("typical_move").collect())
    cluster_order = array_of(
        sorted(volatilities, key=lambda group: (volatilities[group], group))
    )
    return clustered.selectExpr(
        "ticker",
        *_FEATURES,
        f"int(array_position({cluster_order}, prediction)) AS risk_group",
    )
