"""Single-linkage clustering of assets with highly correlated returns."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.operators.components import connected_components
from closebook.operators.joins import join_large
from closebook.similarity.blocks import map_near_blocks
from closebook.similarity.profiles import Profiles
from closebook.similarity.search import SIMILARITY_THRESHOLD
from closebook.sources.scratch import materialize


def families(
    profiles: Profiles, threshold: float = SIMILARITY_THRESHOLD, block_rows: int = 2048
) -> DataFrame:
    """Cluster tickers into connected components, with edges where similarity meets the threshold.

    The search is exact at any scale. A cluster can have quadratically many edges, so the full edge
    list is never materialized. Identical profiles are deduplicated before the search, and each
    tile emits only node degrees and a spanning forest.
    """
    unique_profiles = materialize(
        profiles.rows.groupBy("profile").agg(
            *exprs("min(ticker) AS ticker", "count(*) AS twins")
        )
    )
    tile_fn = partial(_spanning_forest, threshold)
    schema = "node string, neighbour string, links bigint"
    forest = materialize(
        map_near_blocks(unique_profiles, threshold, block_rows, tile_fn, schema)
    )
    roots = connected_components(forest.select("node", "neighbour"))
    degrees = forest.groupBy("node").agg(*exprs("sum(links) AS links"))
    labelled = materialize(
        unique_profiles.withColumnRenamed("ticker", "node")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "profile",
            "twins",
            "coalesce(root, node) AS cluster_id",
            "coalesce(links, 0) + twins - 1 AS links",
        )
    )
    sizes = labelled.groupBy("cluster_id").agg(*exprs("sum(twins) AS cluster_size"))
    members = join_large(
        join_large(profiles.rows, labelled, ["profile"]), sizes, ["cluster_id"]
    )
    return members.select("ticker", "cluster_id", "cluster_size", "links")


def _spanning_forest(
    threshold: float, left: pd.DataFrame, right: pd.DataFrame
) -> pd.DataFrame:
    """Return each non-isolated node's component root and duplicate-weighted degree in a tile."""
    adjacency = np.stack(left["profile"]) @ np.stack(right["profile"]).T >= threshold
    i, j = np.nonzero(np.triu(adjacency, 1) if left is right else adjacency)
    nodes = left if left is right else pd.concat([left, right])
    j += len(nodes) - len(right)

    root = np.arange(len(nodes))
    while (root[i] != root[j]).any():
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (root != root[root]).any():
            root = root[root]

    weights = nodes["twins"].to_numpy()
    names = nodes["ticker"].to_numpy()
    degrees = np.bincount(i, weights[j], len(nodes)) + np.bincount(
        j, weights[i], len(nodes)
    )
    pdf = pd.DataFrame(
        {"node": names, "neighbour": names[root], "links": degrees.astype(np.int64)}
    )
    return pdf[degrees > 0]
