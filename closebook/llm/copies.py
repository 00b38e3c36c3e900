"""Pre- and post-processing for near-duplicate detection, which runs on distinct content only."""

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.operators.components import connected_components
from closebook.operators.joins import shuffle_join
from closebook.sources.scratch import materialize


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Materialize one row per ``digest`` with a ``node`` id, ``copies`` count and minimum ``id``.

    All other columns must be functionally dependent on the digest.
    """
    other_aggs = (
        f"first({name}) AS {name}"
        for name in df.columns
        if name not in ("digest", "id")
    )
    nodes = df.groupBy("digest").agg(
        *exprs("min(id) AS id", "count(*) AS copies", *other_aggs)
    )
    return materialize(nodes.selectExpr("monotonically_increasing_id() AS node", "*"))


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` and ``component_id`` (minimum ``id``) of each node's connected component."""
    leaves = connected_components(edges)
    members = leaves.union(leaves.select("root", "root").distinct())
    members = materialize(nodes.select("node", "id").join(members, "node"))
    min_ids = members.groupBy("root").agg(*exprs("min(id) AS least"))
    components = shuffle_join(members.drop("id"), min_ids, ["root"], "inner")
    return nodes.join(components, "node", "left").selectExpr(
        *nodes.columns,
        "coalesce(root, node) AS root",
        "coalesce(least, id) AS component_id",
    )
