"""Exact similarity search over blocks of nearby profiles.

Each block is bounded by a cone around its mean direction. A block pair is pruned when the angle
between the axes, minus both half-angles, is too large for any profile pair to meet the threshold.
This avoids comparing large, tight clusters with each other. Scattered profiles produce wide cones,
in which case all block pairs are compared.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closebook.config import shuffle_partitions
from closebook.operators.ranking import number_rows
from closebook.operators.tiles import TileStep, map_tiles
from closebook.sources.scratch import materialize

# Tolerance that exceeds any floating-point error in a computed angle.
_ANGLE_MARGIN = 1e-6
_CONES_PER_TILE = 2048


def map_near_blocks(
    df: DataFrame, threshold: float, block_rows: int, tile_fn: TileStep, schema: str
) -> DataFrame:
    """Apply ``tile_fn(left, right)`` to each candidate pair of blocks.

    Every profile pair that meets the threshold is compared exactly once. ``df`` must have a unique
    ``ticker`` and a unit-norm ``profile``. When a block is paired with itself, ``left is right``.
    """
    sign_pattern = expr("transform(profile, weight -> weight > 0)")
    numbered = number_rows(df, "place", sign_pattern, "ticker")
    blocked = materialize(
        numbered.selectExpr("*", f"(place - 1) div {block_rows} AS block")
    )
    cones = blocked.groupBy("block").applyInPandas(
        _bounding_cone, "block bigint, axis array<double>, opening double"
    )

    def find_candidate_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        axis_angles = _angles(np.stack(left["axis"]) @ np.stack(right["axis"]).T)
        gaps = axis_angles - np.add.outer(
            left["opening"].to_numpy(), right["opening"].to_numpy()
        )
        is_candidate = gaps <= math.acos(threshold) + _ANGLE_MARGIN
        i, j = np.nonzero(np.triu(is_candidate) if left is right else is_candidate)
        return pd.DataFrame(
            {"one": left["block"].array[i], "other": right["block"].array[j]}
        )

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        is_left = tile["block"] == tile["one"]
        return (
            tile_fn(tile, tile)
            if is_left.all()
            else tile_fn(tile[is_left], tile[~is_left])
        )

    cones = materialize(cones.selectExpr("*", "0 AS market"))
    pair_schema = "one bigint, other bigint"
    tiles = map_tiles(
        cones, ["market"], "block", _CONES_PER_TILE, find_candidate_pairs, pair_schema
    )
    tile_blocks = tiles.selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS block"
    )
    members = tile_blocks.join(blocked, "block")
    repartitioned = members.repartition(
        shuffle_partitions(df.sparkSession), "one", "other"
    )
    return repartitioned.groupBy("one", "other").applyInPandas(process_tile, schema)


def _bounding_cone(block: pd.DataFrame) -> pd.DataFrame:
    profiles = np.stack(block["profile"])
    total = profiles.sum(axis=0)
    axis = (
        total / np.linalg.norm(total) if np.linalg.norm(total) > 1e-9 else profiles[0]
    )
    half_angle = _angles(profiles @ axis).max()
    return pd.DataFrame(
        {"block": block["block"].iat[0], "axis": [axis], "opening": half_angle}
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
