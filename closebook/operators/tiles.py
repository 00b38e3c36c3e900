"""Pairwise comparisons within groups, split into tiles of bounded size."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from closebook.config import shuffle_partitions
from closebook.operators.joins import lookup

TileStep = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def map_tiles(
    df: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    block_size: int,
    func: TileStep,
    schema: str,
) -> DataFrame:
    """Call ``func(left, right)`` per tile, covering each pair of rows in a group exactly once.

    Each group is hashed on its unique ``id_col`` into blocks of about ``block_size`` rows, and each
    pair of blocks forms a tile. A task holds only one tile at a time, and a large group is spread
    over many tasks. When a block is paired with itself, ``left is right``. Both sides are sorted by
    ``id_col``.

    ``df`` is read twice, so it should be materialized.
    """
    large_groups_df = df.groupBy(*key_cols).count().where(f"count > {block_size}")
    blocks_df = large_groups_df.selectExpr(
        *key_cols, f"int(ceil(count / {block_size})) AS _blocks"
    )
    tiled_df = (
        lookup(df, blocks_df, key_cols, "left")
        .fillna({"_blocks": 1})
        .selectExpr("*", f"int(pmod(xxhash64({id_col}), _blocks)) AS _block")
        .selectExpr("*", "explode(sequence(0, _blocks - 1)) AS _other")
        .selectExpr(
            *df.columns,
            "_block",
            "least(_block, _other) AS _left",
            "greatest(_block, _other) AS _right",
        )
    )

    def process_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(id_col)
        left_block = tile["_left"].iat[0]
        right_block = tile["_right"].iat[0]
        if left_block == right_block:
            return func(tile, tile)
        left = tile[tile["_block"] == left_block]
        right = tile[tile["_block"] == right_block]
        return func(left, right) if len(left) and len(right) else pd.DataFrame()

    # Tiles are small in bytes but compute-intensive, so they must not be coalesced by size.
    tile_key = [*key_cols, "_left", "_right"]
    repartitioned_df = tiled_df.repartition(
        shuffle_partitions(df.sparkSession), *tile_key
    )
    return repartitioned_df.groupBy(*tile_key).applyInPandas(process_tile, schema)
