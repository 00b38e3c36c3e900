"""Pairwise comparison within many groups, using bounded-size tiles to handle skewed groups."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.config import shuffle_partitions
from closebook.functions.sql import exprs
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize

Tile = dict[str, np.ndarray]
TileStep = Callable[[Tile], Sequence[np.ndarray]]


def compare_in_tiles(
    members: DataFrame,
    key: Sequence[str],
    capacity: int,
    compare: TileStep,
    outputs: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` per tile, pairing each active member with each group member exactly once.

    ``members`` is read twice and must have the ``key`` columns, a ``node`` unique within its group,
    ``is_active`` and ``weight``. A group within ``capacity`` forms one tile. A larger group is split
    into a grid whose rows partition the active members and whose columns partition all members, so
    cost scales with the active count. ``in_row`` and ``in_column`` flag whether a member belongs to
    the tile's row, column or both. ``compare`` returns one integer array per column in ``outputs``.
    """
    grid_sizes = members.groupBy(*key).agg(
        *exprs(
            f"ceil(sum(if(is_active, weight, 0)) / {capacity}) AS height",
            f"ceil(sum(weight) / {capacity}) AS width",
        )
    )
    assigned = lookup(members, materialize(grid_sizes.filter("width > 1")), key, "left")
    assigned = assigned.fillna({"height": 1, "width": 1}).filter("height > 0")
    assigned = assigned.selectExpr(
        "*",
        "if(is_active, pmod(xxhash64(node), height), -1) AS home_row",
        "pmod(xxhash64(node), width) AS home_column",
    )
    column_tiles = "sequence(home_column, height * width - 1, width)"
    row_tiles = (
        "if(is_active, sequence(home_row * width, (home_row + 1) * width - 1), array())"
    )
    replicated = assigned.selectExpr(
        "*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile"
    ).selectExpr(
        *members.columns,
        "tile",
        "tile div width = home_row AS in_row",
        "tile % width = home_column AS in_column",
    )
    tile_key = [*key, "tile"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches, tile_key):
            columns = zip(*map(compare, tiles))
            yield pa.record_batch(
                [np.concatenate(c).astype(np.int64) for c in columns], outputs
            )

    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    repartitioned = replicated.repartition(
        shuffle_partitions(members.sparkSession), *tile_key
    )
    schema = ", ".join(f"{name} bigint" for name in outputs)
    return repartitioned.sortWithinPartitions(*tile_key, "node").mapInArrow(
        process_partition, schema
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], key: Sequence[str]
) -> Iterator[list[Tile]]:
    """Yield the complete tiles in each sorted batch, buffering the last until it is complete."""
    pending = None
    for batch in batches:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            rows = {name: np.concatenate((pending[name], rows[name])) for name in rows}
        key_changed = np.any(
            [rows[name][1:] != rows[name][:-1] for name in key], axis=0
        )
        boundaries = [0, *(np.flatnonzero(key_changed) + 1), None]
        *tiles, pending = (
            {name: values[start:end] for name, values in rows.items()}
            for start, end in zip(boundaries, boundaries[1:])
        )
        if tiles:
            yield tiles
    if pending:
        yield [pending]
