"""Idempotent inserts and upserts into stored tables."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from closebook.config import max_broadcast_bytes
from closebook.functions.sql import exprs
from closebook.operators.days import (
    find_date_column,
    flag_matching_keys,
    anti_join_keys,
)
from closebook.operators.joins import fits_broadcast, estimate_size_bytes
from closebook.sources.revised import RevisedTable
from closebook.sources.scratch import materialize, materialize_measured, scratch_scope
from closebook.sources.table import Table

log = logging.getLogger(__name__)


class NullKeyError(ValueError):
    """Raised when a batch has nulls in a key column."""


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    already_existed: int

    @property
    def offered(self) -> int:
        return self.inserted + self.already_existed


@dataclass(frozen=True)
class _Batch:
    rows: DataFrame
    count: int
    months: Collection[date]


def insert_new(table: Table, incoming: DataFrame) -> MergeCounts:
    """Append the rows whose key is not in the table. ``incoming`` must have one row per key.

    Existing rows are never modified, and only the month partitions of the incoming rows are read.
    """
    inserted = 0
    with scratch_scope():
        batch = _stage_batch(table, incoming)
        if batch.count:
            observation = Observation()
            to_insert = table.gathered(_exclude_existing_keys(table, batch))
            table.append(to_insert.observe(observation, expr("count(*) AS rows")))
            inserted = observation.get["rows"]
    counts = MergeCounts(inserted, batch.count - inserted)
    log.info("%s: %s", table.path, counts)
    return counts


def new_rows(table: Table, incoming: DataFrame) -> DataFrame:
    """Return the rows that ``insert_new`` would append."""
    return _exclude_existing_keys(table, _stage_batch(table, incoming))


def upsert(table: Table, changes: DataFrame) -> DataFrame:
    """Upsert ``changes``, replacing all rows with matching keys, and return the applied rows.

    Only the affected month partitions are rewritten.
    """
    batch = _stage_batch(table, changes)
    if not batch.count:
        return batch.rows
    existing = table.read(batch.months)
    if estimate_size_bytes(existing):
        unchanged = anti_join_keys(existing, batch.rows, table.key)
        table.rewrite(unchanged.unionByName(batch.rows.select(table.columns)))
    else:
        table.bulk_load(batch.rows)
    return batch.rows


def merge_changes(
    table: RevisedTable, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Upsert ``incoming``, replacing all rows of each key but writing only new or changed keys.

    ``existing`` must hold the table's current rows for the incoming keys. New keys are appended and
    changed keys are written as revisions, so no file is rewritten. Returns the rows written.
    """
    return write_differences(
        table, existing, materialize(incoming.select(table.columns))
    )


def write_differences(
    table: RevisedTable, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Merge like ``merge_changes``, for ``incoming`` rows that are cheap to read more than once.

    Only the columns of ``existing`` are compared, so it may omit those that cannot have changed.
    """
    # Hashes of equal rows cancel out, so change detection shuffles only keys and hashes.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in existing.columns)
    new_hashes = incoming.selectExpr(
        *table.key, f"xxhash64({hash_args}) AS digest", "false AS is_stored"
    )
    old_hashes = existing.selectExpr(
        *table.key, f"xxhash64({hash_args}) AS digest", "true AS is_stored"
    )
    # Sum each 32-bit half separately to fit a bigint, which is far cheaper than a wide decimal.
    hash_halves = ("shiftright(digest, 32)", "shiftright(shiftleft(digest, 32), 32)")
    has_changed = " OR ".join(
        f"sum(if(is_stored, -{half}, {half})) != 0" for half in hash_halves
    )
    keys_df = (
        new_hashes.union(old_hashes)
        .groupBy(*table.key)
        .agg(*exprs(f"{has_changed} AS differs", "bool_or(is_stored) AS is_stored"))
    )
    keys_df, counts = materialize_measured(
        keys_df.filter("differs"),
        "count_if(is_stored) AS altered",
        "count_if(NOT is_stored) AS new",
    )
    flagged = flag_matching_keys(
        incoming, keys_df, table.key, is_new="NOT is_stored", is_altered="is_stored"
    )
    if counts["new"]:
        table.bulk_load(flagged.filter("is_new"))
    if counts["altered"]:
        table.revise(flagged.filter("is_altered"))
    return flagged.filter("is_new OR is_altered").select(table.columns)


def _stage_batch(table: Table, df: DataFrame) -> _Batch:
    """Materialize and validate a batch before writing, so bad input leaves the table unchanged."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    staged, metrics = materialize_measured(
        df,
        "count(*) AS rows",
        f"count_if({has_null_key}) AS keyless",
        f"collect_set(string({table.month_of_row})) AS months",
    )
    if metrics["keyless"]:
        raise NullKeyError(
            f"{metrics['keyless']} rows have a null in {', '.join(table.key)}"
        )
    return _Batch(
        staged, metrics["rows"], [date.fromisoformat(m) for m in metrics["months"]]
    )


def _exclude_existing_keys(table: Table, batch: _Batch) -> DataFrame:
    key = list(table.key)
    existing_keys = table.read(batch.months).select(key)
    batch_keys = batch.rows.select(key)
    if estimate_size_bytes(existing_keys) > max_broadcast_bytes(
        table.spark
    ) and fits_broadcast(batch_keys):
        # Broadcast the small batch to prefilter the existing keys without shuffling them.
        existing_keys = existing_keys.join(broadcast(batch_keys), key, "semi")
    if find_date_column(key, batch_keys, existing_keys):
        return anti_join_keys(batch.rows, existing_keys, key)
    return batch.rows.join(existing_keys.distinct(), key, "anti")
