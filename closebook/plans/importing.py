"""Bootstrap a warehouse from another warehouse's exported raw tables."""

import logging
from dataclasses import dataclass
from functools import partial

from closebook.concurrency import run_concurrently
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import RAW_TABLES, REQUIRED_COLUMNS, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportOutcome:
    """The result of importing one table.

    ``status`` is ``imported``, ``refused`` (nulls in required columns), or ``skipped`` (the target
    table already has rows).
    """

    table_name: str
    status: str
    offered_rows: int
    bad_rows: int
    null_columns: tuple[str, ...]


def import_raw_tables(
    inputs: InputFolder, warehouse: Warehouse, *names: str
) -> list[ImportOutcome]:
    """Import exact copies of the named raw tables (all three by default) from an input folder.

    A table with a null in a required column is rejected entirely, without affecting the others.
    Non-empty target tables are skipped, so an interrupted import is safe to rerun.
    """
    warehouse.create_raw_tables()
    tasks = (
        partial(_import_table, inputs, warehouse, name) for name in names or RAW_TABLES
    )
    return run_concurrently(warehouse.spark, *tasks)


def _import_table(
    inputs: InputFolder, warehouse: Warehouse, name: str
) -> ImportOutcome:
    table = getattr(warehouse, name)
    df = getattr(inputs, name)
    required_cols = REQUIRED_COLUMNS[name]
    null_checks = [f"{column} IS NULL" for column in required_cols]
    count_exprs = (
        f"count_if({cond})" for cond in ("true", " OR ".join(null_checks), *null_checks)
    )
    row_count, bad_count, *null_counts = df.selectExpr(*count_exprs).first()
    null_cols = tuple(
        column for column, count in zip(required_cols, null_counts) if count
    )
    if bad_count:
        status = "refused"
        log.error(
            "%s is refused: %d rows have a null in %s",
            name,
            bad_count,
            ", ".join(null_cols),
        )
    elif table.read().isEmpty():
        status = "imported"
        table.bulk_load(df)
    else:
        status = "skipped"
        log.warning("%s already has rows and is not imported", table.path)
    return ImportOutcome(name, status, row_count, bad_count, null_cols)
