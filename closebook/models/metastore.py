"""Register warehouse tables and views, with descriptions, for sessions that share the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from closebook.functions.sql import literal
from closebook.models import staging
from closebook.models.descriptions import COLUMNS, RELATIONS
from closebook.operators.union import union_all
from closebook.sources.revised import RevisedTable
from closebook.sources.table import Table
from closebook.sources.warehouse import MART_TABLES, RAW_TABLES, Warehouse

LAYERS = ("raw", "staging", "marts")


class ManagedTableConflictError(RuntimeError):
    """Raised when a name belongs to a managed table, since replacing it would delete its data."""


def register_warehouse(warehouse: Warehouse) -> None:
    """Register each layer as a database, named with the warehouse's ``catalog_prefix``.

    Tables are external, so the catalog never owns their files. Staging models are permanent views.
    A mart with revisions is a merge-on-read view until the next build or compaction. A session that
    has read a table caches its file listing, and needs ``REFRESH TABLE`` to see the next build.
    """
    if warehouse.catalog_prefix is None:
        return
    spark = warehouse.spark
    raw_db, staging_db, marts_db = (
        _database_name(warehouse, layer) for layer in LAYERS
    )
    for database, table_names in ((raw_db, RAW_TABLES), (marts_db, MART_TABLES)):
        for name in table_names:
            _register_table(
                warehouse, getattr(warehouse, name).prepare(), database, name
            )
    for source, columns, condition in (
        ("price_history", staging.PRICE_COLUMNS, staging.VALID_BAR_CONDITION),
        ("exchange_rates", staging.RATE_COLUMNS, staging.VALID_RATE_CONDITION),
    ):
        query = f"SELECT {', '.join(columns)} FROM {raw_db}.{source} WHERE {condition}"
        _create_view(spark, staging_db, f"stg_{source}", query)


def describe_catalog(
    spark: SparkSession, prefix: str, relations: Sequence[str]
) -> DataFrame:
    """Return one row per column of the given relations, using only the session's catalog."""

    def describe_table(layer: str, table) -> DataFrame:
        qualified_name = f"`{table.database}`.{table.name}"
        column_structs = ", ".join(
            f"struct({literal(column.name)} AS column_name, {position} AS column_position,"
            f" {literal(column.dataType)} AS data_type, count(*) AS row_count,"
            f" count({column.name}) AS filled_count, {literal(column.description)} AS description)"
            for position, column in enumerate(
                spark.catalog.listColumns(qualified_name), start=1
            )
        )
        column_stats = spark.table(qualified_name).selectExpr(
            f"array({column_structs}) AS columns"
        )
        return column_stats.selectExpr("inline(columns)").selectExpr(
            f"{literal(table.name)} AS relation",
            "column_name",
            f"{literal(layer)} AS layer",
            f"{literal('view' if table.tableType == 'VIEW' else 'table')} AS materialized",
            "column_position",
            "data_type",
            "row_count",
            "filled_count",
            f"{literal(table.description)} AS relation_description",
            "description AS column_description",
        )

    return union_all(
        describe_table(layer, table)
        for layer in LAYERS
        for table in spark.catalog.listTables(f"`{prefix}{layer}`")
        if table.name in relations and not table.isTemporary
    )


def _database_name(warehouse: Warehouse, layer: str) -> str:
    name = f"`{warehouse.catalog_prefix}{layer}`"
    location = literal(warehouse.database_uri(layer))
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")
    return name


def _register_table(
    warehouse: Warehouse, table: Table, database: str, name: str
) -> None:
    """Register a table. Columns without a description are internal and are not published."""
    fields = [field for field in table.schema if field.name in COLUMNS]
    if not (isinstance(table, RevisedTable) and table.has_revisions()):
        _create_table(table, f"{database}.{name}", fields, RELATIONS[name])
        return
    parts_db = _database_name(warehouse, "mart_parts")
    base_name = f"{parts_db}.{name}_original"
    revisions_name = f"{parts_db}.{name}_revisions"
    for part, part_name in ((table, base_name), (table.revisions, revisions_name)):
        _create_table(
            part, part_name, part.schema, f"A part of {name}; query that instead."
        )
    query = table.resolving_sql(
        base_name, revisions_name, [field.name for field in fields]
    )
    _create_view(table.spark, database, name, query)


def _create_table(
    table: Table, name: str, fields: Sequence[StructField], comment: str
) -> None:
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()} {_column_comment_sql(field.name)}"
        for field in fields
    )
    _drop_if_exists(table.spark, name)
    # Use recursive file lookup instead of declaring partitions to keep the month out of the schema.
    table.spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true)"
        f" COMMENT {literal(comment)} LOCATION {literal(table.uri)}"
    )


def _create_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    columns = ", ".join(
        f"{column} {_column_comment_sql(column)}" for column in spark.sql(query).columns
    )
    _drop_if_exists(spark, f"{database}.{name}")
    spark.sql(
        f"CREATE VIEW {database}.{name} ({columns}) COMMENT {literal(RELATIONS[name])} AS {query}"
    )


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    """Drop the named view or external table if it exists. No data files are deleted."""
    if spark.catalog.tableExists(name):
        kind = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
            spark.catalog.getTable(name).tableType
        )
        if kind is None:
            raise ManagedTableConflictError(name)
        spark.sql(f"DROP {kind} {name}")


def _column_comment_sql(column: str) -> str:
    return f"COMMENT {literal(COLUMNS.get(column, ''))}"
