import pytest

from closebook.models.metastore import ManagedTableConflictError, register_warehouse
from closebook.plans.nightly import rebuild
from closebook.plans.queries import publish_catalog
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse
from tests.support import days_ago, make_df, run_spec, stored_bar, write_folder


def test_models_and_descriptions_are_visible_from_another_session(spark, sample_dir):
    rows = publish_catalog(spark, sample_dir).orderBy("column_position").collect()
    assert len(rows) == 59
    assert all(row.relation_description and row.column_description for row in rows)
    _, models = run_spec("build_models", sample_dir)
    relations = {
        (row.relation, row.layer, row.materialized, row.row_count) for row in rows
    }
    assert len(relations) == 7 and relations > {model[:4] for model in models}

    columns, daily_rows = run_spec("mart_daily_performance", sample_dir)
    non_null_counts = [
        sum(value is not None for value in values) for values in zip(*daily_rows)
    ]
    mart_columns = [row for row in rows if row.relation == "mart_daily_performance"]
    assert [(row.column_name, row.filled_count) for row in mart_columns] == list(
        zip(columns, non_null_counts)
    )
    data_types = {row.data_type for row in rows}
    assert data_types == {
        "string",
        "date",
        "double",
        "bigint",
        "timestamp",
        "timestamp_ntz",
    }


def test_catalog_tables_return_new_rows_after_rebuild(spark, warehouse, tmp_path):
    inputs = InputFolder(spark, write_folder(tmp_path / "inputs"))
    for count in (1, 2):
        bar = stored_bar("A", days_ago(40 * count), 1.0)
        warehouse.price_history.append(make_df(spark, schemas.PRICE_HISTORY, [bar]))
        rebuild(inputs, warehouse)
        for session in (spark, spark.newSession()):
            for name in ("staging.stg_price_history", "marts.mart_daily_performance"):
                assert session.table(name).count() == count


def test_registration_does_not_overwrite_managed_table(spark):
    spark.sql("CREATE DATABASE taken_raw")
    spark.range(3).write.saveAsTable("taken_raw.price_history")
    with pytest.raises(ManagedTableConflictError):
        register_warehouse(Warehouse.sandbox(spark, catalog_prefix="taken_"))
    assert spark.table("taken_raw.price_history").count() == 3
