import csv
import json

import pytest
from pyspark.errors import AnalysisException

from closebook.cli import main
from closebook.sources.folder import InputFolder
from tests.support import (
    INPUT_SCHEMAS,
    TODAY,
    asset,
    days_ago,
    make_df,
    landed_bar,
    nightly_load_time,
    payload,
    stored_bar,
    write_folder,
)

# All test data is synthetic, including the FX feed response.
TABLES = {
    "asset_registry": [asset("A", ticker_name='A, "the first"', currency="ZAR")],
    "price_bars": [landed_bar(age, "A", days_ago(age), 37.0) for age in (0, 20, 100)],
    "fx_payloads": [payload(1, TODAY, '{"result":"success","rates":{"ZAR":18.5}}')],
    "price_history": [stored_bar("A", days_ago(20), 36.0)] * 2,
    "bar_lines": [(1, "a.csv", "A,2025-01-02,1,1,1,1,1"), (2, "a.jsonl", "{")],
}


@pytest.fixture
def inputs(tmp_path):
    return write_folder(tmp_path / "inputs", **TABLES)


@pytest.fixture
def run(inputs, warehouse):
    options = ["--inputs", inputs, "--warehouse", warehouse.root, "--as-of", str(TODAY)]
    return lambda *command: main([*command, *options])


def closes(warehouse):
    return sorted(row.close for row in warehouse.price_history.read().collect())


def test_failed_checks_exit_nonzero_until_repair_and_rebuild(spark, run, warehouse):
    assert [run("import-raw"), run("nightly", "--historical")] == [0, 1]
    assert warehouse.mart_daily_performance.read().count() == 4
    assert [run("repair"), run("check"), run("build"), run("check")] == [0, 1, 0, 0]

    assert [run("dashboard"), run("register", "--prefix", "cli_")] == [0, 0]
    overview_df = spark.read.parquet(warehouse.dashboard_path("market_overview"))
    assert overview_df.first()["Latest Price"] == 37.0
    for name in ("cli_raw.price_history", "cli_staging.stg_price_history"):
        assert spark.table(name).count() == 3
    max_usd_close_df = spark.sql(
        "SELECT max(close_price_usd) FROM cli_marts.mart_currency_impact"
    )
    assert max_usd_close_df.first()[0] == 2


def test_maintenance_commands_run_against_same_warehouse(run, warehouse):
    for command in (
        "import-raw",
        "catch-up",
        "load-files",
        "quarantine",
        "rebase",
        "refresh",
    ):
        assert run(command) == 0
    assert closes(warehouse) == [1, 36, 36, 37, 37]
    assert [run("correct"), run("compact", "--month", "2025-06"), run("refresh")] == [
        0,
        0,
        0,
    ]
    assert closes(warehouse) == [1, 37, 37, 37]
    assert warehouse.mart_daily_performance.read().count() == 4
    assert warehouse.rejected_lines.read().count() == 1


def test_streams_can_read_from_warehouse_tables(spark, run, warehouse):
    run("load")
    failed_run = {
        "run_id": "x",
        "source": "fx",
        "status": "error",
        "started_at": nightly_load_time(TODAY),
    }
    warehouse.ingestion_log.append(
        make_df(spark, INPUT_SCHEMAS["ingestion_log"], [failed_run])
    )
    assert run("stream", "alerts", "--inbox", warehouse.ingestion_log.path) == 0
    assert run("stream", "performance", "--inbox", warehouse.price_history.path) == 0
    assert [row.errors for row in warehouse.load_alerts.read().collect()] == [1]
    assert [row.close_price for row in warehouse.live_performance.read().collect()] == [
        37
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_load_supports_csv_and_json_inputs(run, inputs, warehouse, file_format):
    for name in ("asset_registry", "price_bars", "fx_payloads"):
        with open(f"{inputs}/{name}.{file_format}", "w", newline="") as file:
            if file_format == "csv":
                writer = csv.DictWriter(file, INPUT_SCHEMAS[name].names)
                writer.writeheader()
                writer.writerows(TABLES[name])
            else:
                file.writelines(
                    json.dumps(row, default=str) + "\n" for row in TABLES[name]
                )
            file.write("a corrupt line\n")
    assert run("load", "--input-format", file_format, "--lookback-days", "30") == 0
    assert closes(warehouse) == [37, 37]
    assert warehouse.price_history.read().first().ticker_name == 'A, "the first"'
    assert warehouse.exchange_rates.read().first().rate == 18.5


def test_init_registry_does_not_overwrite_existing_registry(spark, run, inputs):
    assert run("init-registry", "--input-format", "csv") == 0
    registry_df = InputFolder(spark, inputs, "csv").asset_registry
    assert dict(registry_df.groupBy("currency").count().collect()) == {
        "ZAR": 3,
        "USD": 5,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        run("init-registry")


def test_query_command_exports_results(spark, inputs, tmp_path):
    output_path = str(tmp_path / "coverage")
    command = [
        "query",
        "ingest_ticker_coverage",
        "--inputs",
        inputs,
        "--as-of",
        str(TODAY),
    ]
    assert main([*command, "--output", output_path, "--format", "json"]) == 0
    assert spark.read.json(output_path).first().status == "ok"
