import uuid
from dataclasses import astuple

import pytest

from closebook.models.queries import mart_executive_summary
from closebook.plans import queries
from closebook.plans.catch_up import run_catch_up
from closebook.plans.importing import import_raw_tables
from closebook.plans.load import MAX_ERROR_LENGTH, run_load
from closebook.plans.nightly import run_nightly
from closebook.sources.folder import InputFolder
from closebook.sources.table import Table
from closebook.sources.warehouse import Warehouse
from tests.support import (
    TODAY,
    assert_matches_spec,
    assert_same_rows,
    asset,
    days_ago,
    landed_bar,
    nightly_load_time,
    payload,
    stored_bar,
    stored_rate,
    write_folder,
)

# Mock FX feed responses.
SUCCESS_BODY = '{"result":"success","rates":{"ZAR":"18.5","KES":null,"EUR":0.9}}'
ERROR_BODY = '{"result":"error"}'
LANDED_TABLES = {
    "asset_registry": [asset("A", currency="ZAR")],
    "price_bars": [
        landed_bar(age, "A", days_ago(age), 37.0) for age in (-1, 0, 6, 7, 364, 365)
    ],
    "fx_payloads": [
        payload(1, TODAY, SUCCESS_BODY),
        payload(2, days_ago(1), SUCCESS_BODY),
    ],
}


@pytest.fixture
def landing(spark, tmp_path_factory):
    def make_inputs(**overrides):
        folder = tmp_path_factory.mktemp("landing")
        return InputFolder(spark, write_folder(folder, **LANDED_TABLES | overrides))

    return make_inputs


def result_tuples(records):
    return [(record.source, record.status, record.records_loaded) for record in records]


def test_load_respects_lookback_and_is_idempotent(landing, warehouse):
    inputs = landing()
    runs = [run_load(inputs, warehouse, TODAY, days) for days in (7, 7, 365)]
    assert [[record.records_loaded for record in run] for run in runs] == [
        [2, 1],
        [0, 0],
        [2, 0],
    ]
    stored_dates = {row.date for row in warehouse.price_history.read().collect()}
    assert stored_dates == {days_ago(age) for age in (0, 6, 7, 364)}
    expected_log = [(*astuple(record), None) for run in runs for record in run]
    assert_same_rows(warehouse.ingestion_log.read().collect(), expected_log)


def test_corrupt_price_file_logs_error_and_fx_still_loads(landing, warehouse):
    inputs = landing()
    with open(f"{inputs.path}/price_bars.parquet", "w") as file:
        file.write("corrupted for the test")
    prices, fx = run_load(inputs, warehouse, TODAY)
    assert result_tuples([prices, fx]) == [("prices", "error", 0), ("fx", "success", 1)]
    assert (
        0 < len(prices.error_message) <= MAX_ERROR_LENGTH and fx.error_message is None
    )
    assert warehouse.price_history.read().isEmpty()


@pytest.mark.parametrize(
    ("body", "status"),
    [(ERROR_BODY, "error"), ('{"result":"success","rates":{}}', "success")],
)
def test_fx_load_fails_only_without_successful_payload(
    landing, warehouse, body, status
):
    inputs = landing(price_bars=[], fx_payloads=[payload(1, TODAY, body)])
    records = run_load(inputs, warehouse, TODAY)
    assert result_tuples(records) == [("prices", "success", 0), ("fx", status, 0)]


def test_nightly_run_interrupted_before_logging_can_be_rerun(
    landing, warehouse, monkeypatch
):
    original_append = Table.append

    def interrupt_log_append(table, df):
        if table is warehouse.ingestion_log:
            raise KeyboardInterrupt
        original_append(table, df)

    inputs = landing()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", interrupt_log_append)
        run_nightly(inputs, warehouse, TODAY)
    result = run_nightly(inputs, warehouse, TODAY)
    assert result_tuples(result.loads) == [
        ("prices", "success", 0),
        ("fx", "success", 1),
    ]
    assert result.passed
    converted = result.models.mart_currency_impact.select(
        "price_date", "close_price_usd"
    )
    assert_same_rows(converted.collect(), [(days_ago(6), None), (TODAY, 2.0)])


def test_catch_up_matches_sequential_daily_loads(spark, landing, warehouse):
    bars = [
        landed_bar(
            10 * fetch_age + age, "A", days_ago(fetch_age + age), float(fetch_age)
        )
        | {"fetched_at": nightly_load_time(days_ago(fetch_age))}
        for fetch_age in (0, 1, 3)
        for age in (-1, 0, 2, 6, 7)
    ]
    payloads = [
        payload(1, days_ago(3), SUCCESS_BODY),
        payload(2, days_ago(2), ERROR_BODY),
    ]
    baseline, expected = Warehouse.sandbox(spark), []
    for day in map(days_ago, (3, 2, 1, 0)):
        fetched = [bar for bar in bars if bar["fetched_at"].date() == day]
        records = run_load(
            landing(price_bars=fetched, fx_payloads=payloads), baseline, day
        )
        expected += [(day, *outcome) for outcome in result_tuples(records)]

    inputs = landing(price_bars=bars, fx_payloads=payloads)
    assert_same_rows(run_catch_up(inputs, warehouse).collect(), expected)
    for name in ("price_history", "exchange_rates"):
        warehouses = (warehouse, baseline)
        tables = (getattr(wh, name).read().drop("ingested_at") for wh in warehouses)
        assert_same_rows(*(table.collect() for table in tables))
    assert warehouse.ingestion_log.read().select("run_id").distinct().count() == len(
        expected
    )
    assert not any(
        row.records_loaded for row in run_catch_up(inputs, warehouse).collect()
    )
    log_rows = warehouse.ingestion_log.read().collect()
    assert (
        len({uuid.UUID(row.run_id) for row in log_rows})
        == len(log_rows)
        == len(expected)
    )
    assert all(row.completed_at for row in log_rows)

    late_bar = landed_bar(
        99, "A", days_ago(4), 1.0, fetched_at=nightly_load_time(TODAY)
    )
    run_catch_up(landing(price_bars=[*bars, late_bar], fx_payloads=payloads), warehouse)
    new_log_rows = set(warehouse.ingestion_log.read().collect()) - set(log_rows)
    assert result_tuples(new_log_rows) == [("prices", "success", 1)]


def test_load_logs_warnings_for_skipped_records(landing, warehouse, caplog):
    bars = [
        landed_bar(n, ticker, TODAY, 1.0)
        for n, ticker in enumerate(["A", "a", "B ", None])
    ]
    bars += [
        landed_bar(4, "B", TODAY, 1.0, ts="2025-02-30"),
        landed_bar(5, "B", days_ago(7), 1.0),
    ]
    payloads = [payload(1, TODAY, SUCCESS_BODY), payload(2, TODAY, ERROR_BODY)]
    payloads.append(payload(3, days_ago(1), ""))
    registry = [asset("A"), asset("B")]
    inputs = landing(
        asset_registry=registry, price_bars=2 * bars, fx_payloads=2 * payloads
    )
    prices, fx = (
        (record.run_id, record.source) for record in run_load(inputs, warehouse, TODAY)
    )
    expected = [
        (*prices, "B", "no_data", 0),
        (*prices, "B", "bad_date", 1),
        (*prices, "*", "unknown_ticker", 2),
        (*prices, "*", "no_ticker", 1),
        (*fx, "*", "not_success", 1),
        *(
            (*fx, quote, "missing_rate", 1)
            for quote in "EGP NGN KES ETB AED SAR QAR".split()
        ),
    ]
    assert_same_rows(warehouse.load_warnings.read().collect(), expected)
    assert {"prices skipped: no_data 1", "fx skipped: missing_rate 7"} <= set(
        caplog.messages
    )


def test_import_rejects_table_with_null_in_required_column(landing, warehouse):
    bars = [stored_bar("A", TODAY, 1.0), *[stored_bar(None, TODAY, 1.0)] * 2]
    inputs = landing(
        price_history=bars, exchange_rates=[stored_rate("", TODAY, 0.0)] * 2
    )
    assert list(map(astuple, import_raw_tables(inputs, warehouse))) == [
        ("price_history", "refused", 3, 2, ("ticker",)),
        ("exchange_rates", "imported", 2, 0, ()),
        ("ingestion_log", "imported", 0, 0, ()),
    ]
    assert (
        warehouse.price_history.read().isEmpty()
        and warehouse.exchange_rates.read().count() == 2
    )


def test_import_loads_only_into_empty_tables(landing, warehouse):
    warehouse.create_raw_tables()
    for close in (1.0, 2.0):
        import_raw_tables(
            landing(price_history=[stored_bar("A", TODAY, close)]), warehouse
        )
    assert [row.close for row in warehouse.price_history.read().collect()] == [1.0]


def test_daily_load_matches_spec_on_sample_data(spark, sample_dir):
    log_df = queries.ingest_daily(spark, sample_dir)
    outcome = log_df.select("source", "records_loaded", "status")
    assert_matches_spec(outcome, "daily_load_outcome", sample_dir)
    rows = log_df.collect()
    assert len({uuid.UUID(row.run_id) for row in rows}) == 2
    assert all(row.started_at <= row.completed_at for row in rows)


def test_load_warnings_match_spec_on_sample_data(spark, sample_dir):
    warnings = queries.ingest_warnings(spark, sample_dir)
    assert_matches_spec(warnings.drop("run_id"), "daily_load_warnings", sample_dir)


def test_backfill_matches_spec_on_sample_data(spark, sample_dir):
    inserted = queries.ingest_historical(spark, sample_dir)
    assert_matches_spec(inserted.drop("ingested_at"), "backfilled_bars", sample_dir)


def test_executive_summary_matches_spec_on_sample_data(spark, sample_dir):
    summary = mart_executive_summary(spark, sample_dir)
    assert_matches_spec(
        summary.drop("summary_generated_at"), "asset_snapshot", sample_dir
    )
