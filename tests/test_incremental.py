"""Test that incremental refreshes match a full rebuild, at a cost proportional to the change."""

import re
from datetime import date, datetime
from unittest.mock import patch

import pytest

from closebook.maintenance.housekeeping import compact
from closebook.models.closes import positive_closes
from closebook.models.incremental import (
    keeping_progress,
    refresh_daily_performance,
    refresh_models,
)
from closebook.models.marts import daily_performance
from closebook.models.progress import SourceFileTracker
from closebook.models.publish import publish_models
from closebook.models.staging import staged_prices
from closebook.operators.merge import upsert
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from closebook.sources.revised import RevisedTable
from closebook.sources.warehouse import MART_TABLES, Warehouse
from closebook.streaming.inbox import Inbox
from closebook.streaming.loads import start_price_load
from closebook.streaming.performance import update_performance
from tests.support import (
    TODAY,
    assert_matches_spec,
    assert_same_rows,
    asset,
    days_ago,
    make_df,
    landed_bar,
    nightly_load_time,
    physical_plan,
    settings,
    stored_bar,
    stored_rate,
    capture_writes,
)

GAP_DATE = days_ago(300)
HISTORY = [
    stored_bar(ticker, days_ago(age), 50.0 + age * (n + 2) % 17)
    for n, ticker in enumerate("ABC")
    for age in range(1, 400)
    if days_ago(age) != GAP_DATE
]


@pytest.fixture
def warehouse(spark):
    return Warehouse.sandbox(spark)


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, schemas.PRICE_HISTORY, rows)


@pytest.fixture
def registry(spark):
    return make_df(
        spark, schemas.ASSET_REGISTRY, [asset("A", currency="ZAR"), asset("B")]
    )


@pytest.fixture
def built(warehouse, bars):
    warehouse.price_history.bulk_load(bars(*HISTORY))
    refresh_daily_performance(warehouse)
    return warehouse


def assert_daily_mart_is_current(warehouse):
    expected_df = daily_performance(staged_prices(warehouse.price_history.read()))
    assert_same_rows(
        warehouse.mart_daily_performance.read().collect(), expected_df.collect()
    )


def months_read(writes):
    paths = " ".join(file for write in writes for file in write.files_read)
    return set(re.findall(r"month=(\d+-\d+)", paths))


def test_refresh_detects_bars_with_equal_older_or_null_ingestion_times(
    spark, built, registry, tmp_path
):
    inbox = Inbox(str(tmp_path / "inbox"))
    streamed_bars = [
        landed_bar(1, "A", TODAY, 9.0, fetched_at=nightly_load_time(days_ago(1))),
        landed_bar(2, "B", GAP_DATE, 9.0, fetched_at=nightly_load_time(days_ago(200))),
    ]
    make_df(spark, schemas.PRICE_BARS, streamed_bars).write.parquet(inbox.path)
    start_price_load(built, inbox, lambda: registry).awaitTermination()
    null_timestamp_bars = [
        stored_bar(ticker, days_ago(3), 9.0, ingested_at=None)
        for ticker in ("C", "NEW")
    ]
    built.price_history.append(
        make_df(spark, schemas.PRICE_HISTORY, null_timestamp_bars)
    )
    assert refresh_daily_performance(built).filter("close_price = 9").count() == 4
    assert refresh_daily_performance(built).isEmpty()
    assert_daily_mart_is_current(built)


def test_incremental_refresh_matches_full_rebuild_on_edge_case_data(
    spark, warehouse, awkward_dir
):
    history_df = InputFolder(spark, awkward_dir).price_history
    for bucket in range(3):
        warehouse.price_history.append(
            history_df.filter(f"pmod(hash(date, close), 3) = {bucket}")
        )
        assert not refresh_daily_performance(warehouse).isEmpty()
    assert_daily_mart_is_current(warehouse)


def test_current_bar_prunes_old_partitions_and_late_bar_rewrites_no_files(built, bars):
    built.price_history.append(
        bars(stored_bar("A", TODAY, 9.0), stored_bar("NEW", TODAY, 1.0))
    )
    writes, _ = capture_writes(lambda: refresh_daily_performance(built))
    assert months_read(writes) == {"2025-05", "2025-06"}

    mart = built.mart_daily_performance
    files_before = mart.files()
    built.price_history.append(bars(stored_bar("A", GAP_DATE, 9.0)))
    refresh_daily_performance(built)
    assert files_before < mart.files() and mart.revisions.read().count() == 30
    assert_daily_mart_is_current(built)

    mart.fold()
    assert {file[:13] for file in files_before - mart.files()} == {
        "month=2024-09",
        "month=2024-10",
    }
    assert not mart.has_revisions()
    assert_daily_mart_is_current(built)


def test_live_performance_prunes_old_partitions_and_rewrites_no_files(warehouse, bars):
    table = warehouse.live_performance

    def process_batch(*rows):
        return capture_writes(
            lambda: update_performance(warehouse, positive_closes(bars(*rows)))
        )[0]

    assert sum(write.rows for write in process_batch(*HISTORY)) < 1.5 * len(HISTORY)
    assert months_read(process_batch(stored_bar("A", TODAY, 9.0))) == {
        "2025-05",
        "2025-06",
    }
    files_before = table.files()
    assert (
        sum(write.rows for write in process_batch(stored_bar("A", GAP_DATE, 9.0)))
        < len(HISTORY) / 3
    )
    assert files_before < table.files() and table.revisions.read().count() == 30


def test_incremental_refresh_writes_far_fewer_rows_than_full_rebuild(
    spark, warehouse, large_dir
):
    history_df = InputFolder(spark, large_dir).price_history
    increment_filter = f"ingested_at >= TIMESTAMP_NTZ '{datetime(2025, 6, 20)}'"
    warehouse.price_history.bulk_load(
        history_df.filter(f"({increment_filter}) IS NOT TRUE")
    )
    refresh_daily_performance(warehouse)
    warehouse.price_history.bulk_load(history_df.filter(increment_filter))
    writes, changes_df = capture_writes(lambda: refresh_daily_performance(warehouse))
    assert (
        sum(write.rows for write in writes)
        < warehouse.mart_daily_performance.read().count() / 4
    )
    assert_matches_spec(changes_df, "daily_performance_incremental", large_dir)


def test_refresh_can_be_retried_after_interruption_at_any_step(built, bars):
    built.price_history.append(bars(stored_bar("A", GAP_DATE, 9.0), HISTORY[0]))
    for step in (
        (RevisedTable, "bulk_load"),
        (RevisedTable, "revise"),
        (SourceFileTracker, "record"),
    ):
        with patch.object(*step, side_effect=KeyboardInterrupt), pytest.raises(
            KeyboardInterrupt
        ):
            refresh_daily_performance(built)
    refresh_daily_performance(built)
    assert_daily_mart_is_current(built)


def test_upsert_triggers_rebuild_but_compaction_does_not(built, bars):
    with keeping_progress(built):
        compact(built.price_history, [date(2025, 6, 1)])
    assert capture_writes(lambda: refresh_daily_performance(built))[0] == []
    upsert(built.price_history, bars(stored_bar("A", days_ago(5), None)))
    refresh_daily_performance(built)
    assert_daily_mart_is_current(built)


def test_late_bars_and_rates_update_all_marts_in_catalog(spark, bars, registry):
    warehouse = Warehouse.sandbox(spark, catalog_prefix="refreshed_")
    history = warehouse.price_history
    rates = warehouse.exchange_rates
    for new_bars, rate_age in (
        (HISTORY, 350),
        ([], 20),
        ([stored_bar("A", GAP_DATE, 9.0)], 40),
    ):
        history.bulk_load(bars(*new_bars, stored_bar(f"N{rate_age}", TODAY, 1.0)))
        rate = stored_rate("ZAR", days_ago(rate_age), float(rate_age))
        rates.append(make_df(spark, schemas.EXCHANGE_RATES, [rate]))
        refresh_models(warehouse, registry)
    rebuilt = publish_models(
        Warehouse.sandbox(spark), history.read(), rates.read(), registry
    )
    for name in MART_TABLES:
        mart_dfs = (
            spark.newSession().table(f"refreshed_marts.{name}"),
            getattr(rebuilt, name),
        )
        assert_same_rows(
            *(df.drop("summary_generated_at").collect() for df in mart_dfs)
        )


def add_zar_rates(warehouse, ages):
    rates = [stored_rate("ZAR", days_ago(age), float(age)) for age in ages]
    warehouse.exchange_rates.append(
        make_df(warehouse.spark, schemas.EXCHANGE_RATES, rates)
    )


def assert_all_marts_are_current(warehouse, registry):
    raw_dfs = (warehouse.price_history.read(), warehouse.exchange_rates.read())
    rebuilt = Warehouse.sandbox(warehouse.spark)
    publish_models(rebuilt, *raw_dfs, registry)
    for name in MART_TABLES:
        mart_dfs = (getattr(source, name).read() for source in (warehouse, rebuilt))
        assert_same_rows(
            *(df.drop("summary_generated_at").collect() for df in mart_dfs)
        )


def test_late_rate_recomputes_only_its_effective_dates(warehouse, bars, registry):
    warehouse.price_history.bulk_load(bars(*HISTORY))
    add_zar_rates(warehouse, range(10, 400, 10))
    refresh_models(warehouse, registry)
    add_zar_rates(warehouse, [385, 383, 204, 2])
    writes, _ = capture_writes(lambda: refresh_models(warehouse, registry))
    assert warehouse.mart_currency_impact.revisions.read().count() == 3 * (5 + 4 + 2)
    assert max(write.rows for write in writes) == 3 * (5 + 4 + 2)
    assert_all_marts_are_current(warehouse, registry)


def test_refresh_scans_existing_history_once_for_all_marts(warehouse, bars, registry):
    warehouse.price_history.bulk_load(bars(*HISTORY))
    add_zar_rates(warehouse, [350])
    refresh_models(warehouse, registry)
    files_before = warehouse.price_history.files()
    changed_volume_bar = HISTORY[-1] | {"volume": 3}
    warehouse.price_history.append(
        bars(stored_bar("B", GAP_DATE, 9.0), HISTORY[0], changed_volume_bar)
    )
    writes, _ = capture_writes(lambda: refresh_models(warehouse, registry))
    assert (
        sum(
            any(file.endswith(tuple(files_before)) for file in w.files_read)
            for w in writes
        )
        == 1
    )
    assert_all_marts_are_current(warehouse, registry)


def test_merge_on_read_does_not_shuffle_mart(spark, built, bars):
    built.price_history.append(bars(stored_bar("A", GAP_DATE, 9.0)))
    refresh_daily_performance(built)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(built.mart_daily_performance.read())
    assert not re.search("SortMergeJoin.*Left(Anti|Outer)", plan)
