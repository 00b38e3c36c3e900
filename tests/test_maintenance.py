from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from closebook.maintenance import queries
from closebook.maintenance.housekeeping import compact, deduplicate_keys
from closebook.maintenance.revisions import apply_corrections
from closebook.maintenance.splits import find_splits, rebase_splits
from closebook.models.closes import daily_returns
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    asset,
    days_ago,
    make_df,
    landed_bar,
    nightly_load_time,
    physical_plan,
    stored_bar,
    write_folder,
    capture_writes,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputFolder(spark, awkward_dir)


@pytest.fixture
def table(inputs, warehouse):
    warehouse.price_history.bulk_load(inputs.price_history)
    return warehouse.price_history


def test_corrections_can_be_applied_twice(inputs, table):
    apply_corrections(table, inputs.price_bars, inputs.asset_registry)
    once = table.read().collect()
    again = apply_corrections(table, inputs.price_bars, inputs.asset_registry)
    assert {row.action for row in again.collect()} == {"updated"}
    assert_same_rows(table.read().collect(), once)


def test_stored_bars_are_not_shuffled_to_meet_many_corrections(spark, tmp_path):
    keys = [(ticker, days_ago(age)) for age in range(90) for ticker in "AB"]
    folder = write_folder(
        tmp_path / "inputs",
        asset_registry=[asset("A"), asset("B")],
        price_history=[stored_bar(*key, 1.0) for key in keys[10:]],
        price_bars=[landed_bar(n, *key, 2.0) for n, key in enumerate(keys[:100])],
    )
    with patch.multiple(
        "closebook.operators.joins", MAX_BROADCAST_ROWS=10, _UNCOUNTED_BYTES=0
    ):
        writes, result = capture_writes(
            lambda: queries.upsert_price_corrections(spark, folder)
        )
    (rewrite,) = (write.plan for write in writes if "Union" in write.plan)
    assert "SortMergeJoin" not in rewrite + physical_plan(result)
    assert_matches_spec(result, "upsert_price_corrections", folder)


def test_a_repair_neither_loses_nor_doubles_a_row_even_after_a_stop(
    inputs, table, warehouse
):
    stop = patch(
        "closebook.maintenance.housekeeping.upsert", side_effect=KeyboardInterrupt
    )
    with stop, pytest.raises(KeyboardInterrupt):
        deduplicate_keys(table, warehouse.repeated_bars)
    assert not deduplicate_keys(table, warehouse.repeated_bars).isEmpty()
    assert deduplicate_keys(table, warehouse.repeated_bars).isEmpty()
    kept_and_removed = table.read().union(warehouse.repeated_bars.read())
    assert_same_rows(kept_and_removed.collect(), inputs.price_history.collect())


def test_one_month_is_compacted_without_touching_the_others(inputs, table):
    def files_by_month():
        return Counter(
            file.parent.name for file in Path(table.path).glob("*/*.parquet")
        )

    table.append(inputs.price_history.repartition(3))
    before = files_by_month()
    rows = table.read().collect()
    compact(table, [date(2025, 5, 1)])
    assert before["month=2025-05-01"] == 4
    assert files_by_month() == {**before, "month=2025-05-01": 1}
    assert_same_rows(table.read().collect(), rows)


def test_compacting_the_sample_table(spark, sample_dir):
    months = queries.compact_price_history(spark, sample_dir)
    assert_matches_spec(months.drop("file_count"), "monthly_contents", sample_dir)
    assert {row.file_count for row in months.collect()} == {1}


# Per made-up ticker: its splits as {days ago: factor}, and how far back its deliveries reach.
SPLIT_SCENARIOS = {
    "HALVED": ({10: 0.5}, 7),
    "REVERSED": ({20: 10.0}, 7),
    "TWICE": ({25: 0.5, 8: 0.5}, 7),
    "TWICE_BACKFILLED": ({25: 0.2, 8: 0.5}, 40),
    "NOT_YET_STORED": ({1: 0.25}, 7),
    "UNSPLIT": ({}, 7),
}


def test_a_rebase_puts_every_stored_bar_on_the_feeds_latest_scale(spark, warehouse):
    def quoted(splits, age, seen_at_age):
        close = 100.0 + age % 5
        for split_age, factor in splits.items():
            close /= factor if seen_at_age > split_age else 1
        return close

    # One bar is loaded late, on whatever scale then holds, and one is stored in cents.
    loaded_at_age, error = {12: 4}, {16: 100}
    stored, landed, expected = [], [], []
    for ticker, (splits, reach) in SPLIT_SCENARIOS.items():
        for age in range(3, 60):
            loaded = loaded_at_age.get(age, age)
            close = quoted(splits, age, loaded) * error.get(age, 1)
            ingested_at = nightly_load_time(days_ago(loaded))
            stored.append(
                stored_bar(ticker, days_ago(age), close, ingested_at=ingested_at)
            )
            expected.append(
                (ticker, days_ago(age), quoted(splits, age, 0) * error.get(age, 1), 10)
            )
        for fetch in range(35):
            for age in range(fetch, fetch + reach):
                bar = landed_bar(
                    len(landed), ticker, days_ago(age), quoted(splits, age, fetch)
                )
                landed.append(bar | {"fetched_at": nightly_load_time(days_ago(fetch))})

    table = warehouse.price_history
    table.append(make_df(spark, schemas.PRICE_HISTORY, stored))
    bars = make_df(spark, schemas.PRICE_BARS, landed)
    registry = make_df(spark, schemas.ASSET_REGISTRY, map(asset, SPLIT_SCENARIOS))
    found = rebase_splits(table, bars, registry).select("ticker", "factor")
    known = [
        (t, factor)
        for t, (splits, _) in SPLIT_SCENARIOS.items()
        for factor in splits.values()
    ]
    assert_same_rows(found.collect(), known)
    assert_same_rows(
        table.read().select("ticker", "date", "low", "volume").collect(), expected
    )
    assert rebase_splits(table, bars, registry).isEmpty()


def test_sample_returns_no_longer_jump_at_splits(spark, large_dir):
    inputs = InputFolder(spark, large_dir)
    splits = queries.pending_splits(spark, large_dir).withColumnRenamed(
        "split_date", "price_date"
    )
    rebased = queries.rebase_split_history(spark, large_dir)

    def jumps(history):
        at_splits = daily_returns(history).join(splits, ["ticker", "price_date"])
        return at_splits.filter("abs(return_pct) > 30").count()

    assert jumps(inputs.price_history) > 30 and jumps(rebased) == 0
    assert rebased.count() == inputs.price_history.count()
    untouched = rebased.filter("split_factor = 1").drop("split_factor")
    assert untouched.exceptAll(inputs.price_history).isEmpty()
    assert find_splits(rebased, inputs.price_bars, inputs.asset_registry).isEmpty()
