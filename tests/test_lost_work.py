"""Results must not change when failed tasks are retried or shuffles are recomputed."""

import pytest
from pyspark import TaskContext

from closebook.models.marts import PERFORMANCE_COLUMNS, daily_performance
from closebook.models.staging import staged_prices
from closebook.operators.merge import MergeCounts, insert_new
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from tests.support import assert_matches_spec, days_ago, make_df, stored_bar


def fail_first_task_attempt(df):
    """Return the same rows, making each task that reads them fail at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up task failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_merge_writes_and_counts_rows_exactly_once_on_task_retry(spark, warehouse):
    bars = make_df(
        spark,
        schemas.PRICE_HISTORY,
        [stored_bar("A", days_ago(n), 1) for n in range(90)],
    )
    table = warehouse.price_history
    table.append(fail_first_task_attempt(bars.filter(f"date > '{days_ago(10)}'")))
    assert insert_new(table, fail_first_task_attempt(bars)) == MergeCounts(
        inserted=80, already_existed=10
    )
    assert table.read().count() == 90


@pytest.mark.usefixtures("tight_limits")
def test_mart_with_sliced_windows_is_deterministic_on_recompute(spark, awkward_dir):
    history = fail_first_task_attempt(
        InputFolder(spark, awkward_dir).price_history.repartition(3)
    )
    mart = daily_performance(staged_prices(history))
    for _ in range(2):
        # Each new DataFrame recomputes all shuffles.
        assert_matches_spec(
            mart.select(PERFORMANCE_COLUMNS), "mart_daily_performance", awkward_dir
        )
