"""Incremental mart refresh, with cost that scales with the data appended to the raw layer.

A full build runs on the first refresh, after stored bars are rewritten, or after an incomplete
build. Progress is checkpointed last and every step is idempotent, so an interrupted refresh is safe
to rerun.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from closebook.concurrency import run_concurrently
from closebook.functions.dates import utc_now
from closebook.functions.sql import literal
from closebook.models import marts
from closebook.models.fx import effective_periods
from closebook.models.metastore import register_warehouse
from closebook.models.progress import SourceFileTracker
from closebook.models.publish import publish_daily_performance, publish_models
from closebook.models.reach import Reach, recent_days
from closebook.models.staging import staged_prices, staged_rates
from closebook.operators.merge import merge_changes, upsert, write_differences
from closebook.operators.union import union_all
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.table import Table
from closebook.sources.warehouse import DAY_KEY, MART_TABLES, Warehouse

# Bars are append-only, so an existing key can change only in these columns or by gaining rows.
# The daily return is omitted because it is derived from the previous close.
_METRIC_COLUMNS = (
    "prev_close_price",
    "rolling_7d_avg_price",
    "rolling_30d_volatility",
    "is_last_of_day",
)
_CONVERSION_COLUMNS = ("original_currency", "zar_rate", "fx_rate_date")


def refresh_daily_performance(warehouse: Warehouse) -> DataFrame:
    """Refresh the daily mart from the stored bars, and return its new or changed rows."""
    history = warehouse.price_history
    mart = warehouse.mart_daily_performance
    tracker = _daily_progress(warehouse)
    if _can_refresh_incrementally(warehouse, tracker, mart):
        if tracker.is_current:
            return mart.read(months=[]).select(marts.PERFORMANCE_COLUMNS)
        scope = Reach.of(
            staged_prices(tracker.appended(history)), warehouse.recent_days
        )
        recomputed = materialize(
            scope.affected(_recompute_daily_metrics(warehouse, scope))
        )
        new_rows = _refresh_daily(warehouse, scope, recomputed)
    else:
        prices = staged_prices(history.read())
        rebuilt, _ = run_concurrently(
            warehouse.spark,
            lambda: publish_daily_performance(warehouse, prices),
            lambda: warehouse.recent_days.overwrite(recent_days(prices)),
        )
        new_rows = rebuilt.distinct()
    tracker.record()
    register_warehouse(warehouse)
    return new_rows


def refresh_models(warehouse: Warehouse, registry: DataFrame) -> None:
    """Refresh all three marts from the stored bars and rates, including late-arriving data.

    Only rows affected by new data are updated, so a registry change requires a full build.
    """
    history = warehouse.price_history
    rates = warehouse.exchange_rates
    tracker = _models_progress(warehouse)
    with scratch_scope():
        if not _can_refresh_incrementally(
            warehouse, tracker, *(getattr(warehouse, m) for m in MART_TABLES)
        ):
            publish_models(warehouse, history.read(), rates.read(), registry)
            warehouse.recent_days.overwrite(
                recent_days(warehouse.mart_daily_performance.read())
            )
        elif not tracker.is_current:
            scope = Reach.of(
                staged_prices(tracker.appended(history)), warehouse.recent_days
            )
            metrics = materialize(_recompute_daily_metrics(warehouse, scope))
            new_rates = tracker.appended(rates)
            run_concurrently(
                warehouse.spark,
                lambda: _refresh_daily(warehouse, scope, scope.affected(metrics)),
                lambda: _refresh_summary(warehouse, scope, metrics, registry),
                lambda: _refresh_currency(
                    warehouse, scope, metrics, new_rates, registry
                ),
            )
    tracker.record()
    register_warehouse(warehouse)


@contextmanager
def keeping_progress(warehouse: Warehouse) -> Iterator[None]:
    """Keep up-to-date marts marked as current while a job moves unchanged raw rows to new files."""
    loaders = [
        load
        for load in (_daily_progress, _models_progress)
        if load(warehouse).is_current
    ]
    yield
    for load in loaders:
        load(warehouse).record()


def _daily_progress(warehouse: Warehouse) -> SourceFileTracker:
    return SourceFileTracker(
        warehouse.applied_files("daily_performance"), warehouse.price_history.prepare()
    )


def _models_progress(warehouse: Warehouse) -> SourceFileTracker:
    sources = (warehouse.price_history.prepare(), warehouse.exchange_rates.prepare())
    return SourceFileTracker(warehouse.applied_files("models"), *sources)


def _can_refresh_incrementally(
    warehouse: Warehouse, tracker: SourceFileTracker, *targets: Table
) -> bool:
    tables = (warehouse.recent_days, *targets)
    return tracker.only_appended and all(
        table.prepare().is_complete() for table in tables
    )


def _recompute_daily_metrics(warehouse: Warehouse, scope: Reach) -> DataFrame:
    """Recompute the affected rows of the daily mart.

    The result also includes the preceding lookback rows, in which only the prices are valid.
    """
    if scope.first_read is None:
        return warehouse.mart_daily_performance.read_files([])
    bars = staged_prices(warehouse.price_history.read_from(scope.first_read))
    return marts.daily_performance(scope.needed(bars))


def _refresh_daily(
    warehouse: Warehouse, scope: Reach, recomputed: DataFrame
) -> DataFrame:
    mart = warehouse.mart_daily_performance
    output_columns = marts.PERFORMANCE_COLUMNS
    if scope.first_affected is None:
        return mart.read(months=[]).select(output_columns)
    existing = mart.read_chosen(scope.affected, scope.first_affected)
    changed = write_differences(
        mart, existing.select(*DAY_KEY, *_METRIC_COLUMNS), recomputed
    )
    return changed.select(output_columns).subtract(existing.select(output_columns))


def _refresh_summary(
    warehouse: Warehouse, scope: Reach, metrics: DataFrame, registry: DataFrame
) -> None:
    if scope.first_read is not None:
        summary = marts.executive_summary(
            marts.latest_snapshot(metrics), registry, utc_now()
        )
        upsert(warehouse.mart_executive_summary, summary)


def _refresh_currency(
    warehouse: Warehouse,
    scope: Reach,
    metrics: DataFrame,
    new_rates: DataFrame,
    registry: DataFrame,
) -> None:
    """Refresh the currency mart rows affected by new rates or bars.

    A new ZAR rate affects every ticker until the next rate. On other dates, only new bars matter.
    """
    rates = staged_rates(warehouse.exchange_rates.read())
    periods = effective_periods(staged_rates(new_rates), rates, "ZAR")
    if not periods and scope.first_affected is None:
        return
    period_filters = (
        f"price_date >= {literal(start)}"
        + (f" AND price_date < {literal(end)}" if end else "")
        for start, end in periods
    )
    has_new_rate = f"({' OR '.join(period_filters) or 'false'})"

    mart = warehouse.mart_currency_impact
    price_dfs, existing_dfs = [], []
    if periods:
        start_date = periods[0][0]
        price_dfs.append(
            staged_prices(warehouse.price_history.read_from(start_date)).filter(
                has_new_rate
            )
        )
        existing_dfs.append(mart.read().filter(has_new_rate))
    if scope.first_affected is not None:
        outside_periods = (
            f"price_date >= {literal(scope.first_affected)} AND NOT {has_new_rate}"
        )
        price_dfs.append(scope.affected(metrics.filter(outside_periods)))
        existing_dfs.append(
            mart.read_chosen(scope.affected, scope.first_affected).filter(
                outside_periods
            )
        )
    closes = union_all(
        df.select(*DAY_KEY, "ticker_name", "close_price") for df in price_dfs
    )
    conversions = union_all(existing_dfs).select(*DAY_KEY, *_CONVERSION_COLUMNS)
    merge_changes(mart, conversions, marts.currency_impact(closes, rates, registry))
