"""Publish staging models as views and marts as fully refreshed tables.

Every published model can also be queried by name with ``spark.sql``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.concurrency import run_concurrently
from closebook.config import RETURN_HORIZON_DAYS
from closebook.functions.dates import utc_now
from closebook.functions.sql import exprs, literal
from closebook.models import marts, staging
from closebook.operators.series import filter_to_lookback_window
from closebook.operators.union import union_all
from closebook.sources.warehouse import MART_TABLES, Warehouse


@dataclass(frozen=True)
class Models:
    """The DataFrames from one build of all five models."""

    stg_price_history: DataFrame
    stg_exchange_rates: DataFrame
    mart_daily_performance: DataFrame
    mart_executive_summary: DataFrame
    mart_currency_impact: DataFrame


def publish_staged_prices(history: DataFrame) -> DataFrame:
    return _publish_view("stg_price_history", staging.staged_prices(history))


def publish_staged_rates(rates: DataFrame) -> DataFrame:
    return _publish_view("stg_exchange_rates", staging.staged_rates(rates))


def publish_daily_performance(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    return _publish_table(
        warehouse, "mart_daily_performance", marts.daily_performance(prices)
    )


def publish_executive_summary(
    warehouse: Warehouse, snapshot: DataFrame, registry: DataFrame
) -> DataFrame:
    summary = marts.executive_summary(snapshot, registry, utc_now())
    return _publish_table(warehouse, "mart_executive_summary", summary)


def publish_currency_impact(
    warehouse: Warehouse, prices: DataFrame, rates: DataFrame, registry: DataFrame
) -> DataFrame:
    return _publish_table(
        warehouse,
        "mart_currency_impact",
        marts.currency_impact(prices, rates, registry),
    )


def publish_models(
    warehouse: Warehouse, history: DataFrame, raw_rates: DataFrame, registry: DataFrame
) -> Models:
    """Build all models from the raw layer in dependency order."""
    prices = publish_staged_prices(history)
    rates = publish_staged_rates(raw_rates)

    def publish_performance_and_summary() -> tuple[DataFrame, DataFrame]:
        performance = publish_daily_performance(warehouse, prices)
        recent = filter_to_lookback_window(
            warehouse.mart_daily_performance.read(), max(RETURN_HORIZON_DAYS)
        )
        snapshot = marts.latest_snapshot(recent)
        return performance, publish_executive_summary(warehouse, snapshot, registry)

    (performance, summary), impact = run_concurrently(
        warehouse.spark,
        publish_performance_and_summary,
        lambda: publish_currency_impact(warehouse, prices, rates, registry),
    )
    return Models(prices, rates, performance, summary, impact)


def open_models(warehouse: Warehouse) -> Models:
    """Load the last published models without rebuilding them."""
    return Models(
        stg_price_history=publish_staged_prices(warehouse.price_history.read()),
        stg_exchange_rates=publish_staged_rates(warehouse.exchange_rates.read()),
        **{
            name: _publish_view(name, getattr(warehouse, name).read())
            for name in MART_TABLES
        },
    )


def describe_models(models: Models) -> DataFrame:
    """Return one row per model with its materialization, row and series counts, and date range."""

    def describe_model(name: str, date_col: str, *series_cols: str) -> DataFrame:
        layer, materialization = (
            ("marts", "table") if name in MART_TABLES else ("staging", "view")
        )
        per_series = getattr(models, name).groupBy(*series_cols)
        series_stats = per_series.agg(
            *exprs(
                "count(*) AS size",
                f"min({date_col}) AS first",
                f"max({date_col}) AS last",
            )
        )
        return series_stats.selectExpr(
            f"{literal(name)} AS model",
            f"{literal(layer)} AS layer",
            f"{literal(materialization)} AS materialized",
            "coalesce(sum(size), 0) AS row_count",
            "count(*) AS series_count",
            "min(first) AS first_date",
            "max(last) AS last_date",
        )

    return union_all(
        [
            describe_model("stg_price_history", "price_date", "ticker"),
            describe_model(
                "stg_exchange_rates", "rate_date", "base_currency", "quote_currency"
            ),
            describe_model("mart_daily_performance", "price_date", "ticker"),
            describe_model("mart_executive_summary", "latest_price_date", "ticker"),
            describe_model("mart_currency_impact", "price_date", "ticker"),
        ]
    )


def _publish_view(name: str, df: DataFrame) -> DataFrame:
    published = df.drop("is_last_of_day")
    published.createOrReplaceTempView(name)
    return published


def _publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    return _publish_view(name, getattr(warehouse, name).overwrite(df))
