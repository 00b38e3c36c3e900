"""Publish the dashboard datasets with display labels as column names."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from closebook.concurrency import run_concurrently
from closebook.functions.sql import literal
from closebook.models.publish import Models
from closebook.operators.union import union_all
from closebook.reports import charts
from closebook.sources.warehouse import Warehouse

# Display labels for each chart, in column order.
LABELS = {
    "market_overview": (
        "Asset",
        "Ticker",
        "Latest Price",
        "1D Return %",
        "7D Return %",
        "30D Return %",
        "30D Volatility",
        "As Of",
    ),
    "indexed_prices": ("Date", "Asset", "Indexed Price (Base=100)"),
    "fx_trend": ("Date", "Currency", "USD Rate"),
    "volatility": ("Asset", "30D Volatility (Daily Return Std Dev)", "As Of"),
    "benchmark_correlation": ("Asset", "Correlation vs SPY"),
}


def publish_dashboard(
    warehouse: Warehouse, models: Models, registry: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Overwrite the five datasets from a single model build and return them as stored."""
    builders = {
        "market_overview": lambda: charts.market_overview(
            models.mart_executive_summary
        ),
        "indexed_prices": lambda: charts.indexed_prices(
            models.stg_price_history, registry, as_of
        ),
        "fx_trend": lambda: charts.fx_trend(models.stg_exchange_rates, as_of),
        "volatility": lambda: charts.volatility_ranking(models.mart_executive_summary),
        "benchmark_correlation": lambda: charts.benchmark_correlation(
            models.mart_daily_performance, as_of
        ),
    }

    def publish(chart: str) -> DataFrame:
        labelled = builders[chart]().toDF(*LABELS[chart])
        path = warehouse.dashboard_path(chart)
        labelled.write.mode("overwrite").parquet(path)
        return warehouse.spark.read.schema(labelled.schema).parquet(path)

    datasets = run_concurrently(
        warehouse.spark, *(partial(publish, chart) for chart in LABELS)
    )
    return dict(zip(LABELS, datasets, strict=True))


def describe_dashboard(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per chart and column, with its row count and non-null count."""

    def describe(chart: str, dataset: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"struct({position} AS column_position, {literal(label)} AS column_label,"
            f" count(*) AS row_count, count(`{label}`) AS filled_count)"
            for position, label in enumerate(dataset.columns, start=1)
        )
        counts = dataset.selectExpr(f"array({column_structs}) AS columns")
        return counts.selectExpr(f"{literal(chart)} AS chart", "inline(columns)")

    return union_all(describe(chart, dataset) for chart, dataset in datasets.items())
