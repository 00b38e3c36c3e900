"""Test models, reports and quality checks on synthetic data small enough to verify by hand."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, rand

from closebook.models.marts import daily_performance
from closebook.models.publish import publish_daily_performance, publish_models
from closebook.models.staging import staged_prices
from closebook.quality.gate import check_models
from closebook.reports import charts, queries
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    asset,
    make_df,
    physical_plan,
    settings,
    stored_bar,
    stored_rate,
    capture_writes,
)

AS_OF = date(2024, 2, 5)


def day(month_day):
    return date.fromisoformat(f"2024-{month_day}")


def make_price_series(ticker, closes):
    return [
        stored_bar(ticker, day(month_day), close, ticker_name=ticker)
        for month_day, close in closes.items()
    ]


HISTORY = [
    *make_price_series(
        "SPY", {"01-02": 100, "01-03": 102, "01-04": 101, "01-05": 104, "01-25": 103}
    ),
    *make_price_series("SPY", {"01-26": 105, "01-31": 108, "02-02": 110}),
    *make_price_series(
        "RAND", {"01-02": 3000, "01-03": None, "01-04": 3150, "01-05": 3087}
    ),
    *make_price_series("RAND", {"01-25": 3200.123456, "02-02": 3100}),
    stored_bar("RAND", day("01-26"), 9999, volume=0),
    stored_bar("RAND", day("01-31"), 9999, volume=None),
    *make_price_series("FLAT", {"01-26": 50, "01-31": 50, "02-02": 50}),
    *make_price_series("ZERO", {"01-02": 10, "01-03": 0, "01-04": 5}),
    *make_price_series("COIN", {"02-03": 43000}),
]
RATES = [
    stored_rate("ZAR", day("01-04"), 18.5),
    stored_rate("ZAR", day("01-24"), 18.7654321),
    stored_rate("ZAR", day("02-02"), 19.0),
    stored_rate("ZAR", day("02-05"), 20.0),
    stored_rate("ZAR", day("01-25"), 21.0, base_currency="EUR"),
    stored_rate("NGN", day("01-25"), 1500.0),
]


@pytest.fixture(scope="module")
def registry(spark):
    assets = [asset("SPY"), asset("RAND", currency="ZAR"), asset("ZERO")]
    assets.append(asset("FLAT", charted=False))
    return make_df(spark, schemas.ASSET_REGISTRY, assets)


@pytest.fixture(scope="module")
def models(spark, registry):
    history = make_df(spark, schemas.PRICE_HISTORY, HISTORY)
    rates = make_df(spark, schemas.EXCHANGE_RATES, RATES)
    return publish_models(Warehouse.sandbox(spark), history, rates, registry)


def collect_by_date(df, ticker, *columns):
    ticker_df = (
        df.filter(col("ticker") == ticker).orderBy("price_date").select(*columns)
    )
    return [tuple(row) for row in ticker_df.collect()]


def test_daily_metrics_skip_filtered_bars_and_handle_zero_closes(models):
    metrics = ("daily_return_pct", "rolling_7d_avg_price", "rolling_30d_volatility")
    mart = models.mart_daily_performance
    assert collect_by_date(mart, "RAND", *metrics) == [
        (None, 3000, None),
        (5.0, 3075, None),
        (-2.0, 3079, 4.9497),
        (3.6645, 3109.2809, 3.7164),
        (-3.1287, 3107.4247, 4.0452),
    ]
    assert collect_by_date(mart, "ZERO", *metrics) == [
        (None, 10, None),
        (-100, 5, None),
        (None, 5, None),
    ]
    assert collect_by_date(mart, "SPY", *metrics)[-2:] == [
        (2.8571, 103.2857, 1.8128),
        (1.8519, 104.7143, 1.6677),
    ]


def test_volatility_uses_30_row_rolling_window(spark):
    bars = [stored_bar("A", AS_OF + timedelta(n), 110 if n else 100) for n in range(33)]
    mart = daily_performance(staged_prices(make_df(spark, schemas.PRICE_HISTORY, bars)))
    volatility = [
        row[0] for row in collect_by_date(mart, "A", "rolling_30d_volatility")
    ]
    assert (
        volatility[:2] == [None, None]
        and all(volatility[2:31])
        and volatility[31:] == [0, 0]
    )


def test_volatility_is_null_below_min_returns(models):
    mart = daily_performance(models.stg_price_history, min_returns=7)
    assert collect_by_date(mart, "SPY", "rolling_30d_volatility") == [(None,)] * 7 + [
        (1.6677,)
    ]


def test_daily_metrics_are_independent_of_future_bars_and_row_order(spark, awkward_dir):
    prices = staged_prices(InputFolder(spark, awkward_dir).price_history)
    date_filter = "price_date < '2025-06-01'"
    shuffled = prices.filter(date_filter).orderBy(rand(1)).repartition(5)
    assert_same_rows(
        daily_performance(shuffled).collect(),
        daily_performance(prices).filter(date_filter).collect(),
    )


def test_summary_lookback_uses_calendar_days_from_latest_bar_per_ticker(spark, models):
    summary = spark.sql("SELECT * FROM mart_executive_summary")
    assert summary.select("summary_generated_at").dropna().distinct().count() == 1
    assert_same_rows(
        summary.drop(
            "ticker_name", "rolling_7d_avg_price", "summary_generated_at"
        ).collect(),
        [
            ("SPY", "USD", day("02-02"), 110.0, 1.85, 4.76, 7.84, 1.6677),
            ("FLAT", "USD", day("02-02"), 50.0, 0.0, 0.0, None, 0.0),
            ("RAND", "ZAR", day("02-02"), 3100.0, -3.13, -3.13, 3.33, 4.0452),
            ("ZERO", "USD", day("01-04"), 5.0, None, None, None, None),
            ("COIN", "USD", day("02-03"), 43000.0, None, None, None, None),
        ],
    )


def test_zar_prices_use_latest_usd_rate_as_of_price_date(models):
    columns = ("zar_rate", "fx_rate_date", "close_price_usd")
    assert collect_by_date(models.mart_currency_impact, "RAND", *columns) == [
        (None, None, None),
        (18.5, day("01-04"), 170.2703),
        (18.5, day("01-04"), 166.8649),
        (18.765432, day("01-24"), 170.5329),
        (19.0, day("02-02"), 163.1579),
    ]


def test_reports_are_sorted_in_display_order(models, registry):
    def collect_assets(report):
        return [row.asset for row in report.collect()]

    summary = models.mart_executive_summary
    assert collect_assets(charts.market_overview(summary)) == [
        "SPY",
        "FLAT",
        "RAND",
        "COIN",
        "ZERO",
    ]
    assert collect_assets(charts.volatility_ranking(summary)) == ["RAND", "SPY", "FLAT"]
    assert collect_assets(charts.return_ranking(summary)) == [
        "SPY",
        "RAND",
        "COIN",
        "FLAT",
        "ZERO",
    ]

    correlations = charts.benchmark_correlation(
        models.mart_daily_performance, AS_OF
    ).collect()
    assert correlations == [("FLAT", None), ("ZERO", None), ("RAND", -0.933)]

    indexed = charts.indexed_prices(models.stg_price_history, registry, AS_OF).collect()
    assert len(indexed) == 16 and indexed == sorted(indexed)
    last_points = {row.asset: row.indexed_price for row in indexed}
    assert last_points == {"SPY": 110, "RAND": 103.33, "ZERO": 50}

    trend = charts.fx_trend(models.stg_exchange_rates, AS_OF).collect()
    assert [row.usd_rate for row in trend] == [18.765432, 1500, 21, 19, 20]


def test_quality_gate_passes_valid_models_and_reports_each_failure_type(models):
    assert [row.passed for row in check_models(models).collect()] == [True] * 19

    def add_duplicate_with_null_name(df):
        return df.union(
            df.filter("ticker = 'COIN'").withColumn("ticker_name", lit(None))
        )

    invalid_models = replace(
        models,
        stg_price_history=add_duplicate_with_null_name(models.stg_price_history),
        mart_executive_summary=add_duplicate_with_null_name(
            models.mart_executive_summary
        ),
    )
    assert_same_rows(
        check_models(invalid_models).filter("NOT passed").drop("passed").collect(),
        [
            ("stg_price_history", "not_null", "ticker_name", 1),
            ("stg_price_history", "unique_combination", "ticker,price_date", 1),
            ("mart_executive_summary", "not_null", "ticker_name", 1),
            ("mart_executive_summary", "unique", "ticker", 1),
        ],
    )


def test_daily_mart_uses_single_shuffle_and_predicate_pushdown(spark, sample_dir):
    history = InputFolder(spark, sample_dir).price_history
    plan = physical_plan(daily_performance(staged_prices(history)))
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert "GreaterThan(volume,0)" in plan


def test_published_daily_mart_has_12_columns_and_one_file_per_month(
    spark, warehouse, sample_dir
):
    prices = staged_prices(InputFolder(spark, sample_dir).price_history)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        published = publish_daily_performance(warehouse, prices)
    assert spark.table("mart_daily_performance").columns == published.columns
    months = [
        file.partition("/")[0] for file in warehouse.mart_daily_performance.files()
    ]
    assert len(published.columns) == 12 and len(months) == len(set(months)) > 12


def test_indexed_chart_scans_price_table_once(spark, sample_dir):
    writes, report = capture_writes(
        lambda: queries.report_indexed_prices_year(spark, sample_dir)
    )
    assert [write.plan.count("volume:bigint") for write in writes] == [1]
    assert not any("price_history" in file for file in report.inputFiles())


def test_correlation_chart_processes_only_recent_bars(spark, sample_dir):
    prices = staged_prices(InputFolder(spark, sample_dir).price_history)
    recent_count = prices.filter("price_date >= '2025-04-01'").count()
    (write,), report = capture_writes(
        lambda: queries.report_benchmark_correlation(spark, sample_dir)
    )
    assert (
        recent_count
        < write.rows
        <= recent_count + prices.select("ticker").distinct().count()
    )
    _, pre_shuffle_plan = write.plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert not any("price_history" in file for file in report.inputFiles())
