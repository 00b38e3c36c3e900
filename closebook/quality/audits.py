"""Data quality audits that identify the failing columns, keys and tickers."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs, literal
from closebook.operators.joins import join_large
from closebook.operators.union import union_all
from closebook.sources.scratch import materialize

BAR_RULES = {
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "close_outside_range": "low <= high AND (close > high OR close < low)",
    "negative_volume": "volume < 0",
}
STALE_RATE_DAYS = 7


def null_counts(
    df: DataFrame, table_name: str, required_cols: Collection[str]
) -> DataFrame:
    """Return one row per column with its null count. Only ``required_cols`` can fail."""
    stats_sql = ", ".join(
        f"struct({literal(column)} AS column_name, count(*) AS row_count,"
        f" count_if({column} IS NULL) AS null_count, {literal(column in required_cols)} AS required)"
        for column in df.columns
    )
    return (
        df.selectExpr(f"array({stats_sql}) AS columns")
        .selectExpr(f"{literal(table_name)} AS table_name", "inline(columns)")
        .selectExpr("*", "NOT required OR null_count = 0 AS passed")
    )


def find_duplicate_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in a column."""
    counts_df = df.filter(f"{column} IS NOT NULL").groupBy(column).count()
    return counts_df.filter("count > 1").selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(column)} AS column_name",
        f"string({column}) AS repeated_value",
        "count AS row_count",
    )


def find_duplicate_staging_keys(prices_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return duplicate keys in staging. Duplicates with a single distinct value are harmless."""

    def find_duplicates(
        model: str, df: DataFrame, series_cols: list[str], date_col: str, value_col: str
    ) -> DataFrame:
        value_counts_df = df.groupBy(*series_cols, date_col, value_col).count()
        key_counts_df = value_counts_df.groupBy(*series_cols, date_col).agg(
            *exprs("sum(count) AS row_count", "count(*) AS distinct_values")
        )
        return key_counts_df.filter("row_count > 1").selectExpr(
            f"{literal(model)} AS model",
            f"concat_ws('/', {', '.join(series_cols)}) AS series",
            f"{date_col} AS key_date",
            "row_count",
            "distinct_values",
        )

    currency_cols = ["base_currency", "quote_currency"]
    return union_all(
        [
            find_duplicates(
                "stg_price_history", prices_df, ["ticker"], "price_date", "close_price"
            ),
            find_duplicates(
                "stg_exchange_rates", rates_df, currency_cols, "rate_date", "rate"
            ),
        ]
    )


def bar_rule_violations(history_df: DataFrame) -> DataFrame:
    """Return the count and date range of invalid stored bars per ticker and violated rule."""
    rules_sql = ", ".join(
        f"if({cond}, {literal(rule)}, NULL)" for rule, cond in BAR_RULES.items()
    )
    invalid_df = history_df.filter(
        " OR ".join(f"({cond})" for cond in BAR_RULES.values())
    )
    violations_df = invalid_df.selectExpr(
        "ticker", "date", f"explode(array({rules_sql})) AS rule_name"
    )
    return (
        violations_df.filter("rule_name IS NOT NULL")
        .groupBy("ticker", "rule_name")
        .agg(
            *exprs(
                "count(*) AS failures",
                "min(date) AS first_date",
                "max(date) AS last_date",
            )
        )
    )


def find_inconsistent_ticker_names(prices_df: DataFrame) -> DataFrame:
    """Return each name's date range for tickers staged under multiple names, including null."""
    names_df = prices_df.groupBy("ticker", "ticker_name").agg(
        *exprs(
            "min(price_date) AS first_date",
            "max(price_date) AS last_date",
            "count(*) AS bars",
        )
    )
    names_df = materialize(names_df)
    inconsistent_df = names_df.groupBy("ticker").count().filter("count > 1")
    return join_large(names_df, inconsistent_df, ["ticker"], "semi")


def conversion_gaps(
    impact_df: DataFrame, stale_after_days: int = STALE_RATE_DAYS
) -> DataFrame:
    """Audit the currency mart per currency and month.

    Counts unconverted rows, stale rates and duplicate keys.
    """
    rate_age_df = impact_df.selectExpr(
        "*",
        "if(original_currency = 'ZAR', datediff(price_date, fx_rate_date), NULL) AS age",
    )
    per_key_df = rate_age_df.groupBy("original_currency", "ticker", "price_date").agg(
        *exprs(
            "count(*) AS size",
            "count_if(close_price_usd IS NULL) AS unconverted",
            f"count_if(age > {stale_after_days}) AS stale",
            "max(age) AS age",
        )
    )
    monthly_df = per_key_df.groupBy(
        *exprs("original_currency", "trunc(price_date, 'month') AS month_start")
    ).agg(
        *exprs(
            "sum(size) AS row_count",
            "sum(unconverted) AS unconverted",
            "sum(stale) AS stale",
            "max(age) AS max_rate_age",
            "count_if(size > 1) AS repeated_keys",
        )
    )
    return monthly_df.selectExpr(
        "*", "unconverted + stale + repeated_keys = 0 AS passed"
    )
