"""Stock split detection and price adjustment.

After a split the feed back-adjusts a ticker's full history, but the insert-only load keeps the old
prices, leaving a discontinuity in the stored series. Overlapping deliveries make this detectable:
several consecutive stored closes are redelivered scaled by the same factor.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    collect_list,
    expr,
    inline,
    ln,
    sort_array,
    struct,
    when,
)

from closebook.functions.sql import exprs
from closebook.ingest.bars import filter_registered
from closebook.maintenance.revisions import compare_with_feed
from closebook.operators.joins import lookup
from closebook.operators.merge import upsert
from closebook.operators.series import BY_TICKER, series_window_sql
from closebook.sources.schemas import PRICES
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

# Just below 5-for-4, the smallest common split. Smaller changes are treated as corrections.
MIN_SPLIT_RATIO = 1.2


def find_splits(
    history: DataFrame,
    landed: DataFrame,
    registry: DataFrame,
    min_ratio: float = MIN_SPLIT_RATIO,
) -> DataFrame:
    """Detect splits of registered tickers that are applied in the feed but not in the stored bars.

    Prices dated before ``split_date`` and loaded before ``adjusted_at`` must be multiplied by
    ``factor``. ``evidence_days`` is the number of restated closes that support the split.
    """
    log_threshold = math.log(min_ratio)
    compared = compare_with_feed(history, landed).filter(
        "(fetched_at <= ingested_at) IS NOT TRUE"
    )
    segments = _segment_by_ratio(filter_registered(compared, registry), log_threshold)

    def lead_sql(column: str) -> str:
        return f"lead({column}) OVER ({series_window_sql(['ticker'], 'stretch')})"

    candidates = segments.selectExpr(
        "ticker",
        f"coalesce({lead_sql('first_date')}, date_add(last_date, 1)) AS split_date",
        "ratio AS factor",
        f"{lead_sql('first_close')} / last_close AS stored_jump",
        f"least(first_fetched_at, {lead_sql('first_loaded_at')}) AS seen_at",
        "last_fetched_at",
        "last_loaded_at",
        "evidence_days",
    )
    return _resolve_split_factors(candidates, log_threshold).selectExpr(
        "ticker",
        "split_date",
        "factor",
        # If an unadjusted bar was loaded later, move the adjustment time to just after that load.
        "greatest(seen_at, last_loaded_at + INTERVAL 1 MICROSECOND) AS adjusted_at",
        "evidence_days",
    )


def _resolve_split_factors(candidates: DataFrame, log_threshold: float) -> DataFrame:
    """Keep the segment boundaries that are splits, processing each ticker from newest to oldest.

    A ratio includes every later split the feed had applied by fetch time, so those are divided out.
    The residual factor is a split if it meets the threshold and reduces the jump in stored closes.
    """

    def append_if_split(splits: Column, candidate: Column) -> Column:
        later_splits = F.filter(
            splits, lambda s: s["seen_at"] <= candidate["last_fetched_at"]
        )
        factor = aggregate(
            later_splits, candidate["factor"], lambda acc, s: acc / s["factor"]
        )
        jump = coalesce(candidate["stored_jump"], factor)
        is_split = (F.abs(ln(factor)) >= log_threshold) & (
            F.abs(ln(jump / factor)) < F.abs(ln(jump))
        )
        appended = array_append(splits, candidate.withField("factor", factor))
        return when(is_split, appended).otherwise(splits)

    newest_first = sort_array(collect_list(struct(*candidates.columns)), asc=False)
    per_ticker = candidates.groupBy("ticker").agg(newest_first.alias("ends"))
    return per_ticker.select(
        inline(aggregate("ends", F.slice("ends", 1, 0), append_if_split))
    )


def _segment_by_ratio(compared: DataFrame, log_threshold: float) -> DataFrame:
    """Segment each ticker's series at sustained level shifts in the feed-to-stored ratio.

    A 3-row rolling median removes one-day outliers, which are feed errors or late bars, not splits.
    """
    neighbours = (
        f"lag(ratio, 1, 1D) OVER ({BY_TICKER}), lead(ratio, 1, 1D) OVER ({BY_TICKER})"
    )
    smoothed = compared.selectExpr(
        "*", f"sort_array(array(ratio, {neighbours}))[1] AS level"
    )
    inliers = smoothed.filter(f"abs(ln(ratio / level)) < {log_threshold}")
    flagged = inliers.selectExpr(
        "*",
        f"abs(ln(level / lag(level) OVER ({BY_TICKER}))) >= {log_threshold} AS jumps",
    )
    segmented = flagged.selectExpr(
        "*", f"count_if(jumps) OVER ({BY_TICKER}) AS stretch"
    )
    return segmented.groupBy("ticker", "stretch").agg(
        *exprs(
            "median(ratio) AS ratio",
            "count(*) AS evidence_days",
            "min(price_date) AS first_date",
            "max(price_date) AS last_date",
            "min_by(stored_close, price_date) AS first_close",
            "max_by(stored_close, price_date) AS last_close",
            "min(ingested_at) AS first_loaded_at",
            "max(ingested_at) AS last_loaded_at",
            "min(fetched_at) AS first_fetched_at",
            "max_by(fetched_at, price_date) AS last_fetched_at",
        )
    )


def with_split_factor(
    history: DataFrame, splits: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``split_factor``: the product of the split factors that apply to each bar, or 1."""
    per_ticker = splits.groupBy("ticker").agg(
        expr(
            "sort_array(collect_list(struct(split_date, adjusted_at, factor))) AS splits"
        )
    )
    split_applies = "date < s.split_date AND (ingested_at >= s.adjusted_at) IS NOT TRUE"
    product = (
        f"aggregate(splits, 1D, (total, s) -> total * if({split_applies}, s.factor, 1))"
    )
    return lookup(history, per_ticker, ["ticker"], how).selectExpr(
        *history.columns, f"coalesce({product}, 1D) AS split_factor"
    )


def rebase_splits(table: Table, landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Back-adjust the stored prices that predate a split, and return the applied splits.

    Volumes and ingestion timestamps are unchanged. The operation is idempotent: the adjustment
    removes the discontinuity, so a rerun detects no splits.
    """
    history = table.prepare().read()
    splits = materialize(find_splits(history, landed, registry))
    adjusted_prices = {column: expr(f"{column} * split_factor") for column in PRICES}
    upsert(
        table, with_split_factor(history, splits, "inner").withColumns(adjusted_prices)
    )
    return splits
