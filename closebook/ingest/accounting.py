"""Ingestion metrics per ticker and per delivery."""

import math
from datetime import date

from pyspark.sql import DataFrame

from closebook.config import DAILY_LOOKBACK_DAYS
from closebook.functions.dates import in_lookback
from closebook.functions.sql import exprs
from closebook.ingest.bars import (
    deduplicate_bars,
    keyed_bars,
    cast_bars,
    with_reject_reason,
)
from closebook.operators.groups import Crowds
from closebook.sources.warehouse import BAR_KEY

# Target number of bars per deduplication task, as a multiple of the group size limit.
_GROUPS_PER_TASK = 5


def ticker_coverage(
    landed: DataFrame,
    registry: DataFrame,
    as_of: date,
    lookback_days: int = DAILY_LOOKBACK_DAYS,
) -> DataFrame:
    """Summarise coverage per registered ticker. A load succeeds even if a ticker has no data."""
    skew_stats = Crowds.count(landed, ["ticker"])
    min_partitions = math.ceil(landed.count() / (_GROUPS_PER_TASK * skew_stats.limit))
    num_partitions = max(
        min_partitions, landed.sparkSession.sparkContext.defaultParallelism
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        """Salt and repartition before deduplicating, as a task tracks each distinct row it sees."""
        salted = df.selectExpr("*", f"pmod(xxhash64(*), {skew_stats.parts}) AS _part")
        return salted.repartition(num_partitions, "ticker", "_part").distinct()

    bars = cast_bars(landed).select("ticker", "date", "delivery_id", "bar_id")
    dated = bars.filter("date IS NOT NULL").select("ticker", "delivery_id")
    deliveries = (
        deduplicate(dated)
        .groupBy("ticker")
        .agg(*exprs("count(delivery_id) AS deliveries"))
    )
    # Count distinct dates with one bitmap per 64-day bucket.
    by_bucket = deduplicate(bars).groupBy(
        *exprs("ticker", "shiftright(unix_date(date), 6)")
    )
    bucket_stats = by_bucket.agg(
        *exprs(
            "count(date) AS bars_fetched",
            "count_if(date IS NULL) AS bars_failed",
            "bit_count(bit_or(shiftleft(1L, unix_date(date) & 63))) AS days",
            "min(date) AS first_date",
            "max(date) AS last_date",
            f"bool_or({in_lookback('date', as_of, lookback_days)}) AS recent",
        )
    )
    ticker_stats = bucket_stats.groupBy("ticker").agg(
        *exprs(
            *(
                f"sum({column}) AS {column}"
                for column in ("bars_fetched", "bars_failed", "days")
            ),
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "bool_or(recent) AS recent",
        )
    )
    count_columns = ("bars_fetched", "bars_failed", "deliveries", "days")
    coverage = registry.join(ticker_stats, "ticker", "left").join(
        deliveries, "ticker", "left"
    )
    return coverage.selectExpr(
        "ticker",
        "ticker_name",
        *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        "first_date",
        "last_date",
        """CASE WHEN recent THEN 'ok'
                WHEN last_date IS NOT NULL THEN 'no_recent_data'
                ELSE 'no_data' END AS status""",
    )


def delivery_counts(
    landed: DataFrame, registry: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the bars per delivery that are new, already in ``history``, or rejected."""
    bars = with_reject_reason(landed, registry).selectExpr(
        "delivery_id", "bar_id", "reason IS NOT NULL AS is_rejected"
    )
    totals = (
        bars.distinct()
        .groupBy("delivery_id")
        .agg(*exprs("count(*) AS bars", "count_if(is_rejected) AS rejected"))
    )
    stored_keys = history.select(*BAR_KEY).distinct()
    inserts = deduplicate_bars(keyed_bars(landed), registry).join(
        stored_keys, list(BAR_KEY), "anti"
    )
    return totals.join(
        inserts.groupBy("delivery_id").count(), "delivery_id", "left"
    ).selectExpr(
        "delivery_id",
        "bars",
        "coalesce(count, 0) AS inserted",
        "bars - rejected - coalesce(count, 0) AS already_existed",
        "rejected",
    )
