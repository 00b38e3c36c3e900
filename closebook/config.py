"""Business defaults, and size limits that can be overridden in the Spark session config."""

from datetime import date

from pyspark.sql import SparkSession

BASE_CURRENCY = "USD"
# The African and Gulf currencies whose USD exchange rates are loaded.
LISTED_CURRENCIES = ("ZAR", "EGP", "NGN", "KES", "ETB", "AED", "SAR", "QAR")
BENCHMARK = "SPY"

DAILY_LOOKBACK_DAYS = 7
HISTORICAL_LOOKBACK_DAYS = 365
CHART_DAYS = 90
FX_TREND_DAYS = 30
RETURN_HORIZON_DAYS = (7, 30)

# Rolling windows are row-based, so weekends and holidays do not reduce the sample size.
MEAN_ROWS = 7
VOLATILITY_ROWS = 30

PRICE_PLACES = 4
RATE_PLACES = 6

# Default ``as_of`` date for queries over an input folder.
# It is fixed so that results are reproducible for unchanged inputs.
DEFAULT_AS_OF = date(2025, 6, 30)

MAX_GROUP_ROWS = "spark.closebook.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.closebook.maxBroadcastBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group to sort in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
