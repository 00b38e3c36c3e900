"""Seed data for teams that do not have an asset registry yet."""

from pyspark.sql import DataFrame, SparkSession

from closebook.sources import schemas

# Johannesburg shares, African funds and global benchmarks: ticker, name, currency, charted.
STARTER_ASSETS = (
    ("NPN.JO", "Naspers", "ZAR", True),
    ("MTN.JO", "MTN Group", "ZAR", True),
    ("SBK.JO", "Standard Bank", "ZAR", False),
    ("EZA", "iShares MSCI South Africa ETF", "USD", True),
    ("AFK", "VanEck Africa Index ETF", "USD", True),
    ("SPY", "S&P 500 ETF", "USD", True),
    ("GLD", "Gold ETF", "USD", False),
    ("BTC-USD", "Bitcoin USD", "USD", False),
)


def starter_registry(spark: SparkSession) -> DataFrame:
    """Build an asset registry with all starter assets in a single watchlist."""
    rows = [
        (ticker, name, currency, None, charted, 1)
        for ticker, name, currency, charted in STARTER_ASSETS
    ]
    return spark.createDataFrame(rows, schemas.ASSET_REGISTRY).coalesce(1)
