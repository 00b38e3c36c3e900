"""Warehouse table definitions and storage layout."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closebook.sources import schemas
from closebook.sources.files import Location
from closebook.sources.revised import RevisedTable
from closebook.sources.scratch import scratch_folder
from closebook.sources.table import Table

RAW_TABLES = ("price_history", "exchange_rates", "ingestion_log")
MART_TABLES = (
    "mart_daily_performance",
    "mart_executive_summary",
    "mart_currency_impact",
)

BAR_KEY = ("ticker", "date")
RATE_KEY = ("base_currency", "quote_currency", "rate_date")
DAY_KEY = ("ticker", "price_date")

REQUIRED_COLUMNS = {
    "price_history": BAR_KEY,
    "exchange_rates": (*RATE_KEY, "rate"),
    "ingestion_log": ("run_id",),
}


class Warehouse:
    """All tables under one root directory. The constructor performs no I/O.

    Builds register the layers in the catalog under ``catalog_prefix``; None disables registration.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix

        def table(path: str, schema: StructType, key=(), date_col=None) -> Table:
            return Table(spark, f"{self.root}/{path}", schema, key, date_col)

        def revised_table(path: str, schema: StructType, date_col=None) -> RevisedTable:
            return RevisedTable(spark, f"{self.root}/{path}", schema, DAY_KEY, date_col)

        self.price_history = table(
            "raw/price_history", schemas.PRICE_HISTORY, BAR_KEY, "date"
        )
        self.exchange_rates = table(
            "raw/exchange_rates", schemas.EXCHANGE_RATES, RATE_KEY
        )
        self.ingestion_log = table(
            "raw/ingestion_log", schemas.INGESTION_LOG, ("run_id",)
        )
        self.load_warnings = table("raw/load_warnings", schemas.LOAD_WARNINGS)
        self.file_bars = table("raw/file_bars", schemas.FILE_BARS, ("line_id",), "date")
        self.bar_versions = table("raw/bar_versions", schemas.BAR_VERSIONS)

        self.rejected_bars = table(
            "quarantine/bars", schemas.REJECTED_BARS, ("bar_id",)
        )
        self.rejected_lines = table(
            "quarantine/lines", schemas.REJECTED_LINES, ("line_id",)
        )
        self.refused_payloads = table(
            "quarantine/payloads", schemas.REFUSED_PAYLOADS, ("payload_id",)
        )
        self.repeated_bars = table("quarantine/repeated_bars", schemas.PRICE_HISTORY)

        self.mart_daily_performance = revised_table(
            "marts/daily_performance", schemas.DAILY_PERFORMANCE, "price_date"
        )
        self.mart_executive_summary = table(
            "marts/executive_summary", schemas.EXECUTIVE_SUMMARY, ("ticker",)
        )
        self.mart_currency_impact = revised_table(
            "marts/currency_impact", schemas.CURRENCY_IMPACT
        )
        self.recent_days = table("progress/recent_days", schemas.RECENT_DAYS)

        self.live_performance = revised_table(
            "live/performance", schemas.LIVE_PERFORMANCE, "price_date"
        )
        self.live_recent_days = table("live/recent_days", schemas.RECENT_DAYS)
        self.watched_runs = table(
            "live/runs", schemas.WATCHED_RUNS, ("run_id",), "hour_start"
        )
        self.live_board = table("live/board", schemas.LIVE_BOARD, ("ticker",))
        self.live_usd_prices = table(
            "live/usd_prices", schemas.LIVE_USD_PRICES, ("bar_id",), "price_date"
        )
        self.load_alerts = table(
            "live/load_alerts", schemas.LOAD_ALERTS, ("source", "hour_start")
        )

    @classmethod
    def sandbox(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty, temporary warehouse for trial runs, scoped to this application."""
        return cls(spark, scratch_folder(spark), catalog_prefix)

    def create_raw_tables(self) -> None:
        """Create the three raw tables if they do not exist."""
        for name in RAW_TABLES:
            getattr(self, name).prepare()

    def applied_files(self, job_name: str) -> Table:
        """Return the table that tracks which raw files an incremental job has processed."""
        return Table(
            self.spark,
            f"{self.root}/progress/applied/{job_name}",
            schemas.APPLIED_FILES,
        )

    def database_uri(self, layer: str) -> str:
        """Return a layer's database location. It holds no tables, as the catalog may delete it."""
        return Location(self.spark, f"{self.root}/catalog/{layer}").uri

    def dashboard_path(self, chart_name: str) -> str:
        return f"{self.root}/dashboard/{chart_name}"

    def progress_path(self, stream_name: str) -> str:
        return f"{self.root}/progress/{stream_name}"
