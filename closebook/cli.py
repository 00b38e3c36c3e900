"""Command-line interface with one subcommand per job. A failed job exits with status 1."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from closebook.catalog import find_queries
from closebook.config import DAILY_LOOKBACK_DAYS, HISTORICAL_LOOKBACK_DAYS
from closebook.functions.dates import utc_now
from closebook.ingest import store, text_files
from closebook.ingest.rates import parse_payloads
from closebook.maintenance import housekeeping, revisions, splits
from closebook.models.incremental import keeping_progress, refresh_models
from closebook.models.metastore import register_warehouse
from closebook.models.publish import open_models
from closebook.plans.catch_up import run_catch_up
from closebook.plans.importing import import_raw_tables
from closebook.plans.load import run_load
from closebook.plans.nightly import rebuild, run_checks, run_nightly
from closebook.reports.dashboard import publish_dashboard
from closebook.sources.folder import InputFolder
from closebook.sources.revised import RevisedTable
from closebook.sources.starter import starter_registry
from closebook.sources.warehouse import Warehouse
from closebook.streaming import alerts, loads, performance
from closebook.streaming.inbox import Inbox

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "json")
STREAMS = ("prices", "fx", "warehouse", "usd-prices", "performance", "board", "alerts")


class JobFailed(Exception):
    """Raised when a job completes but its result should fail the scheduler task."""


class Jobs:
    """Warehouse subcommands. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.options = options
        self.inputs = InputFolder(spark, options.inputs, options.input_format)
        self.warehouse = Warehouse(spark, options.warehouse, options.prefix)
        self.day = options.as_of or utc_now().date()

    def init_registry(self) -> None:
        """Create a starter registry of eight assets in an input folder that has none."""
        self.inputs.create_registry(starter_registry(self.inputs.spark))

    def import_raw(self) -> None:
        """Bootstrap the raw layer from exported tables in the input folder."""
        results = import_raw_tables(self.inputs, self.warehouse)
        if any(result.status == "refused" for result in results):
            raise JobFailed("a table has nulls in required columns")

    def nightly(self) -> None:
        """Load prices and FX rates, rebuild the models and run the quality checks."""
        if not run_nightly(
            self.inputs, self.warehouse, self.day, self.options.historical
        ).passed:
            raise JobFailed("quality checks failed")

    def load(self) -> None:
        """Merge recent bars and today's rates into the raw layer."""
        days = (
            HISTORICAL_LOOKBACK_DAYS
            if self.options.historical
            else self.options.lookback_days
        )
        run_load(self.inputs, self.warehouse, self.day, days)

    def catch_up(self) -> None:
        """Backfill all landed dates after downtime."""
        run_catch_up(self.inputs, self.warehouse)

    def load_files(self) -> None:
        """Parse landed CSV and JSON lines, and merge their bars into the raw layer."""
        lines = self.inputs.bar_lines
        parsed = text_files.parse_csv_lines(lines).unionByName(
            text_files.parse_json_lines(lines)
        )
        bars = text_files.as_keyed_bars(
            store.store_lines(self.warehouse, parsed), utc_now()
        )
        store.store_bars(self.warehouse, bars, self.inputs.asset_registry)

    def quarantine(self) -> None:
        """Quarantine the landed bars and payloads that cannot be loaded."""
        store.quarantine_bars(
            self.warehouse, self.inputs.price_bars, self.inputs.asset_registry
        )
        store.quarantine_payloads(
            self.warehouse, parse_payloads(self.inputs.fx_payloads)
        )

    def build(self) -> None:
        """Rebuild staging and marts without loading."""
        rebuild(self.inputs, self.warehouse)

    def refresh(self) -> None:
        """Incrementally refresh the marts from newly stored bars and rates."""
        refresh_models(self.warehouse, self.inputs.asset_registry)

    def check(self) -> None:
        """Run the quality checks on the published models."""
        if run_checks(open_models(self.warehouse)):
            raise JobFailed("quality checks failed")

    def dashboard(self) -> None:
        """Publish the dashboard's datasets from the published models."""
        models = open_models(self.warehouse)
        publish_dashboard(self.warehouse, models, self.inputs.asset_registry, self.day)

    def register(self) -> None:
        """Register the raw, staging and marts layers in the session catalog."""
        register_warehouse(self.warehouse)

    def correct(self) -> None:
        """Apply the feed's latest corrections to the stored bars."""
        bars = self.inputs.price_bars
        registry = self.inputs.asset_registry
        revisions.apply_corrections(self.warehouse.price_history, bars, registry)

    def rebase(self) -> None:
        """Back-adjust the stored prices for stock splits."""
        bars = self.inputs.price_bars
        registry = self.inputs.asset_registry
        splits.rebase_splits(self.warehouse.price_history, bars, registry)

    def repair(self) -> None:
        """Deduplicate the stored bars by ticker and date."""
        housekeeping.deduplicate_keys(
            self.warehouse.price_history, self.warehouse.repeated_bars
        )

    def compact(self) -> None:
        """Compact the raw price table's files by month, and merge all pending revisions."""
        with keeping_progress(self.warehouse):
            housekeeping.compact(self.warehouse.price_history, self.options.month)
        for table in vars(self.warehouse).values():
            if isinstance(table, RevisedTable):
                table.fold()
        register_warehouse(self.warehouse)

    def stream(self) -> None:
        """Run a streaming job on the files that arrive in a folder."""
        inbox = Inbox(self.options.inbox, self.options.poll_every)
        warehouse = self.warehouse
        get_registry = lambda: self.inputs.asset_registry
        match self.options.name:
            case "prices":
                query = loads.start_price_load(warehouse, inbox, get_registry)
            case "fx":
                query = loads.start_rate_load(warehouse, inbox)
            case "warehouse":
                bars_inbox, fx_inbox = (
                    replace(inbox, path=f"{inbox.path}/{feed}")
                    for feed in ("price_bars", "fx_payloads")
                )
                query = loads.start_warehouse_refresh(
                    warehouse, bars_inbox, fx_inbox, get_registry
                )
            case "usd-prices":
                read_rates = warehouse.exchange_rates.prepare().read
                query = loads.start_dollar_prices(
                    warehouse, inbox, get_registry, read_rates
                )
            case "performance":
                query = performance.start_live_performance(warehouse, inbox)
            case "board":
                query = performance.start_live_board(warehouse, inbox, get_registry)
            case _:
                query = alerts.start_load_alerts(warehouse, inbox)
        query.awaitTermination()


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over an input folder, and show or store its result."""
    query = find_queries()[options.name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    kwargs = {"as_of": options.as_of or utc_now().date()} if accepts_as_of else {}
    result = query(spark, options.inputs, **kwargs)
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="closebook", description="A market-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.add_argument(
            "--inputs", required=True, help="folder of landed tables and the registry"
        )
        sub.add_argument(
            "--as-of", type=date.fromisoformat, help="the day to take for today (UTC)"
        )
        sub.set_defaults(action=action)
        return sub

    jobs = {}
    for name, action in vars(Jobs).items():
        if not name.startswith("_"):
            jobs[name] = add_command(name.replace("_", "-"), action)
            jobs[name].add_argument(
                "--warehouse", required=True, help="root of the stored tables"
            )
            jobs[name].add_argument(
                "--input-format", default="parquet", choices=FORMATS
            )
            jobs[name].add_argument(
                "--prefix", default="", help="prefix of the database names"
            )
    for name in ("nightly", "load"):
        jobs[name].add_argument(
            "--historical", action="store_true", help="load a year of bars"
        )
    jobs["load"].add_argument("--lookback-days", type=int, default=DAILY_LOOKBACK_DAYS)
    jobs["compact"].add_argument(
        "--month", action="append", type=_parse_month, metavar="YYYY-MM"
    )
    jobs["stream"].add_argument("name", choices=STREAMS)
    jobs["stream"].add_argument(
        "--inbox", required=True, help="folder of arriving Parquet files"
    )
    jobs["stream"].add_argument(
        "--poll-every", help="keep watching, for example '1 minute'"
    )

    query = add_command("query", run_query)
    query.add_argument(
        "name", choices=sorted(find_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--output", help="new folder to write the result to")
    query.add_argument("--format", default="parquet", choices=FORMATS)
    query.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"closebook {options.command}").getOrCreate()
    try:
        if options.action is run_query:
            run_query(spark, options)
        else:
            options.action(Jobs(spark, options))
    except JobFailed as exc:
        log.error("%s: %s", options.command, exc)
        return 1
    return 0


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
