"""Load job: merge landed prices, then rates, into the raw layer and log each source's result."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit

from closebook.concurrency import run_concurrently
from closebook.config import DAILY_LOOKBACK_DAYS
from closebook.functions.dates import utc_now
from closebook.functions.sql import exprs, literal
from closebook.ingest.bars import keyed_bars, within_lookback
from closebook.ingest.rates import valid_payloads, parse_payloads
from closebook.ingest.skipped import REASONS, price_warnings, rate_warnings
from closebook.ingest.store import store_bars, store_rates
from closebook.operators.merge import MergeCounts
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ERROR_LENGTH = 4000
NO_VALID_PAYLOAD_MESSAGE = "the rate feed gave no good answer"


class FeedError(RuntimeError):
    """Raised when a feed returns no loadable data."""


@dataclass(frozen=True)
class LoadRecord:
    """The ingestion log entry for one source's load."""

    run_id: str
    source: str
    records_loaded: int
    status: str
    error_message: str | None
    started_at: datetime
    completed_at: datetime


def run_load(
    landing: InputFolder,
    warehouse: Warehouse,
    as_of: date,
    lookback_days: int = DAILY_LOOKBACK_DAYS,
) -> list[LoadRecord]:
    """Load bars from the last ``lookback_days`` and the rates fetched on ``as_of``.

    The load is insert-only and idempotent. A source failure is logged rather than raised, and the
    other source is still loaded. Rates are never backfilled because their feed has no history.
    Skipped records are stored as warnings under the source's run ID, and their totals are logged.
    """
    warehouse.create_raw_tables()
    run_ids = {source: str(uuid.uuid4()) for source in ("prices", "fx")}

    def read_payloads() -> DataFrame:
        return parse_payloads(
            landing.fx_payloads.filter(f"fetch_date = {literal(as_of)}")
        )

    def load_prices(loaded_at: datetime) -> MergeCounts:
        recent_bars_df = keyed_bars(
            within_lookback(landing.price_bars, as_of, lookback_days)
        )
        return store_bars(warehouse, recent_bars_df, landing.asset_registry, loaded_at)

    def load_rates(loaded_at: datetime) -> MergeCounts:
        payloads_df = read_payloads()
        counts = store_rates(warehouse, payloads_df, loaded_at)
        if not counts.offered and valid_payloads(payloads_df).isEmpty():
            raise FeedError(f"{NO_VALID_PAYLOAD_MESSAGE} on {as_of}")
        return counts

    def get_price_warnings() -> DataFrame:
        return price_warnings(
            landing.price_bars, landing.asset_registry, as_of, lookback_days
        )

    def load_sources() -> list[LoadRecord]:
        loaders = {"prices": load_prices, "fx": load_rates}
        return [
            _run_and_log(warehouse, run_ids[source], source, loaders[source])
            for source in loaders
        ]

    def record_source_warnings() -> None:
        _record_warnings(warehouse, run_ids["prices"], "prices", get_price_warnings)
        _record_warnings(
            warehouse, run_ids["fx"], "fx", lambda: rate_warnings(read_payloads())
        )

    return run_concurrently(warehouse.spark, load_sources, record_source_warnings)[0]


def _run_and_log(
    warehouse: Warehouse,
    run_id: str,
    source: str,
    loader: Callable[[datetime], MergeCounts],
) -> LoadRecord:
    started_at = utc_now()
    try:
        outcome = (loader(started_at).inserted, "success", None)
    except Exception as error:
        outcome = (0, "error", f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH])
        log.error("loading %s failed: %s", source, error)
    record = LoadRecord(
        run_id, source, *outcome, started_at, max(started_at, utc_now())
    )
    _append_to_log(warehouse, record)
    return record


def _record_warnings(
    warehouse: Warehouse,
    run_id: str,
    source: str,
    get_warnings: Callable[[], DataFrame],
) -> None:
    """Store a source's warnings and log their totals. A failure here does not fail the load."""
    totals = Observation()
    sum_exprs = (
        f"sum(if(reason = '{r}', greatest(records, 1), 0)) AS {r}" for r in REASONS
    )
    try:
        warnings_df = get_warnings().selectExpr(
            "*", f"'{run_id}' AS run_id", f"'{source}' AS source"
        )
        warehouse.load_warnings.prepare().append(
            warnings_df.observe(totals, *exprs(*sum_exprs))
        )
    except Exception as error:
        log.error("the warnings of %s could not be stored: %s", source, error)
        return
    for reason, total in totals.get.items():
        if total:
            log.warning("%s skipped: %s %d", source, reason, total)


def _append_to_log(warehouse: Warehouse, record: LoadRecord) -> None:
    """Append an ingestion log row. ``watchlist_id`` is null because loads cover all watchlists."""
    values = asdict(record) | {"watchlist_id": None}
    columns = {
        name: lit(value.isoformat() if isinstance(value, datetime) else value)
        for name, value in values.items()
    }
    warehouse.ingestion_log.append(
        warehouse.spark.range(1, numPartitions=1).withColumns(columns)
    )
