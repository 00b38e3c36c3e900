"""Feed revisions: detect restated closes, build their version history, and apply corrections."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import lag, lead

from closebook.functions.sql import exprs, literal
from closebook.ingest.bars import LAST_FETCHED_ORDER, keyed_bars, filter_registered
from closebook.ingest.store import with_ingested_at
from closebook.models.closes import deduplicate_closes, positive_closes
from closebook.operators.groups import first_per_key
from closebook.operators.merge import upsert
from closebook.operators.ordered import OrderedGroups
from closebook.sources.table import Table
from closebook.sources.warehouse import BAR_KEY, DAY_KEY

RESTATEMENT_TOLERANCE = 0.001
VERSION_TOLERANCE = 0.0001

_BAR_OBSERVATIONS = OrderedGroups(BAR_KEY, ("fetched_at", "bar_id"), before=1, after=1)


def compare_with_feed(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Join each stored close to the latest feed close and add their ``ratio`` (feed / stored)."""
    latest = first_per_key(
        keyed_bars(landed).filter("close > 0"), BAR_KEY, LAST_FETCHED_ORDER
    )
    feed = latest.selectExpr(
        "ticker", "date AS price_date", "close AS landed_close", "fetched_at"
    )
    joined = deduplicate_closes(positive_closes(history)).join(feed, list(DAY_KEY))
    return joined.selectExpr(
        *DAY_KEY,
        "close_price AS stored_close",
        "landed_close",
        "landed_close / close_price AS ratio",
        "fetched_at",
        "ingested_at",
    )


def restatements(
    history: DataFrame, landed: DataFrame, tolerance: float = RESTATEMENT_TOLERANCE
) -> DataFrame:
    """Return stored closes that differ from the latest feed close beyond a relative tolerance."""
    compared = compare_with_feed(history, landed).drop("ingested_at")
    return compared.filter(f"abs(ratio - 1) > {literal(tolerance)}")


def close_versions(
    landed: DataFrame, registry: DataFrame, tolerance: float = VERSION_TOLERANCE
) -> DataFrame:
    """Return each version of a bar's close across deliveries, with its validity period.

    A new version starts when the close changes by more than the tolerance between consecutive
    observations, so rounding noise is ignored.
    """

    def flag_changes(bars: DataFrame, window: WindowSpec) -> DataFrame:
        lag_lead_columns = {
            "previous_close": lag("close").over(window),
            "previous_id": lag("bar_id").over(window),
            "next_fetched_at": lead("fetched_at").over(window),
        }
        is_unchanged = (
            f"abs(close - previous_close) <= {literal(tolerance)} * previous_close"
        )
        return bars.withColumns(lag_lead_columns).selectExpr(
            "*",
            f"({is_unchanged}) IS NOT TRUE AS changed",
            f"if({is_unchanged}, 0, 1) AS version",
        )

    bars = (
        keyed_bars(landed)
        .filter("close > 0")
        .select(*BAR_KEY, "close", "fetched_at", "bar_id")
    )
    observations = _BAR_OBSERVATIONS.apply(
        filter_registered(bars, registry), flag_changes, running_sum="version"
    )
    return observations.groupBy(*BAR_KEY, "version").agg(
        *exprs(
            "max(if(changed, close, NULL)) AS close",
            "min(fetched_at) AS valid_from",
            "if(count(next_fetched_at) = count(*), max(next_fetched_at), NULL) AS valid_to",
            "count_if(NOT bar_id <=> previous_id) AS sightings",
        )
    )


def apply_corrections(
    table: Table, landed: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert the last-fetched bar with a non-null close per key, unless a stored row is newer.

    Returns the written rows, with ``action`` set to ``inserted`` or ``updated``.
    """
    latest = first_per_key(
        keyed_bars(landed).filter("close IS NOT NULL"), BAR_KEY, LAST_FETCHED_ORDER
    )
    corrections = with_ingested_at(
        filter_registered(latest, registry, "ticker_name"), table
    )
    grouped = table.prepare().read().groupBy(*BAR_KEY)
    existing = grouped.agg(*exprs("max(ingested_at) AS stored_at", "true AS is_stored"))
    updates = corrections.join(existing, list(BAR_KEY), "left").filter(
        "stored_at IS NULL OR stored_at <= ingested_at"
    )
    return upsert(
        table,
        updates.selectExpr(
            *table.columns, "if(is_stored, 'updated', 'inserted') AS action"
        ),
    )
