"""Load failure alerts. State is persisted in a table of runs, so the stream itself is stateless."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.dates import hour_start
from closebook.functions.sql import exprs
from closebook.monitoring.run_log import dated_runs
from closebook.operators.joins import lookup
from closebook.operators.merge import insert_new, upsert
from closebook.sources import schemas
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse
from closebook.streaming.inbox import Inbox

_ALERT_KEY = ["source", "hour_start"]


def start_load_alerts(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Update the alert table from new log rows. A late row updates the hour its run started in."""
    runs = dated_runs(inbox.read(warehouse.spark, schemas.INGESTION_LOG)).selectExpr(
        "run_id",
        "source",
        f"{hour_start('started_at')} AS hour_start",
        "if(status = 'error', started_at, NULL) AS failed_at",
        "if(status = 'error', watchlist_id, NULL) AS failed_watchlist",
    )
    return inbox.start(
        runs, warehouse.progress_path("run_alerts"), partial(_update_alerts, warehouse)
    )


def hourly_alerts(runs: DataFrame) -> DataFrame:
    """Aggregate runs by source and hour, keeping the groups with at least one failure."""
    hourly_stats = runs.groupBy(_ALERT_KEY).agg(
        *exprs(
            "count(*) AS runs",
            "count(failed_at) AS errors",
            "count(DISTINCT failed_watchlist) AS failing_watchlists",
            "min(failed_at) AS first_error_at",
        )
    )
    return hourly_stats.filter("errors > 0").selectExpr(
        "*", "errors / runs AS error_share"
    )


def _update_alerts(warehouse: Warehouse, arrived: DataFrame) -> None:
    """Insert new runs, then recompute and upsert the alerts for the hours in the batch."""
    runs_table = warehouse.watched_runs.prepare()
    insert_new(runs_table, arrived.distinct())
    affected_keys = materialize(arrived.select(_ALERT_KEY).distinct())
    (months,) = affected_keys.selectExpr(
        f"collect_set({runs_table.month_of_row})"
    ).first()
    affected_runs = lookup(runs_table.read(months), affected_keys, _ALERT_KEY, "semi")
    upsert(warehouse.load_alerts.prepare(), hourly_alerts(affected_runs))
