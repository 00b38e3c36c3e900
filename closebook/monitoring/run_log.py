"""Load health metrics derived from the run log."""

from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import expr, lead

from closebook.functions.dates import seconds_between
from closebook.functions.sql import exprs, literal
from closebook.operators.ordered import OrderedGroups
from closebook.operators.series import series_window_sql

BASELINE_WEEKS = 4

_FEED_KEY = ("watchlist_id", "source")
_FEED_DATE_WINDOW = series_window_sql(_FEED_KEY, "run_date")
_FEED_RUNS = OrderedGroups(_FEED_KEY, ("started_at", "run_id"), before=0, after=1)


def dated_runs(run_log: DataFrame) -> DataFrame:
    """Filter to runs with a source and start time, and add the start date as ``run_date``."""
    valid_runs = run_log.filter("source IS NOT NULL AND started_at IS NOT NULL")
    return valid_runs.selectExpr("*", "date(started_at) AS run_date")


def daily_health(run_log: DataFrame) -> DataFrame:
    """Summarize runs, errors, empty loads, records, durations and last error per day and source."""
    with_duration = dated_runs(run_log).selectExpr(
        "*",
        f"if(completed_at >= started_at, {seconds_between('started_at', 'completed_at')}, NULL)"
        " AS seconds",
    )
    return with_duration.groupBy("run_date", "source").agg(
        *exprs(
            "count(*) AS runs",
            "count_if(status = 'error') AS errors",
            "count_if(status = 'success' AND records_loaded = 0) AS empty_successes",
            "coalesce(sum(records_loaded), 0) AS records",
            "avg(seconds) AS mean_seconds",
            "max(seconds) AS max_seconds",
            "max_by(error_message, if(status = 'error', (started_at, run_id), NULL)) AS last_error",
        )
    )


def outages(run_log: DataFrame) -> DataFrame:
    """Group consecutive failed runs per watchlist and source into outages, with recovery times."""

    def add_recovered_at(runs: DataFrame, window: WindowSpec) -> DataFrame:
        success_time = expr("if(status = 'success', started_at, NULL)")
        return runs.withColumn("recovered_at", lead(success_time).over(window))

    finished_runs = dated_runs(run_log).filter("status IN ('success', 'error')")
    runs = finished_runs.selectExpr(
        *_FEED_KEY,
        "started_at",
        "run_id",
        "status",
        "int(status = 'success') AS successes",
    )
    # Gaps and islands: errors in the same outage share the same running count of successes.
    errors = _FEED_RUNS.apply(runs, add_recovered_at, running_sum="successes").filter(
        "status = 'error'"
    )
    outage_stats = errors.groupBy(*_FEED_KEY, "successes").agg(
        *exprs(
            "min((started_at, run_id)).run_id AS first_run_id",
            "min(started_at) AS first_failed_at",
            "max(started_at) AS last_failed_at",
            "count(*) AS failed_runs",
            "max(recovered_at) AS recovered_at",
        )
    )
    return outage_stats.selectExpr("first_run_id", "* EXCEPT (first_run_id, successes)")


def volume_drift(run_log: DataFrame) -> DataFrame:
    """Compare each day's record count with the same-weekday average of the previous four weeks.

    Markets close on weekends, so only the same weekday is a fair comparison.
    """
    loads = dated_runs(run_log).filter(
        "status = 'success' AND records_loaded IS NOT NULL"
    )
    daily_counts = loads.groupBy(*_FEED_KEY, "run_date").agg(
        expr("sum(records_loaded) AS records")
    )
    baseline_window = (
        f"{series_window_sql([*_FEED_KEY, 'weekday(run_date)'], 'run_date')}"
        f" RANGE BETWEEN {7 * BASELINE_WEEKS} PRECEDING AND 7 PRECEDING"
    )
    with_baseline = daily_counts.selectExpr(
        "*",
        f"count(records) OVER ({baseline_window}) AS baseline_days",
        f"avg(records) OVER ({baseline_window}) AS baseline",
    )
    return with_baseline.selectExpr(
        "*",
        """CASE WHEN baseline_days < 2 THEN 'unknown'
                WHEN records < baseline / 2 THEN 'low'
                WHEN records > baseline * 2 THEN 'high'
                ELSE 'normal' END AS verdict""",
    )


def missed_load_days(run_log: DataFrame, as_of: date) -> DataFrame:
    """Find days without a successful load, from each source's first run through ``as_of``."""
    as_of_sql = literal(as_of)
    daily_counts = (
        dated_runs(run_log)
        .filter(f"run_date <= {as_of_sql}")
        .groupBy(*_FEED_KEY, "run_date")
        .agg(*exprs("count(*) AS runs", "count_if(status = 'success') AS successes"))
    )
    intervals = daily_counts.selectExpr(
        "*",
        f"coalesce(date_sub(lead(run_date) OVER ({_FEED_DATE_WINDOW}), 1), {as_of_sql}) AS silent_until",
    )
    expected_days = intervals.selectExpr(
        "*", "explode(sequence(run_date, silent_until)) AS day"
    )
    return expected_days.filter("day > run_date OR successes = 0").selectExpr(
        *_FEED_KEY,
        "day AS run_date",
        "if(day = run_date, runs, 0) AS attempts",
        "if(day = run_date, 'no_success', 'no_run') AS reason",
    )
