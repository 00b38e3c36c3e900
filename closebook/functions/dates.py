"""Date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from closebook.functions.sql import literal

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the warehouse's timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def extract_local_date(timestamp_text: str) -> str:
    """Parse the leading ``yyyy-MM-dd`` of a timestamp string, or return null if it is invalid.

    Bars are dated in their exchange's local time, so the time and UTC offset are ignored.
    """
    date_text = f"substring({timestamp_text}, 1, 10)"
    return (
        f"if({date_text} RLIKE r'{_DATE_PATTERN}', try_cast({date_text} AS date), NULL)"
    )


def in_lookback(date_expr: str, as_of: date, days: int) -> str:
    """Check whether ``date_expr`` is in the ``days`` calendar days ending on ``as_of``."""
    return f"(datediff({literal(as_of)}, {date_expr}) BETWEEN 0 AND {days - 1})"


def since(date_expr: str, as_of: date, days: int) -> str:
    """Check whether ``date_expr`` is on or after ``as_of`` minus ``days``, with no upper bound."""
    return f"({date_expr} >= {literal(as_of - timedelta(days))})"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"double(cast({end} - {start} AS decimal(18, 6)))"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
