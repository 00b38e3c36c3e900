"""Backward as-of join on dates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.config import max_broadcast_bytes
from closebook.functions.sql import literal
from closebook.operators.groups import first_per_key
from closebook.operators.joins import shuffle_join

_BYTES_PER_CALENDAR_ROW = 64


class AsOfLookup:
    """A lookup of effective-dated values, each valid until the next one in its series.

    The values are forward-filled over a daily calendar, which turns the as-of join into an
    equi-join, so the facts need no sort or window. The calendar has at most one row per series and
    day. Its size is estimated once to decide whether to broadcast it.

    ``tie_order`` is the SQL sort order used to deduplicate rows with the same series and date.
    """

    def __init__(self, rows: DataFrame, series: str, dated_by: str, tie_order: str):
        series_count, day_count, last_day = rows.selectExpr(
            f"approx_count_distinct({series})",
            f"coalesce(datediff(max({dated_by}), min({dated_by})) + 1, 0)",
            f"max({dated_by})",
        ).first()
        size_bytes = series_count * day_count * _BYTES_PER_CALENDAR_ROW
        self._is_small = size_bytes <= max_broadcast_bytes(rows.sparkSession)
        self._last_day = f"date({literal(last_day)})"
        next_date = f"lead({dated_by}) OVER (PARTITION BY {series} ORDER BY {dated_by})"
        intervals = first_per_key(rows, [series, dated_by], tie_order).selectExpr(
            f"{series} AS _series",
            "struct(*) AS _value",
            f"coalesce(date_sub({next_date}, 1), {self._last_day}) AS _until",
        )
        self._calendar = intervals.selectExpr(
            "_series", "_value", f"explode(sequence(_value.{dated_by}, _until)) AS _day"
        )

    def attach(
        self, facts: DataFrame, series: str, on: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add the latest values on or before each fact's date, however old, or null if none exist.

        ``series`` and ``on`` are SQL expressions over the facts. ``columns`` maps each new column
        to its source column in the lookup.
        """
        keyed_facts = facts.selectExpr(
            "*",
            f"{series} AS _series",
            f"if({on} > {self._last_day}, {self._last_day}, {on}) AS _day",
        )
        join_key = ["_series", "_day"]
        if self._is_small:
            joined = keyed_facts.join(broadcast(self._calendar), join_key, "left")
        else:
            joined = shuffle_join(keyed_facts, self._calendar, join_key, "left")
        value_exprs = (f"_value.{source} AS {name}" for name, source in columns.items())
        return joined.selectExpr("* EXCEPT (_series, _day, _value)", *value_exprs)
