"""Helpers for converting between Python values, Spark SQL expressions and columns."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | date | datetime | None) -> str:
    """Return a typed SQL literal. Datetimes use ``timestamp_ntz`` to avoid time zone shifts."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_of(values: Iterable) -> str:
    """Return a SQL array literal of the given values."""
    return f"array({', '.join(literal(value) for value in values)})"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter on it, but does not inline
    generators. A ``select`` may contain only one generator, which must be at the top level.
    """
    return f"explode_outer(array({expression}))"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods that do not accept SQL, such as ``agg``."""
    return [expr(expression) for expression in expressions]
