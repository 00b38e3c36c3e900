"""Helpers that prevent name collisions between an operator's working and input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def to_working_frame(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add named SQL expressions to ``rows`` and rename its input columns to positional aliases."""
    names = [*map(_input_alias, range(len(rows.columns))), *expressions]
    return rows.selectExpr(
        "*", *(f"{sql} AS _new" for sql in expressions.values())
    ).toDF(*names)


def restore_input_columns(
    working_df: DataFrame, rows: DataFrame, *names: str, **expressions: str
) -> DataFrame:
    """Select the original columns of ``rows``, then the named working columns and expressions."""
    output_cols: dict[str, Column] = {name: col(name) for name in names}
    output_cols |= {name: expr(sql).alias(name) for name, sql in expressions.items()}
    input_cols = [
        output_cols.pop(name.lower(), col(_input_alias(i)).alias(name))
        for i, name in enumerate(rows.columns)
    ]
    return working_df.select(*input_cols, *output_cols.values())


def let(result: str, **bindings: str) -> str:
    """Build a SQL expression with let bindings, each evaluated once and visible to later ones.

    The optimizer would inline an ordinary column into any lambda that references it, re-evaluating
    it for every element.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def null_safe_key(expression: str) -> str:
    """Return a SQL expression for a null-safe string join key."""
    return f"coalesce(concat('=', string({expression})), '')"


def _input_alias(number: int) -> str:
    return f"_input{number}"
