"""Bitmap membership tests against large sets of (series, date) keys.

Dates are packed into one bitmap row per series and year. This usually shrinks a key set that is too
large to broadcast to one that fits, so rows can be matched without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs
from closebook.operators.joins import join_large, lookup

_WORDS_PER_YEAR = 6


def find_date_column(key: Sequence[str], *dfs: DataFrame) -> str | None:
    """Return the first key column that has date type in every DataFrame, or None."""
    return next(
        (name for name in key if all((name, "date") in df.dtypes for df in dfs)), None
    )


def flag_matching_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], **flags: str
) -> DataFrame:
    """Add a boolean column per flag, true if a matching ``keys_df`` row meets its SQL condition.

    The key must include a date column (see ``find_date_column``). Duplicate keys are allowed, and
    keys containing a null never match.
    """
    date_col = find_date_column(key, rows, keys_df)
    series_cols = [name for name in key if name != date_col]
    words = range(_WORDS_PER_YEAR)
    position_exprs = (
        f"year({date_col}) AS _year",
        f"shiftright(dayofyear({date_col}), 6) AS _word",
        f"shiftleft(1L, dayofyear({date_col}) % 64) AS _bit",
    )
    bitmap_aggs = (
        f"bit_or(if(_word = {word} AND ({condition}), _bit, 0L)) AS _{name}_{word}"
        for name, condition in flags.items()
        for word in words
    )
    bitmaps = (
        keys_df.selectExpr("*", *position_exprs)
        .groupBy(*series_cols, "_year")
        .agg(*exprs(*bitmap_aggs))
    )

    def build_flag_expr(name: str) -> str:
        cases = " ".join(f"WHEN {word} THEN _{name}_{word}" for word in words)
        return f"((CASE _word {cases} END & _bit) != 0) IS TRUE AS {name}"

    joined = lookup(
        rows.selectExpr("*", *position_exprs), bitmaps, [*series_cols, "_year"], "left"
    )
    return joined.selectExpr(*rows.columns, *map(build_flag_expr, flags))


def anti_join_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``keys_df``. Keys without a date use a regular anti join."""
    if find_date_column(key, rows, keys_df) is None:
        return join_large(rows, keys_df.select(*key).distinct(), key, "anti").select(
            rows.columns
        )
    return (
        flag_matching_keys(rows, keys_df, key, _listed="true")
        .filter("NOT _listed")
        .drop("_listed")
    )
