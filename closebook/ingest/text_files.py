"""Parse price bars from landed CSV and JSON Lines files.

Every line gets a ``status``: ``malformed`` if it does not match the schema, ``bad_key`` if it has
no ticker or no valid date, and ``ok`` otherwise.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from closebook.functions.dates import extract_local_date
from closebook.functions.json import parse_json_object
from closebook.functions.numbers import finite_or_null, is_number, truncate_to_bigint
from closebook.functions.sql import literal, evaluate_once
from closebook.sources.schemas import PRICES

_NUMBERS = (*PRICES, "volume")
_FIELDS = ("ticker", "ts", *_NUMBERS)
_CSV_SCHEMA = ", ".join(f"{field} string" for field in (*_FIELDS, "_corrupt"))
_CSV_OPTIONS = """map('escape', '"', 'columnNameOfCorruptRecord', '_corrupt')"""
# The variant type distinguishes the number 1.5 from the string "1.5".
_JSON_SCHEMA = ", ".join(
    ("ticker variant", "ts string", *(f"{n} variant" for n in _NUMBERS))
)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of ``.csv`` files into bars with a status, skipping headers and empty lines."""
    header = literal(",".join(_FIELDS))
    records = lines.filter(
        f"endswith(file_name, '.csv') AND line_text NOT IN ('', {header})"
    )
    bar = f"from_csv(line_text, '{_CSV_SCHEMA}', {_CSV_OPTIONS})"
    records = records.selectExpr("*", f"{evaluate_once(bar)} AS bar")
    has_unclosed_quote = """line_text RLIKE ',"[^",]*+$'"""
    return _with_parse_status(
        records,
        ticker="bar.ticker",
        is_whole=f"bar._corrupt IS NULL AND NOT {has_unclosed_quote}",
        is_numeric=lambda field: f"{field} IN ('', 'NaN') OR {is_number(field)}",
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines of ``.jsonl`` files into bars with a status."""
    records = lines.filter("endswith(file_name, '.jsonl') AND line_text != ''")
    records = records.selectExpr(
        "*", f"{evaluate_once(parse_json_object('line_text', _JSON_SCHEMA))} AS bar"
    )
    is_nested = "schema_of_variant(bar.ticker) RLIKE '^(OBJECT|ARRAY)'"
    return _with_parse_status(
        records,
        ticker=f"if({is_nested}, NULL, try_cast(bar.ticker AS string))",
        is_whole="bar IS NOT NULL",
        is_numeric=lambda field: (
            f"schema_of_variant({field}) RLIKE '^(DECIMAL|BIGINT|DOUBLE|VOID)'"
            f" OR try_cast({field} AS string) = 'NaN'"
        ),
    )


def as_keyed_bars(parsed_lines: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert ``ok`` lines to keyed bars for the price merge, which keeps each key's first line."""
    return parsed_lines.filter("status = 'ok'").selectExpr(
        "line_id AS bar_id",
        "ticker",
        "date",
        *_NUMBERS,
        f"{literal(fetched_at)} AS fetched_at",
    )


def _with_parse_status(
    records: DataFrame, ticker: str, is_whole: str, is_numeric: Callable[[str], str]
) -> DataFrame:
    numbers_valid = " AND ".join(
        f"(bar.{n} IS NULL OR {is_numeric(f'bar.{n}')})" for n in _NUMBERS
    )
    typed = records.selectExpr(
        "line_id",
        "file_name",
        "line_text",
        f"{is_whole} AND {numbers_valid} AS fits",
        f"nullif({ticker}, '') AS ticker",
        f"{extract_local_date('bar.ts')} AS date",
        *(f"try_cast(bar.{field} AS double) AS {field}" for field in _NUMBERS),
    )
    validated = typed.selectExpr(
        "*",
        """CASE WHEN fits IS NOT TRUE THEN 'malformed'
                WHEN ticker IS NULL OR date IS NULL THEN 'bad_key'
                ELSE 'ok' END AS status""",
    )
    values = {"ticker": "ticker", "date": "date"}
    values |= {price: finite_or_null(price) for price in PRICES} | {
        "volume": truncate_to_bigint("volume")
    }
    return validated.selectExpr(
        "line_id",
        "status",
        *(
            f"if(status = 'ok', {value}, NULL) AS {name}"
            for name, value in values.items()
        ),
        "file_name",
        "line_text",
    )
