"""Test data builders and result comparison helpers."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.catalog import find_queries
from closebook.config import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from closebook.sources import schemas
from closebook.specs import spec_sql

INPUT_SCHEMAS = {
    "asset_registry": schemas.ASSET_REGISTRY,
    "price_bars": schemas.PRICE_BARS,
    "bar_lines": schemas.BAR_LINES,
    "fx_payloads": schemas.FX_PAYLOADS,
    "price_history": schemas.PRICE_HISTORY,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "ingestion_log": schemas.INGESTION_LOG,
}
TODAY = date(2025, 6, 30)

# Force small tables through the large-table code paths: sliced windows and salted joins.
TIGHT_LIMITS = {
    MAX_GROUP_ROWS: 20,
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def nightly_load_time(day):
    return datetime.combine(day, time(23))


def days_ago(days):
    return TODAY - timedelta(days)


def asset(ticker, **values):
    return {"ticker": ticker, "ticker_name": f"{ticker} Ltd", "charted": True} | values


def stored_bar(ticker, day, close, **values):
    prices = dict.fromkeys(schemas.PRICES, close)
    row = {"ticker": ticker, "ticker_name": f"{ticker} Ltd", "date": day, "volume": 10}
    return row | prices | {"ingested_at": nightly_load_time(day)} | values


def landed_bar(bar_id, ticker, day, close, **values):
    prices = dict.fromkeys(schemas.PRICES, close)
    row = {
        "bar_id": bar_id,
        "delivery_id": 1,
        "watchlist_id": 1,
        "fetched_at": nightly_load_time(day),
    }
    return (
        row
        | prices
        | {"ticker": ticker, "ts": f"{day}T00:00:00+02:00", "volume": 10.0}
        | values
    )


def payload(payload_id, day, body, **values):
    row = {
        "payload_id": payload_id,
        "watchlist_id": 1,
        "fetched_at": nightly_load_time(day),
    }
    return row | {"fetch_date": day, "body": body} | values


def stored_rate(quote, day, rate, **values):
    row = {
        "base_currency": "USD",
        "quote_currency": quote,
        "rate": rate,
        "rate_date": day,
    }
    return row | {"ingested_at": nightly_load_time(day)} | values


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing dict keys become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_folder(folder, **tables):
    """Write every input table to a folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_queries(request, spark, data_dir, conf_overrides=None):
    """Concurrently run the query for each selected test that uses the requesting fixture.

    Small queries spend most of their time in planning, so this is much faster than running them
    serially. Returns a completed future per query name, whose ``result()`` returns the DataFrame
    and its collected rows or raises the query's error.
    """
    queries = find_queries()

    def run_query(name):
        session = spark.newSession()
        with settings(session, conf_overrides or {}):
            result_df = queries[name](session, data_dir)
            return result_df, result_df.collect()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (t.callspec.params["name"] for t in tests)
        }


def run_spec(name, data_dir):
    """Run a SQL specification on an input folder in DuckDB and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(spec_sql(name))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_spec(result_df, name, data_dir, rows=None):
    columns, expected = run_spec(name, data_dir)
    assert expected, "the tables give this query nothing to return"
    assert result_df.columns == columns
    assert_same_rows(result_df.collect() if rows is None else rows, expected)


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert not actual[len(expected) :], "unexpected rows"
    assert not expected[len(actual) :], "missing rows"


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class CapturedWrite:
    """The physical plan, input files and output row count of one Parquet write."""

    plan: str
    files_read: list[str]
    rows: int


@contextmanager
def watching_writes(watch):
    """Call ``watch`` after every Parquet write in the block, including intermediate writes."""
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path):
        plan = physical_plan(writer._df)
        files_read = writer._df.inputFiles()
        existing_files = set(Path(path.removeprefix("file:")).rglob("*.parquet"))
        original_write(writer, path)
        new_files = (
            set(Path(path.removeprefix("file:")).rglob("*.parquet")) - existing_files
        )
        watch(
            CapturedWrite(
                plan,
                files_read,
                sum(pq.read_metadata(file).num_rows for file in new_files),
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_capture):
        yield


def capture_writes(job):
    """Run a job and return its captured Parquet writes and its result."""
    writes = []
    with watching_writes(writes.append):
        return writes, job()
