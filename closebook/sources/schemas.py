"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()
_STRING = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PRICES = ("open", "high", "low", "close")
_PRICES = dict.fromkeys(PRICES, _DOUBLE)

# Landing layer.
ASSET_REGISTRY = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    currency=_STRING,
    market=_STRING,
    charted=_BOOLEAN,
    watchlist_id=_LONG,
)
PRICE_BARS = _schema(
    bar_id=_LONG,
    delivery_id=_LONG,
    watchlist_id=_LONG,
    fetched_at=_TIME,
    ticker=_STRING,
    ts=_STRING,
    **_PRICES,
    volume=_DOUBLE,
)
BAR_LINES = _schema(line_id=_LONG, file_name=_STRING, line_text=_STRING)
FX_PAYLOADS = _schema(
    payload_id=_LONG,
    watchlist_id=_LONG,
    fetched_at=_TIME,
    fetch_date=_DATE,
    body=_STRING,
)

# Raw layer.
PRICE_HISTORY = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    date=_DATE,
    **_PRICES,
    volume=_LONG,
    ingested_at=_TIME,
)
EXCHANGE_RATES = _schema(
    base_currency=_STRING,
    quote_currency=_STRING,
    rate=_DOUBLE,
    rate_date=_DATE,
    ingested_at=_TIME,
)
INGESTION_LOG = _schema(
    run_id=_STRING,
    source=_STRING,
    records_loaded=_LONG,
    status=_STRING,
    error_message=_STRING,
    started_at=_TIME,
    completed_at=_TIME,
    watchlist_id=_LONG,
)
LOAD_WARNINGS = _schema(
    run_id=_STRING, source=_STRING, subject=_STRING, reason=_STRING, records=_LONG
)
FILE_BARS = _schema(line_id=_LONG, ticker=_STRING, date=_DATE, **_PRICES, volume=_LONG)
BAR_VERSIONS = _schema(
    ticker=_STRING,
    date=_DATE,
    version=_LONG,
    close=_DOUBLE,
    valid_from=_TIME,
    valid_to=_TIME,
    sightings=_LONG,
)

# Quarantine tables.
REJECTED_BARS = _schema(
    bar_id=_LONG, delivery_id=_LONG, ticker=_STRING, ts=_STRING, reason=_STRING
)
REJECTED_LINES = _schema(
    line_id=_LONG, file_name=_STRING, line_text=_STRING, status=_STRING
)
REFUSED_PAYLOADS = _schema(
    payload_id=_LONG, fetch_date=_DATE, body=_STRING, reason=_STRING
)

# Data marts.
DAILY_PERFORMANCE = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    price_date=_DATE,
    **{f"{price}_price": _DOUBLE for price in PRICES},
    volume=_LONG,
    prev_close_price=_DOUBLE,
    daily_return_pct=_DOUBLE,
    rolling_7d_avg_price=_DOUBLE,
    rolling_30d_volatility=_DOUBLE,
    is_last_of_day=_BOOLEAN,
)
EXECUTIVE_SUMMARY = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    price_currency=_STRING,
    latest_price_date=_DATE,
    latest_close=_DOUBLE,
    return_1d_pct=_DOUBLE,
    return_7d_pct=_DOUBLE,
    return_30d_pct=_DOUBLE,
    rolling_7d_avg_price=_DOUBLE,
    volatility_30d=_DOUBLE,
    summary_generated_at=TimestampType(),
)
CURRENCY_IMPACT = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    price_date=_DATE,
    original_currency=_STRING,
    original_close=_DOUBLE,
    close_price_usd=_DOUBLE,
    zar_rate=_DOUBLE,
    fx_rate_date=_DATE,
)

# Incremental job state.
APPLIED_FILES = _schema(table_name=_STRING, file=_STRING)
RECENT_DAYS = _schema(ticker=_STRING, first_date=_DATE, days=ArrayType(_DATE))
WATCHED_RUNS = _schema(
    run_id=_STRING,
    source=_STRING,
    hour_start=_TIME,
    failed_at=_TIME,
    failed_watchlist=_LONG,
)

# Streaming output tables.
LIVE_PERFORMANCE = _schema(
    ticker=_STRING,
    price_date=_DATE,
    close_price=_DOUBLE,
    return_pct=_DOUBLE,
    rolling_7_avg=_DOUBLE,
    rolling_30_volatility=_DOUBLE,
    ingested_at=_TIME,
)
LIVE_BOARD = _schema(
    ticker=_STRING,
    ticker_name=_STRING,
    latest_price_date=_DATE,
    latest_close=_DOUBLE,
    prev_close=_DOUBLE,
    return_1d_pct=_DOUBLE,
    fetched_at=_TIME,
    bars=ArrayType(_schema(date=_DATE, close=_DOUBLE, fetched_at=_TIME, bar_id=_LONG)),
)
LIVE_USD_PRICES = _schema(
    bar_id=_LONG,
    ticker=_STRING,
    price_date=_DATE,
    currency=_STRING,
    close=_DOUBLE,
    rate=_DOUBLE,
    fx_rate_date=_DATE,
    close_usd=_DOUBLE,
)
LOAD_ALERTS = _schema(
    source=_STRING,
    hour_start=_TIME,
    runs=_LONG,
    errors=_LONG,
    failing_watchlists=_LONG,
    first_error_at=_TIME,
    error_share=_DOUBLE,
)
