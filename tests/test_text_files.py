import csv
import json
import math
import re
from datetime import date

import pytest

from closebook.ingest.queries import ingest_csv_bars, ingest_json_bars
from closebook.ingest.store import store_lines
from closebook.ingest.text_files import parse_csv_lines, parse_json_lines
from closebook.sources import schemas
from closebook.sources.folder import InputFolder
from tests.support import assert_same_rows, make_df

HEADER = "ticker,ts,open,high,low,close,volume"
NUMERIC_COLUMNS = HEADER.split(",")[2:]
DAY = date(2025, 6, 2)
MALFORMED = ("malformed", *[None] * 7)
BAD_KEY = ("bad_key", *[None] * 7)

# Synthetic input lines, most of them deliberately invalid.
CSV_CASES = {
    "A,2025-06-02T00:00:00+02:00,1,2.5,.5,2e0,12.9": (
        "ok",
        "A",
        DAY,
        1.0,
        2.5,
        0.5,
        2.0,
        12,
    ),
    '"A,""B""","2025-06-02","1",,NaN,1e999,1e30': (
        "ok",
        'A,"B"',
        DAY,
        1.0,
        *[None] * 4,
    ),
    '#A,2025-06-02,"",,,,""': ("ok", "#A", DAY, *[None] * 5),
    "A,2025-06-02,1,2,3,4": MALFORMED,
    "A,2025-06-02,1,2,3,4,5,": MALFORMED,
    f"A,2025-06-02,1,2,3,4,5,{'x' * 7000}": MALFORMED,
    'A,2025-06-02,"1,5",2,3,4,5': MALFORMED,
    'A,2025-06-02,1,2,3,4,"5': MALFORMED,
    ",NaT,n/a,2,3,4,5": MALFORMED,
    "A,2025-06-02,Infinity,2,3,4,5": MALFORMED,
    " ": MALFORMED,
    '"",2025-06-02,1,2,3,4,5': BAD_KEY,
    "A,2025-06-31,1,2,3,4,5": BAD_KEY,
    ",,,,,,": BAD_KEY,
}
JSON_CASES = {
    '{"volume":-1.9,"x":{"y":[1]},"ts":"2025-06-02","ticker":" a","open":1,"high":2.5E0}': (
        ("ok", " a", DAY, 1.0, 2.5, None, None, -1)
    ),
    '{"ticker":"A","ts":"2025-06-02","open":"NaN","high":null,"low":1e999,"volume":1e30}': (
        ("ok", "A", DAY, *[None] * 5)
    ),
    '{"ticker":"A","ts":"2025-06-02","open":"1.5"}': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02","open":""}': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02","open":true}': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02","open":[1]}': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02","open":NaN}': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02"} x': MALFORMED,
    '[{"ticker":"A","ts":"2025-06-02"}]': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02"': MALFORMED,
    '{"ticker":"A","ts":"2025-06-02"}],"x":[1': MALFORMED,
    " ": MALFORMED,
    '{"ticker":{"a":1},"ts":"2025-06-02"}': BAD_KEY,
    '{"ticker":null,"ts":"2025-06-02"}': BAD_KEY,
    '{"Ticker":"A","ts":"2025-06-02"}': BAD_KEY,
    '{"ticker":"","ts":"2025-06-02"}': BAD_KEY,
    '{"ticker":"A","ts":20250602}': BAD_KEY,
    "{}": BAD_KEY,
}


def make_lines_df(spark, file_name, lines):
    return make_df(
        spark,
        schemas.BAR_LINES,
        [(line_id, file_name, text) for line_id, text in enumerate(lines)],
    )


@pytest.mark.parametrize(
    ("parse", "file_name", "cases", "skipped"),
    [
        (parse_csv_lines, "a.csv", CSV_CASES, ["", HEADER]),
        (parse_json_lines, "a.jsonl", JSON_CASES, [""]),
    ],
)
def test_store_and_quarantine_are_idempotent(
    spark, warehouse, parse, file_name, cases, skipped
):
    raw_df = make_lines_df(spark, file_name, [*cases, *skipped]).union(
        make_lines_df(spark, "a.txt", cases)
    )
    for _ in range(2):
        result_df = store_lines(warehouse, parse(raw_df)).drop("file_name", "line_text")
    assert_same_rows(
        result_df.collect(),
        [(line_id, *row) for line_id, row in enumerate(cases.values())],
    )
    expected_bars = [
        (line_id, *row[1:])
        for line_id, row in enumerate(cases.values())
        if row[0] == "ok"
    ]
    assert_same_rows(warehouse.file_bars.read().collect(), expected_bars)
    expected_rejects = [
        (file_name, text, row[0]) for text, row in cases.items() if row[0] != "ok"
    ]
    assert_same_rows(
        warehouse.rejected_lines.read().drop("line_id").collect(), expected_rejects
    )


def reference_parse_bar(ticker, ts, ohlcv):
    try:
        bar_date = date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", ts)[0])
    except (TypeError, ValueError):
        return BAD_KEY
    *prices, volume = (value if math.isfinite(value) else None for value in ohlcv)
    volume = None if volume is None else int(volume)
    return ("ok", ticker, bar_date, *prices, volume) if ticker else BAD_KEY


def plain_csv(text):
    fields = next(csv.reader([text]))
    if len(fields) != 7:
        raise ValueError(text)
    return reference_parse_bar(
        *fields[:2], [float(field or "nan") for field in fields[2:]]
    )


def plain_json(text):
    record = json.loads(text)
    ohlcv = [
        math.nan if record.get(name) in (None, "NaN") else record[name]
        for name in NUMERIC_COLUMNS
    ]
    if any(type(value) not in (int, float) for value in ohlcv):
        raise ValueError(text)
    return reference_parse_bar(record.get("ticker"), record.get("ts"), ohlcv)


@pytest.mark.parametrize(
    ("query", "suffix", "plain"),
    [(ingest_csv_bars, ".csv", plain_csv), (ingest_json_bars, ".jsonl", plain_json)],
)
def test_parsed_sample_lines_match_stdlib_parsers(
    spark, large_dir, query, suffix, plain
):
    expected = []
    for line in InputFolder(spark, large_dir).bar_lines.collect():
        if line.file_name.endswith(suffix) and line.line_text not in ("", HEADER):
            try:
                expected.append((line.line_id, *plain(line.line_text)))
            except ValueError:
                expected.append((line.line_id, *MALFORMED))
    assert_same_rows(query(spark, large_dir).collect(), expected)
