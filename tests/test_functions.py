import math
from datetime import date, datetime

import pytest

from closebook.functions.dates import hour_start, seconds_between, extract_local_date
from closebook.functions.json import parse_json_object
from closebook.functions.numbers import (
    finite_or_null,
    is_number,
    round_half_up,
    rounded_return,
    truncate_to_bigint,
)
from closebook.functions.sql import literal
from closebook.functions.stats import pearson
from tests.support import make_df


def evaluate(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_round_half_up_rounds_ties_away_from_zero(spark):
    values = [1.005, -1.005, 2.675, 1.0049999, -0.001, 1e300, None]
    rounded = evaluate(spark, round_half_up("x", 2), "double", values)
    assert rounded == [1.01, -1.01, 2.68, 1.0, 0.0, 1e300, None]
    assert math.copysign(1, rounded[4]) == 1


@pytest.mark.parametrize("places", [2, 4, 6])
def test_round_half_up_matches_builtin_round(spark, places):
    df = spark.range(200_000).selectExpr(
        f"explode(array((id - 1e5) / 1e{places + 1}, randn(1) * pow(10, id % 24 - 8))) AS x"
    )
    assert df.filter(f"{round_half_up('x', places)} != round(x, {places})").isEmpty()


def test_rounded_return_rounds_half_up_despite_float_error(spark):
    assert (100.005 - 100) / 100 * 100 < 0.005
    assert evaluate(spark, rounded_return("x", "100D", 2), "double", [100.005]) == [
        0.01
    ]
    assert evaluate(spark, rounded_return("1D", "x", 2), "double", [0.0, None]) == [
        None,
        None,
    ]


def test_non_finite_and_overflowing_values_become_null(spark):
    values = [12.9, -12.9, math.nan, math.inf, -math.inf, 1e30]
    assert evaluate(spark, finite_or_null("x"), "double", values) == [
        12.9,
        -12.9,
        None,
        None,
        None,
        1e30,
    ]
    assert evaluate(spark, truncate_to_bigint("x"), "double", values) == [
        12,
        -12,
        None,
        None,
        None,
        None,
    ]


def test_is_number_accepts_only_decimal_and_scientific_notation(spark):
    assert all(
        evaluate(spark, is_number("x"), "string", ["1", "-1.", ".5", "+2E-3", " 7 "])
    )
    invalid = ["", "1,5", "1d", "0x10", "inf", "NaN", "1e", ".", "1 2"]
    assert not any(evaluate(spark, is_number("x"), "string", invalid))


def test_extract_local_date_ignores_utc_offset(spark):
    timestamps = [
        "2024-01-02T00:00:00+02:00",
        "2024-01-02 23:59:59-11:00",
        "2024-01-02",
    ]
    assert set(evaluate(spark, extract_local_date("x"), "string", timestamps)) == {
        date(2024, 1, 2)
    }
    invalid = [
        "2023-02-29",
        "2024-1-2T0",
        "1750982400",
        " 2024-01-02",
        "0000-01-01",
        "2024",
    ]
    invalid += ["", None]
    assert set(evaluate(spark, extract_local_date("x"), "string", invalid)) == {None}


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    dst_gap_times = [datetime(2025, 3, 9, 2, 30, 0, 250_000)]
    assert evaluate(spark, hour_start("x"), "timestamp_ntz", dst_gap_times) == [
        datetime(2025, 3, 9, 2)
    ]
    elapsed_expr = seconds_between("x", literal(datetime(2025, 3, 9, 4)))
    assert evaluate(spark, elapsed_expr, "timestamp_ntz", dst_gap_times) == [5399.75]


def test_sql_literals_round_trip(spark):
    values = [
        "it's a \\ ${x} \n",
        3,
        -0.1,
        1e-300,
        True,
        date(2025, 1, 2),
        datetime(2025, 1, 2, 3),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_json_object_requires_single_well_formed_object(spark):
    valid = ['{"a":"1"}', ' {"b":[{}], "a":1} ', '{"a":0,"a":1}']
    assert (
        evaluate(spark, parse_json_object("x", "a string"), "string", valid)
        == [("1",)] * 3
    )
    # Deliberately malformed inputs.
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '[{"a":1}]',
        '{"a":1',
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"b":01,"a":1}',
        '{"b":{"c":tru},"a":1}',
        '{"a":1,}',
    ]
    invalid += [
        '{"a":1}],"x":[1',
        '{"a":1}],"complete":true}<html>',
        '{"a":1},{}]}<html>',
    ]
    invalid += ['{"a":1}],"values":[{},{"a":2}', '{"a":1},{"_guard":""}],"x":[1']
    invalid += ["null", "1", "", None]
    assert evaluate(spark, parse_json_object("x", "a string"), "string", invalid) == [
        None
    ] * len(invalid)


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 47, numPartitions=7).selectExpr(
        "0.1D AS flat", "double(id) AS rising"
    )
    result = df.selectExpr(
        pearson("flat", "rising"), pearson("rising", "-rising")
    ).first()
    assert tuple(result) == (None, pytest.approx(-1))
