import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from closebook.config import MAX_GROUP_ROWS
from closebook.operators.asof import AsOfLookup
from closebook.operators.components import connected_components
from closebook.operators.days import flag_matching_keys
from closebook.operators.groups import first_per_key, first_per_key_in_series
from closebook.operators.joins import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    join_large,
    lookup,
)
from closebook.operators.median import exact_median
from closebook.operators.ordered import OrderedGroups
from closebook.operators.ranking import number_rows, sort_with_ties
from closebook.operators.regression import fit_huber
from closebook.operators.series import (
    filter_to_lookback_window,
    with_exponential_average,
)
from closebook.operators.tiles import map_tiles
from tests.support import (
    TIGHT_LIMITS,
    assert_same_rows,
    days_ago,
    make_df,
    physical_plan,
    settings,
)


def make_skewed_df(spark, size=600):
    """Build a skewed DataFrame where half the rows have key 0, mostly as exact duplicates."""
    return spark.range(0, size, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id % 51) AS k",
        "CASE WHEN id % 7 = 0 THEN id WHEN id % 3 > 0 THEN 5 END AS v",
    )


def count_matching_partitions(df, condition):
    matched_df = df.withColumn("task", spark_partition_id()).where(condition)
    return len({row.task for row in matched_df.collect()})


@pytest.mark.parametrize(("slice_rows", "hot_key"), [(5, "0"), (50, "0"), (50, "NULL")])
def test_sliced_windows_match_unsliced_windows(spark, slice_rows, hot_key):
    def add_window_columns(df, window):
        return df.withColumns(
            {
                "behind": F.sum("v").over(window.rowsBetween(-9, 0)),
                "ahead": lead("v", 2).over(window),
                "total": coalesce(lag("v").over(window), lit(1)),
            }
        )

    df = make_skewed_df(spark).selectExpr(f"if(k = 0, {hot_key}, k) AS k", "v")
    window = Window.partitionBy("k").orderBy(asc_nulls_last("v"))
    running_total = F.sum("total").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = (
        add_window_columns(df, window).withColumn("total", running_total).collect()
    )
    with settings(
        spark, {MAX_GROUP_ROWS: slice_rows, "spark.sql.shuffle.partitions": 30}
    ):
        result = OrderedGroups(["k"], ["v"], before=9, after=2).apply(
            df, add_window_columns, "total"
        )
        assert_same_rows(result.collect(), expected)
        assert count_matching_partitions(result, f"k <=> {hot_key}") >= 250 / slice_rows


def test_first_per_key_in_series_reduces_before_shuffling_by_series(spark):
    df = first_per_key_in_series(make_skewed_df(spark), ["k", "v"], "v", series="k")
    _, series_shuffle_input, key_shuffle_input = physical_plan(df).split("Exchange")
    assert "Window " in series_shuffle_input and "WindowGroupLimit" in key_shuffle_input


def test_first_per_key_reduces_before_the_shuffle(spark):
    plan = physical_plan(first_per_key(make_skewed_df(spark), ["k"], "v"))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize("join", [lookup, join_large])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_joins_match_unsalted_joins(spark, tight_limits, join, how):
    fact_df = make_skewed_df(spark).unionByName(
        make_df(spark, "k bigint, v bigint", [(None, 1)])
    )
    dim_df = spark.range(0, 40, 2).selectExpr("id AS k", "-id AS w")
    joined = join(fact_df, dim_df, ["k"], how)
    assert "Broadcast" not in physical_plan(joined)
    assert_same_rows(joined.collect(), fact_df.join(dim_df, "k", how).collect())
    assert how == "anti" or count_matching_partitions(joined, "k = 0") > 1


def test_large_lookup_salts_only_hot_keys(spark, tight_limits):
    joined = lookup(make_skewed_df(spark), spark.range(51).toDF("k"), ["k"])
    partitions_by_key = defaultdict(set)
    for row in joined.withColumn("task", spark_partition_id()).collect():
        partitions_by_key[row.k].add(row.task)
    assert [key for key in partitions_by_key if len(partitions_by_key[key]) > 1] == [0]


@pytest.mark.parametrize("join", [lookup, join_large])
def test_join_broadcasts_small_table(spark, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in physical_plan(
            join(make_skewed_df(spark), spark.range(5).toDF("k"), ["k"])
        )


def test_broadcast_row_limit_applies_despite_small_byte_size(spark):
    assert fits_broadcast(spark.range(MAX_BROADCAST_ROWS))
    assert not fits_broadcast(spark.range(MAX_BROADCAST_ROWS + 1))


def test_asof_lookup_returns_latest_value_on_or_before_date(spark):
    values = [("a", days_ago(9), 2), ("a", days_ago(9), 1), ("a", days_ago(5), 3)]
    values += [("b", days_ago(3), 4)]
    lookup_keys = [("a", days_ago(age)) for age in (10, 9, 6, 5, -900)]
    lookup_keys += [
        ("b", days_ago(4)),
        ("c", days_ago(0)),
        (None, days_ago(0)),
        ("a", None),
    ]
    fact_df = make_df(spark, "s string, day date", lookup_keys)

    def run_asof_join(rows):
        asof_lookup = AsOfLookup(
            make_df(spark, "s string, d date, v int", rows), "s", "d", "v"
        )
        return asof_lookup.attach(fact_df, "s", "day", {"found": "v"}).collect()

    expected = [None, 1, 1, 3, 3, None, None, None, None]
    assert_same_rows(
        run_asof_join(values), [(*key, v) for key, v in zip(lookup_keys, expected)]
    )
    assert_same_rows(run_asof_join([]), [(*key, None) for key in lookup_keys])


def test_sort_distributes_tied_rows_across_partitions(spark, tight_limits):
    sorted_df = sort_with_ties(make_skewed_df(spark), "k")
    keys = [row.k for row in sorted_df.collect()]
    assert keys == sorted(keys) and count_matching_partitions(sorted_df, "k = 0") > 1


def test_rows_are_numbered_across_partitions(spark, tight_limits):
    df = make_skewed_df(spark).withColumn("id", monotonically_increasing_id())
    numbered = sorted(number_rows(df, "n", desc_nulls_last("v"), "id").collect())
    assert [row.n for row in numbered] == list(range(1, 601))
    sort_keys = [(row.v is None, -(row.v or 0), row.id) for row in numbered]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (*range(1, 12), 5000, 5001)
    }
    groups[0] = [0.0] * 500 + [1.0] * 500
    df = make_df(
        spark,
        "k int, v double",
        [(k, v) for k, values in groups.items() for v in values],
    )
    result = exact_median(
        df, ["k"], "v", "median", "count(*) AS size", accuracy=accuracy
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("decay", [0.01, 0.94])
def test_exponential_average_matches_pandas_across_blocks(spark, decay):
    values = [float(step % 13) if step % 3000 < 2900 else 0.0 for step in range(12_000)]
    df = make_df(
        spark, "k int, t int, v double", [(1, t, v) for t, v in enumerate(values)]
    )
    result = with_exponential_average(df, ["k"], "t", "v", decay, "average").orderBy(
        "t"
    )
    expected = pd.Series(values).ewm(alpha=1 - decay, adjust=False).mean().tolist()
    assert [row.average for row in result.collect()] == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        connected_components(make_df(spark, "a int, b int", edges * 2)).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


def test_map_tiles_covers_each_pair_in_group_once_with_bounded_tile_size(spark):
    def generate_pairs(left, right):
        pairs = [
            (a, b)
            for a in left["id"]
            for b in right["id"]
            if left is not right or a < b
        ]
        size = len(left) + len(right)
        return pd.DataFrame(
            [(min(p), max(p), size) for p in pairs], columns=["a", "b", "size"]
        )

    df = spark.range(90).selectExpr("id", "if(id < 60, -1, id % 14) AS k")
    ids_by_key = defaultdict(list)
    for row in df.collect():
        ids_by_key[row.k].append(row.id)
    actual = map_tiles(
        df, ["k"], "id", 4, generate_pairs, "a bigint, b bigint, size bigint"
    ).collect()
    expected = [
        pair for ids in ids_by_key.values() for pair in combinations(sorted(ids), 2)
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert max(row.size for row in actual) < 24


def test_huber_regression_is_robust_to_outliers(spark):
    df = spark.range(2000).selectExpr(
        "randn(1) AS x", "if(id % 20 = 0, 50, 0) AS spike"
    )
    prediction_expr = fit_huber(df, ["x"], "1 + 2 * x + spike", threshold=0.1)
    assert df.selectExpr(f"max(abs({prediction_expr} - 1 - 2 * x))").first()[0] < 0.02
    untrained_expr = fit_huber(df.where("false"), ["x"], "x", threshold=0.1)
    assert df.selectExpr(f"max(abs({untrained_expr}))").first()[0] == 0


@pytest.mark.parametrize("limits", [{}, TIGHT_LIMITS])
def test_flag_matching_keys_flags_exactly_the_lookup_keys(spark, limits):
    days = [date(2023, 12, 20) + timedelta(n) for n in range(400)]
    keys = [
        (t, day) for t in ("A", "B", None) for day in (*days, date(1969, 12, 31), None)
    ]
    lookup_rows = [
        (*key, n % 2) for n, key in enumerate(random.Random(1).choices(keys, k=1500))
    ]
    with settings(spark, limits):
        flagged = flag_matching_keys(
            make_df(spark, "ticker string, day date", keys * 2),
            make_df(spark, "ticker string, day date, kind int", lookup_rows),
            ["ticker", "day"],
            even="kind = 0",
            odd="kind = 1",
        ).collect()
    expected = [
        (*key, *(None not in key and (*key, n) in lookup_rows for n in (0, 1)))
        for key in keys
    ]
    assert_same_rows(flagged, expected * 2)


def test_lookback_window_spans_gaps_and_excludes_older_rows(spark):
    ages = {
        "DAILY": range(200),
        "GAP": (0, 29, 300, 301),
        "SHORT": (3, 20),
        "OLD": (90, 125, 126),
    }
    rows = [(ticker, days_ago(age)) for ticker in ages for age in ages[ticker]]
    result = filter_to_lookback_window(
        make_df(spark, "ticker string, price_date date", rows), 30
    )
    max_ages = {"DAILY": 30, "GAP": 300, "SHORT": 20, "OLD": 125}
    assert_same_rows(
        result.collect(), [(t, day) for t, day in rows if day >= days_ago(max_ages[t])]
    )
