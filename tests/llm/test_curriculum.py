from collections import Counter

import numpy as np
import pytest

from closebook.llm.curriculum import (
    plan_mix,
    assign_schedules_round_robin,
    training_order,
    with_reading_number,
    with_size,
)
from closebook.llm.queries import curriculum_mix
from closebook.llm.specs import SOURCE_TARGETS
from closebook.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, make_df, physical_plan

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_shortfall_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 10, "a": 80, "b": 900, "é": 0, None: 10}
    rows = [(0, "é", 0)] + [(n, s, 1) for s, size in sizes.items() for n in range(size)]
    docs = make_df(spark, SIZED_DOCUMENT_SCHEMA, rows)
    plan = plan_mix(docs, assign_schedules_round_robin(docs))
    totals = plan.groupBy("source", "target").sum("taken").collect()
    expected = {"B": 30, "a": 240, "b": 700, "é": 0, None: 30}
    assert_same_rows(
        totals, [(source, float(size), size) for source, size in expected.items()]
    )


def test_cumulative_mix_follows_schedule_throughout_training(spark):
    knots = {
        "early": [4.0, 0.0, 0.0],
        "flat": [1.0],
        "late": [0.0, 4.0],
        "never": [0.0, 0.0],
    }
    docs = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(n, s, 1 + n % 3) for s in (*knots, "other") for n in range(600)],
    )
    ordered_df = training_order(
        plan_mix(docs, make_df(spark, SCHEDULE_SCHEMA, knots.items()))
    )
    samples = ordered_df.collect()
    assert "rangepartitioning" in physical_plan(ordered_df)
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert {row.epoch for row in samples if row.source == "late"} == {0, 1, 2}
    for progress in np.linspace(0.1, 1, 10):
        consumed = Counter()
        for row in samples:
            consumed[row.source] += row.size * (row.position <= progress)
        clamped = min(progress, 0.5)
        integrals = {
            "early": 4 * clamped * (1 - clamped),
            "flat": progress,
            "late": 2 * progress**2,
        }
        assert consumed == pytest.approx(
            {s: 1500 * area for s, area in integrals.items()}, abs=1.6
        )


def test_materialized_rows_are_numbered_consecutively_across_files(spark):
    df = spark.range(0, 300, 3, numPartitions=12)
    numbered = with_reading_number(materialize(df)).collect()
    assert sorted(numbered) == [(3 * index, index) for index in range(100)]
    assert {row.reading for row in with_reading_number(df).collect()} == {None}


def test_handles_edge_case_rows_without_broadcast(spark, tight_limits):
    rows = [*EDGE_CASE_ROWS, *(document(n, "a b c", "books") for n in range(50))]
    docs = documents(spark, rows)
    plan = plan_mix(with_size(docs), assign_schedules_round_robin(docs))
    planned = collect_and_check_passthrough(plan, "size", "positions")
    sizes = [(row[0], len(split_words(row[1]))) for row in rows]
    assert_same_rows([(row.doc_id, row.size) for row in planned], sizes)
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in planned
    )
    assert all(row.taken == 9 for row in planned if row.source == "books")
    samples = collect_and_check_passthrough(
        training_order(plan), "size", "positions", "position"
    )
    assert sum(row.size for row in samples) == sum(row.taken for row in planned)


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, "")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    docs = documents(spark, rows)
    plan = plan_mix(with_size(docs), assign_schedules_round_robin(docs))
    assert plan.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_sample_corpus_matches_sql_regardless_of_partitioning(spark, sample_dir):
    result = curriculum_mix(spark, sample_dir)
    rows = result.collect()
    columns, expected = run_sql(SOURCE_TARGETS, sample_dir)
    assert_same_rows([[row[name] for name in columns] for row in rows], expected)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
    assert "Python" not in physical_plan(result)

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 16)
    assert_same_rows(curriculum_mix(other_session, sample_dir).collect(), rows)
