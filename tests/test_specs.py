"""Verify that every query with a SQL specification returns exactly the same rows as its spec."""

import pytest

from closebook.catalog import find_queries
from closebook.specs import spec_names
from tests.support import (
    TIGHT_LIMITS,
    assert_matches_spec,
    physical_plan,
    run_queries,
    watching_writes,
)

QUERIES_WITH_SPECS = sorted(find_queries().keys() & spec_names())


def assert_scalable_plan(plan):
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    """Run the queries and check their write plans, as most results are read back from storage."""
    with watching_writes(lambda write: assert_scalable_plan(write.plan)):
        return run_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    return run_queries(request, spark, awkward_dir, TIGHT_LIMITS)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_sample_data(sample_runs, sample_dir, name):
    result, rows = sample_runs[name].result()
    assert_matches_spec(result, name, sample_dir, rows)
    assert_scalable_plan(physical_plan(result))


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_edge_case_data_with_hot_keys(
    awkward_runs, awkward_dir, name
):
    result, rows = awkward_runs[name].result()
    assert_matches_spec(result, name, awkward_dir, rows)
