"""Test that every query handles empty tables, since a new warehouse starts empty."""

import pytest

from closebook.catalog import find_queries
from tests.support import run_queries, write_folder

EXPECTED_ROW_COUNTS = {
    "build_models": 5,
    "check_not_null": 22,
    "dashboard_refresh": 19,
    "ingest_daily": 2,
    "publish_catalog": 59,
    "quality_gate": 19,
}


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    return run_queries(request, spark, write_folder(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", find_queries())
def test_query_runs_on_empty_tables(empty_runs, name):
    _, rows = empty_runs[name].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
