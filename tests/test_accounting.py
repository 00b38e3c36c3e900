"""Test that coverage counts are exact and that bars per task stay bounded as the feed grows."""

import re

from closebook.config import MAX_GROUP_ROWS
from closebook.ingest.queries import ingest_ticker_coverage
from tests.support import (
    assert_matches_spec,
    asset,
    days_ago,
    landed_bar,
    physical_plan,
    settings,
    write_folder,
)


def test_deduplication_partition_count_scales_linearly_with_input(spark, tmp_path):
    def get_partition_count(bar_count):
        bars = [
            landed_bar(
                n, "HOT" if n % 4 else "A", days_ago(n % 150), 1.0, delivery_id=n // 7
            )
            | ({} if n % 11 else {"ts": None, "delivery_id": -n})
            for n in range(bar_count)
        ]
        registry = [asset(ticker) for ticker in ("HOT", "A", "SILENT")]
        data_dir = write_folder(
            tmp_path / str(bar_count), asset_registry=registry, price_bars=bars * 2
        )
        with settings(spark, {MAX_GROUP_ROWS: 20}):
            coverage_df = ingest_ticker_coverage(spark, data_dir)
        plan = physical_plan(coverage_df)
        assert "Expand" not in plan
        assert_matches_spec(coverage_df, "ingest_ticker_coverage", data_dir)
        (num_partitions,) = set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan))
        return int(num_partitions)

    bar_count = 100 * spark.sparkContext.defaultParallelism
    assert get_partition_count(2 * bar_count) == 2 * get_partition_count(bar_count)
