from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from closebook.concurrency import run_concurrently
from closebook.config import MAX_BROADCAST_BYTES
from closebook.operators.merge import MergeCounts, NullKeyError, insert_new, upsert
from closebook.sources import schemas
from closebook.sources.files import Location
from closebook.sources.scratch import materialize, scratch_folder, scratch_scope
from closebook.sources.table import RowCountMismatch, Table
from tests.support import make_df, settings, stored_bar

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(
        spark, schemas.PRICE_HISTORY, [stored_bar(*row) for row in rows]
    )


@pytest.fixture
def table(warehouse, bars):
    warehouse.price_history.append(
        bars(("A", MAY, 1.0), ("A", JUNE, 2.0), ("A", JUNE, 2.0))
    )
    return warehouse.price_history


def closes(table):
    return sorted(row.close for row in table.read().collect())


def test_new_table_is_empty_with_expected_schema(warehouse):
    df = warehouse.price_history.prepare().read()
    assert df.isEmpty() and df.schema == schemas.PRICE_HISTORY


def test_insert_only_merge_never_updates_and_is_idempotent(table, bars):
    source_df = bars(("A", JUNE, 9.0), ("B", JUNE, 3.0))
    assert insert_new(table, source_df) == MergeCounts(inserted=1, already_existed=1)
    assert insert_new(table, source_df) == MergeCounts(inserted=0, already_existed=2)
    assert insert_new(table, bars()) == MergeCounts(0, 0)
    assert closes(table) == [1.0, 2.0, 2.0, 3.0]


def test_small_batch_merges_into_table_too_large_to_broadcast(spark, table, bars):
    table.append(bars(*((f"T{n}", JUNE, n / 7) for n in range(5000))))
    with settings(spark, {MAX_BROADCAST_BYTES: 10_000}):
        assert insert_new(
            table, bars(("T7", JUNE, 9.0), ("T7", MAY, 9.0))
        ) == MergeCounts(1, 1)


def test_uncommitted_files_from_killed_append_are_not_published(table, bars):
    source_df = bars(("B", JUNE, 3.0))
    # Simulate the output of a task whose job was killed before it could commit.
    source_df.write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000/month={JUNE}"
    )
    assert insert_new(table, source_df) == MergeCounts(inserted=1, already_existed=0)
    assert closes(table) == [1.0, 2.0, 2.0, 3.0]


def test_merge_rejects_entire_batch_with_null_key(table, bars):
    with pytest.raises(NullKeyError):
        insert_new(table, bars(("B", JUNE, 3.0), (None, JUNE, 4.0)))
    assert closes(table) == [1.0, 2.0, 2.0]


def test_merges_do_not_read_or_write_unaffected_partitions(table, bars):
    # Add a corrupt file so that any job reading the May partition fails.
    Path(table.path, f"month={MAY}", "corrupt.parquet").write_text("not parquet")
    may_files = set(Path(table.path, f"month={MAY}").iterdir())
    insert_new(table, bars(("B", JUNE, 3.0)))
    upsert(table, bars(("A", JUNE, 9.0), ("C", JUNE, 4.0)))
    assert sorted(row.close for row in table.read([JUNE]).collect()) == [3.0, 4.0, 9.0]
    assert set(Path(table.path, f"month={MAY}").iterdir()) == may_files


def test_interrupted_rewrite_is_recovered_by_next_job(table, bars, monkeypatch):
    original_replace = Table._replace

    def interrupt_after_partial_write(self, df, path, scope):
        if path == self.path:
            original_replace(self, df.limit(1), path, scope)
            raise KeyboardInterrupt
        original_replace(self, df, path, scope)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_replace", interrupt_after_partial_write)
        upsert(table, bars(("B", JUNE, 3.0)))
    assert len(closes(table)) == 2
    assert closes(table.prepare()) == [1.0, 2.0, 2.0, 3.0]

    table.append(bars(("C", JUNE, 4.0)))
    assert closes(table.prepare()) == [1.0, 2.0, 2.0, 3.0, 4.0]


def test_rewrite_aborts_on_row_count_mismatch(table):
    with pytest.raises(RowCountMismatch):
        table.rewrite(table.read().distinct(), expected_count=3)
    assert closes(table.prepare()) == [1.0, 2.0, 2.0]


def test_bulk_load_splits_only_large_partitions_into_multiple_files(
    spark, warehouse, bars
):
    df = bars(*((f"T{n}", JUNE if n % 100 else MAY, n / 7) for n in range(6000)))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        warehouse.price_history.bulk_load(materialize(df.repartition(6)))
    file_counts = Counter(
        Path(file).parent.name for file in warehouse.price_history.read().inputFiles()
    )
    assert file_counts[f"month={JUNE}"] > file_counts[f"month={MAY}"] == 1


def test_overwrite_drops_partitions_missing_from_source(table, bars):
    table.overwrite(bars(("B", JUNE, 3.0)))
    assert closes(table) == [3.0]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch_folder(spark)),
        ]
        assert all(Location(spark, folder).exists() for folder in scoped_folders)
    assert not any(Location(spark, folder).exists() for folder in scoped_folders)
    assert Location(spark, unscoped_folder).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark)
