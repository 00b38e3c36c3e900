"""Track which raw table files a refresh has processed.

Progress is tracked by file rather than by a timestamp watermark, because an appended bar may have
an arbitrary or null ingestion timestamp.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.sources.table import Table


class SourceFileTracker:
    """Compares the source tables' current files with a ledger of processed files."""

    def __init__(self, ledger: Table, *sources: Table):
        self._ledger = ledger
        self._present = {
            (source.name, file) for source in sources for file in source.files()
        }
        self._applied = (
            set(map(tuple, ledger.read().collect())) if ledger.is_complete() else None
        )

    @property
    def only_appended(self) -> bool:
        """Whether the sources have been append-only since the last refresh.

        False before the first refresh, and after a job has rewritten stored rows.
        """
        return self._applied is not None and self._applied <= self._present

    @property
    def is_current(self) -> bool:
        return self._applied == self._present

    def appended(self, source: Table) -> DataFrame:
        """Return the rows appended to ``source`` since the last refresh."""
        new_files = self._present - self._applied
        return source.read_files(
            file for name, file in new_files if name == source.name
        )

    def record(self) -> None:
        """Mark all current files as processed."""
        if not self.only_appended:
            self._ledger.overwrite(self._entries(self._present))
        elif not self.is_current:
            self._ledger.append(self._entries(self._present - self._applied))

    def _entries(self, files: set[tuple[str, str]]) -> DataFrame:
        columns = [pa.array([entry[i] for entry in files], pa.string()) for i in (0, 1)]
        entries = pa.table(columns, self._ledger.columns)
        return self._ledger.spark.createDataFrame(
            entries, self._ledger.schema
        ).coalesce(1)
