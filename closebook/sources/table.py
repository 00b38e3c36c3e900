"""A Parquet table with an explicit schema."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from closebook.sources.files import Location, parquet_writer

MONTH = "month"


class RowCountMismatch(RuntimeError):
    """Raised to abort a rewrite when the staged row count differs from the expected count."""


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Parquet files. Concurrent writers are not supported.

    ``key`` lists the merge key columns; uniqueness is not enforced on write. If ``dated_by`` is
    set, the table is partitioned by that column's month, so nightly jobs only touch recent months.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def uri(self) -> str:
        return Location(self.spark, self.path).uri

    @property
    def month_of_row(self) -> str:
        """The SQL expression for a row's month partition; NULL for an unpartitioned table."""
        return f"trunc(date({self.dated_by or 'NULL'}), 'month')"

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def is_complete(self) -> bool:
        """Check for the ``_SUCCESS`` marker, which an interrupted overwrite leaves missing."""
        return Location(self.spark, f"{self.path}/_SUCCESS").exists()

    def files(self) -> set[str]:
        """Return data file paths relative to the table. Names are never reused for other data."""
        depth = 2 if self.dated_by else 1
        input_files = self._read(self.path).inputFiles() if self.exists() else ()
        return {"/".join(file.split("/")[-depth:]) for file in input_files}

    def prepare(self) -> "Table":
        """Create the table if it does not exist and recover any interrupted rewrite."""
        Location(self.spark, self.path).create_folder()
        self._apply_pending()
        return self

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruning partitions to ``months`` (first-of-month dates)."""
        if months is None or not self.dated_by:
            return self._read(self.path).drop(MONTH)
        # Pass explicit partition paths to avoid listing the files in every other partition.
        partition_paths = (f"{self.path}/{MONTH}={month}" for month in sorted(months))
        existing_paths = [
            path for path in partition_paths if Location(self.spark, path).exists()
        ]
        return self.spark.read.schema(self.schema).parquet(*existing_paths)

    def read_from(self, start_date: date) -> DataFrame:
        """Read a partitioned table from ``start_date`` on, without listing older months' files."""
        partitions = (
            name.partition("=") for name in Location(self.spark, self.path).children()
        )
        months = (
            date.fromisoformat(value)
            for column, _, value in partitions
            if column == MONTH
        )
        df = self.read(
            [month for month in months if month >= start_date.replace(day=1)]
        )
        return df.filter(f"{self.dated_by} >= DATE '{start_date}'")

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files, whose paths are relative to the table."""
        paths = (f"{self.path}/{file}" for file in sorted(files))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Cast to the schema and rebalance by month so tasks don't all write to every partition."""
        typed_df = self._with_month(df)
        return typed_df.hint("rebalance", MONTH) if self.dated_by else typed_df

    def append(self, df: DataFrame) -> None:
        self._writer(self._with_month(df)).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. Use only for data that can be recomputed."""
        self._apply_pending()
        self._replace(self.gathered(df), self.path, "static")
        return self.read()

    def rewrite(self, df: DataFrame, expected_count: int | None = None) -> None:
        """Overwrite the partitions in ``df``, or a whole unpartitioned table, with crash recovery.

        ``df`` may be derived from the table itself. It is written to a staging directory first,
        and the table is modified only once the staged copy is complete and matches
        ``expected_count``, if given. If the job fails after that, ``prepare`` finishes the commit.
        """
        self._apply_pending()
        self._replace(self._in_few_files(df), self._pending, "static")
        if expected_count is not None:
            row_count = self._read(self._pending).count()
            if row_count != expected_count:
                raise RowCountMismatch(
                    f"{self.path}: wrote {row_count} of {expected_count} rows"
                )
        self._marker("_READY").create_file()
        self._apply_pending()

    def bulk_load(self, df: DataFrame) -> None:
        """Append a large backfill, rebalanced to write few files per partition."""
        self._writer(self._in_few_files(df)).mode("append").parquet(self.path)

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _marker(self, name: str) -> Location:
        return Location(self.spark, f"{self._pending}/{name}")

    def _apply_pending(self) -> None:
        ready_marker = self._marker("_READY")
        if ready_marker.exists():
            self._replace(self._read(self._pending), self.path, "dynamic")
            ready_marker.rename_to(self._marker("_APPLIED"))

    def _read(self, path: str) -> DataFrame:
        partition_fields = [StructField(MONTH, DateType())] if self.dated_by else []
        return self.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        ).parquet(path)

    def _with_month(self, df: DataFrame) -> DataFrame:
        casts = [
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        partition_exprs = [f"{self.month_of_row} AS {MONTH}"] if self.dated_by else []
        return df.selectExpr(*casts, *partition_exprs)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing, coalescing small partitions and splitting large ones."""
        df = self._with_month(df)
        if not self.dated_by:
            return df.hint("rebalance")
        return df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, *self.key)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = parquet_writer(df)
        return writer.partitionBy(MONTH) if self.dated_by else writer

    def _replace(self, df: DataFrame, path: str, mode: str) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(path)
