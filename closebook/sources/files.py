"""Utilities for writing and inspecting files on any Hadoop-compatible file system."""

import secrets
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with the options common to all persisted and intermediate data."""
    # Prices have high cardinality, so dictionary encoding only adds overhead.
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    options = {f"parquet.enable.dictionary#{name}": False for name in double_columns}
    # By default all jobs write to _temporary/0, so one could commit files left by a killed job.
    attempt_id = 1 + secrets.randbelow(2**30)
    return df.write.options(**options).option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def create_file(self) -> None:
        self._file_system.create(self._path).close()

    def rename_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/closebook-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
