"""Read the tables in a corpus folder and split them into training and held-out rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusFolder:
    """A folder of ``<table>.parquet`` files or directories."""

    spark: SparkSession
    path: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """The 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids never match."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"
