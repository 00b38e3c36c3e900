"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

from closebook.functions.sql import exprs
from closebook.sources.files import TemporaryFolder, parquet_writer

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, without one, as long as the application.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating DataFrames backed by them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage, keeps non-deterministic results stable across retries, and gives
    the optimizer accurate size statistics for downstream joins.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)


def materialize_measured(df: DataFrame, *aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize ``df``, computing the named SQL aggregates in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *exprs(*aggregates))), observation.get


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    parquet_writer(df).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()
