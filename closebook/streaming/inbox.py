"""The file source and query setup shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closebook.sources.scratch import scratch_scope

# Re-reads a table for each micro-batch so that a long-running stream never sees stale data.
TableReader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files, used as a streaming source.

    ``poll_every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the stream
    uses ``availableNow``: it processes the files added since its last run and stops.
    """

    path: str
    poll_every: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        merge_fn: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``merge_fn``, resuming from the checkpoint."""

        def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                merge_fn(batch_df)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
