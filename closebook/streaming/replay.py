"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.sql import array_of, literal
from closebook.sources.files import parquet_writer
from closebook.sources.scratch import scratch_folder
from closebook.streaming.inbox import Inbox


def replay(
    feeds: Sequence[DataFrame],
    arrival_col: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows unchanged, oldest first, in batches split at the first feed's quantiles.

    ``start_query`` receives one inbox per feed. Rows with the same ``arrival_col`` value share a
    batch, and nulls go in the first. The query stops after each batch and resumes from its
    checkpoint.
    """
    inboxes = [Inbox(f"{scratch_folder(df.sparkSession)}/inbox") for df in feeds]
    quantiles = array_of(i / num_batches for i in range(1, num_batches + 1))
    (cutoffs,) = (
        feeds[0]
        .selectExpr(f"percentile_approx({arrival_col}, {quantiles}, 100)")
        .first()
    )
    cutoff_filters = [
        f"({arrival_col} IS NULL OR {arrival_col} <= {literal(cutoff)})"
        for cutoff in sorted(set(cutoffs or []))[:-1]
    ]
    for previous_filter, current_filter in pairwise(["false", *cutoff_filters, "true"]):
        for df, inbox in zip(feeds, inboxes):
            batch_df = df.filter(f"{current_filter} AND NOT {previous_filter}")
            parquet_writer(batch_df).mode("append").parquet(inbox.path)
        start_query(*inboxes).awaitTermination()
