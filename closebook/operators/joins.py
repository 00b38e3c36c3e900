"""Many-to-one joins with size-checked broadcasts and hot key salting.

Each is an inner, left, semi or anti join to a right side with one row per key. The salt is derived
from the left side's partition ID, which distributes even exact duplicates and stays deterministic
across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.config import max_broadcast_bytes
from closebook.operators.groups import Crowds
from closebook.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000

_UNCOUNTED_BYTES = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses input file sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check the broadcast byte and row limits. Keys compress well, so bytes alone can mislead."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes > max_broadcast_bytes(df.sparkSession):
        return False
    return size_bytes <= _UNCOUNTED_BYTES or df.count() <= MAX_BROADCAST_ROWS


def lookup(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a much smaller table, broadcasting it if it fits and shuffling otherwise."""
    if not fits_broadcast(dimension):
        # Spark estimates an aggregate to be as large as its input. Materialize for the actual size.
        dimension = materialize(dimension)
        if not fits_broadcast(dimension):
            return shuffle_join(facts, dimension, key, how)
    return facts.join(broadcast(dimension), list(key), how)


def join_large(
    facts: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a possibly large table, broadcasting it if it fits and shuffling otherwise."""
    if fits_broadcast(other):
        return facts.join(broadcast(other), list(key), how)
    return shuffle_join(facts, other, key, how)


def shuffle_join(
    facts: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join, counting fact rows per key first so that only hot keys are salted."""
    hot_keys = Crowds.count(facts, key)
    if not hot_keys.sizes:
        return facts.join(other.hint("merge"), list(key), how)
    salted = facts.selectExpr("*", f"spark_partition_id() % {hot_keys.parts} AS _salt")
    replicated = other.selectExpr(
        "*", f"explode(sequence(0, {hot_keys.parts} - 1)) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")
