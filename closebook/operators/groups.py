"""Top-N selection per key and hot key detection."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from closebook.config import max_group_rows

MAX_HOT_KEYS = 10_000


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per key by a SQL sort order, numbered in ``rank_col`` if given.

    Spark applies the limit in every map task before the shuffle, so each task shuffles at most
    ``limit`` rows for a hot key.
    """
    row_number_col = rank_col or "_place"
    window = f"PARTITION BY {', '.join(key)} ORDER BY {order_by}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {row_number_col}")
    return ranked.filter(f"{row_number_col} <= {limit}").drop("_place")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given SQL sort order."""
    return top_per_key(df, key, order_by, 1)


@dataclass(frozen=True)
class Crowds:
    """Hot keys, which have more rows than one task should sort.

    ``sizes`` maps each key's ``hashed`` value to its row count. Hashing treats null like any other
    key, and gives values short enough to inline in a query.
    """

    hashed: str
    sizes: dict[int, int]
    limit: int

    @classmethod
    def count(cls, df: DataFrame, key: Sequence[str]) -> "Crowds":
        """Find the ``MAX_HOT_KEYS`` largest hot keys in one pass. Others cause negligible skew."""
        dtypes = dict(df.dtypes)
        limit = max_group_rows(df.sparkSession)
        key_casts = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in key)
        hash_expr = f"xxhash64({key_casts})"
        hot_keys = df.groupBy(expr(hash_expr)).count().filter(f"count > {limit}")
        return cls(
            hash_expr, dict(hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)), limit
        )

    @property
    def parts(self) -> str:
        """SQL expression for the number of buckets a row's key needs: 1 or a higher power of 2."""
        by_bucket_count = defaultdict(list)
        for key_hash, size in self.sizes.items():
            by_bucket_count[1 << ((size - 1) // self.limit).bit_length()].append(
                f"{key_hash}L"
            )
        cases = (
            f"WHEN {self.hashed} IN ({', '.join(by_bucket_count[n])}) THEN {n}"
            for n in by_bucket_count
        )
        return f"CASE {' '.join(cases)} ELSE 1 END" if by_bucket_count else "1"


def first_per_key_in_series(
    df: DataFrame, key: Sequence[str], order_by: str, series: str = "ticker"
) -> DataFrame:
    """Apply ``first_per_key``, then repartition by the ``series`` key column for later windows.

    Deduplicating on the full key first prevents duplicates from skewing the series partitions.
    """
    return first_per_key(df, key, order_by).repartition(series)
