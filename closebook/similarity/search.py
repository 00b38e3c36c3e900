"""Approximate search for profile pairs with high absolute cosine similarity.

Profiles are bucketed with random-hyperplane LSH (Charikar, 2002), and only those that collide in
at least one band are compared. Every candidate is verified, so there are no false positives.
Whether a pair is found depends only on its two profiles, not on the number of tickers.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from closebook.operators.joins import join_large
from closebook.operators.tiles import map_tiles
from closebook.similarity.profiles import Profiles
from closebook.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.9

_SEED = 20_250_401
_BUCKET_KEY = ["band", "bucket"]


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``bits`` random hyperplanes per band.

    The band count targets a false negative rate of ``miss_chance`` at the threshold. More bits give
    smaller buckets but require more bands. A profile and its negation hash to the same bucket.
    """

    bits: int = 16
    miss_chance: float = 0.01

    def bands(self, threshold: float) -> int:
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self.bits
        if collision_prob == 1:
            return 1
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))

    def buckets(self, profiles: np.ndarray, band: int) -> np.ndarray:
        """Return each profile's bucket ID for the given band."""
        rng = np.random.default_rng([_SEED, band])
        signs = profiles @ rng.standard_normal((profiles.shape[1], self.bits)) > 0
        return (signs != signs[:, :1]) @ (1 << np.arange(self.bits))


def similar_pairs(
    profiles: Profiles,
    threshold: float = SIMILARITY_THRESHOLD,
    hashing: HyperplaneLSH = HyperplaneLSH(),
    block_rows: int = 2048,
) -> DataFrame:
    """Return distinct highly correlated or anti-correlated pairs with their exact similarity.

    By default, the false negative rate is 1% at the threshold and lower for more similar pairs.
    """

    @pandas_udf("array<bigint>")
    def assign_buckets(profile: pd.Series) -> pd.Series:
        matrix = np.stack(profile)
        per_band = [
            hashing.buckets(matrix, band) for band in range(hashing.bands(threshold))
        ]
        return pd.Series(list(np.column_stack(per_band)))

    def find_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Emit each matching pair only in the first band where it collides, to avoid duplicates."""
        scores = np.stack(left["profile"]) @ np.stack(right["profile"]).T
        is_match = np.abs(scores) >= threshold
        i, j = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        left_buckets = np.stack(left["buckets"])
        right_buckets = np.stack(right["buckets"])
        for band in range(left["band"].iat[0]):
            is_new = left_buckets[i, band] != right_buckets[j, band]
            i, j = i[is_new], j[is_new]
        first = left["ticker"].to_numpy()[i]
        second = right["ticker"].to_numpy()[j]
        pairs = {
            "ticker_a": np.minimum(first, second),
            "ticker_b": np.maximum(first, second),
        }
        return (
            pd.DataFrame(pairs | {"similarity": scores[i, j]})
            if len(i)
            else pd.DataFrame()
        )

    hashed = materialize(profiles.rows.withColumn("buckets", assign_buckets("profile")))
    # Find collisions using tickers alone, so profiles are shuffled only to buckets that need them.
    banded = hashed.selectExpr("ticker", "posexplode(buckets) AS (band, bucket)")
    collisions = materialize(
        banded.groupBy(_BUCKET_KEY).count().where("count > 1").drop("count")
    )
    candidates = materialize(join_large(banded, collisions, _BUCKET_KEY)).join(
        hashed, "ticker"
    )
    schema = "ticker_a string, ticker_b string, similarity double"
    return map_tiles(candidates, _BUCKET_KEY, "ticker", block_rows, find_pairs, schema)
