"""Near-duplicate detection for embeddings using multi-probe cross-polytope LSH.

Each vector is rotated with random sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. Several such hash digits identify its primary bucket in a table. It also probes
the next closest buckets and is compared with the vectors hashed to them. See Andoni et al.,
"Practical and Optimal LSH for Angular Distance" (2015).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from closebook.functions.sql import exprs
from closebook.llm.arrays import apply_in_chunks
from closebook.llm.columns import restore_input_columns, to_working_frame
from closebook.llm.copies import collapse_duplicates, with_components
from closebook.llm.tiles import Tile, compare_in_tiles
from closebook.operators.joins import shuffle_join
from closebook.sources.scratch import materialize, materialize_scoped

# Each digit uses this many rotated axes, so its collision probability is independent of dimension.
_AXES = 64
_ROTATIONS = 3
_CHOICES = 4
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH scheme that links vectors whose cosine similarity is at least ``threshold``.

    The table count is chosen so the false negative rate is about ``miss`` at the threshold, and
    much lower for closer pairs. Incrementing ``digits`` makes buckets 128 times smaller but needs
    more tables: add one for every 100x beyond 100 million vectors. Each vector probes ``probes``
    buckets per table. ``tile_rows`` limits memory use and does not affect results.
    """

    threshold: float = 0.95
    digits: int = 4
    probes: int = 4
    miss: float = 1e-4
    tile_rows: int = 1024
    seed: int = 0

    def tables(self) -> int:
        """Estimate the table count from one table's miss rate on random pairs at the threshold."""
        samples = np.random.default_rng(self.seed).normal(size=(2, _TRIAL_PAIRS, _AXES))
        left = _l2_normalize(samples[0])
        ortho = _l2_normalize(
            samples[1] - left * np.sum(left * samples[1], axis=1, keepdims=True)
        )
        right = self.threshold * left + math.sqrt(1 - self.threshold**2) * ortho
        left_codes = self.buckets(left, 1)[:, 0]
        right_codes = self.buckets(right, 1)[:, 0]
        n_missed = np.sum(
            ~_probes_bucket(left_codes, right_codes)
            & ~_probes_bucket(right_codes, left_codes)
        )
        return math.ceil(
            math.log(self.miss) / math.log((n_missed + 1) / (_TRIAL_PAIRS + 2))
        )

    def buckets(self, vectors: np.ndarray, tables: int) -> np.ndarray:
        """Return each vector's probe sequence per table: primary bucket, then the next closest."""
        rotated = self._rotate(vectors, tables * self.digits)
        rotated = rotated.reshape(len(vectors), tables, self.digits, _AXES)
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., :_CHOICES]
        nearest = np.take_along_axis(rotated, axes, axis=-1)
        signed_axes = 2 * axes + (nearest < 0)
        penalties = (np.abs(nearest[..., :1]) - np.abs(nearest)) ** 2
        codes, costs = signed_axes[:, :, 0], penalties[:, :, 0]
        for digit in range(1, self.digits):
            codes = 2 * _AXES * codes[..., None] + signed_axes[:, :, digit, None]
            costs = costs[..., None] + penalties[:, :, digit, None]
            codes, costs = (
                array.reshape(len(vectors), tables, -1) for array in (codes, costs)
            )
            top_probes = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            codes, costs = (
                np.take_along_axis(array, top_probes, -1) for array in (codes, costs)
            )
        return codes[..., : self.probes] * tables + np.arange(tables)[:, None]

    def _rotate(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the leading coordinates of ``count`` pseudo-random rotations of each vector."""
        size = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        signs = np.random.default_rng([self.seed, size]).choice(
            [-1, 1], (_ROTATIONS, size, count)
        )
        rotated = np.zeros((size, count, len(vectors)), np.float32)
        rotated[: vectors.shape[1]] = vectors.T[:, None]
        for flips in signs.astype(np.float32):
            rotated *= flips[..., None]
            hadamard(rotated)
        return rotated[:_AXES].transpose(2, 1, 0)


def mark_near_duplicate_vectors(
    vectors: DataFrame, method: CrossPolytope = CrossPolytope()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum ``vec_id``) and ``kept``.

    Every link between two ``embedding`` values is verified in double precision. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. Every input row is returned, and duplicate rows are linked to each
    other. A null id is marked ``kept`` only if its component has no non-null id.
    Empty input gives empty output, and existing columns with an output name are overwritten.
    """
    digest = "unhex(md5(string(embedding)))"
    working_df = to_working_frame(
        vectors, id="vec_id", vector="embedding", digest=digest
    )
    linked = materialize_scoped(
        vectors.sparkSession, lambda: _find_components(working_df, method)
    )
    marked = (
        shuffle_join(working_df, linked, ["digest"], "left")
        .fillna({"n_links": 0})
        .withColumn("component_id", coalesce("component_id", "id"))
    )
    return restore_input_columns(
        marked, vectors, "n_links", "component_id", kept="id <=> component_id"
    )


def _find_components(working_df: DataFrame, method: CrossPolytope) -> DataFrame:
    """Return the link count and connected component of each distinct vector that has links."""
    tables = method.tables()
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    codes = apply_in_chunks(
        partial(_compute_hash_codes, method, tables),
        "vector",
        "array<bigint>",
        size=2**13,
    )
    hashed = working_df.filter(is_valid).select(
        "id", "digest", "vector", codes.alias("codes")
    )
    nodes = collapse_duplicates(hashed)

    probes = nodes.selectExpr("*", "posexplode(codes) AS (probe, bucket)").selectExpr(
        "node",
        "size(vector) AS length",
        "bucket",
        f"probe % (size(codes) / {tables}) = 0 AS lives",
    )
    key = ["length", "bucket"]
    hits = (
        probes.groupBy(*key)
        .agg(*exprs("bool_or(lives) AND count(*) > 1 AS met"))
        .filter("met")
    )
    members = materialize(shuffle_join(probes, hits.select(*key), key, "inner"))
    members = members.selectExpr(*key, "node", "lives AS is_active", "1 AS weight")
    members = members.join(nodes.select("node", "copies", "vector", "codes"), "node")
    verify = partial(_verify_candidates, method.threshold, tables)
    edges = compare_in_tiles(
        members, key, method.tile_rows, verify, ["node", "root", "links"]
    )
    edges = materialize(
        edges.groupBy("node", "root").agg(*exprs("sum(links) AS links"))
    )

    degrees = edges.groupBy("node").agg(*exprs("sum(links) AS links"))
    linked = with_components(
        nodes.drop("vector", "codes"), edges.select("node", "root")
    )
    linked = linked.join(degrees, "node", "left").selectExpr(
        "digest", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    return linked.filter("n_links > 0")


def hadamard(values: np.ndarray) -> None:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference


def _compute_hash_codes(
    method: CrossPolytope, tables: int, vectors: pa.ListArray
) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    codes = [None] * len(vectors)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = vectors.take(rows).flatten().to_numpy().reshape(len(rows), dim)
        for row, buckets in zip(rows, method.buckets(_l2_normalize(matrix), tables)):
            codes[row] = buckets.ravel()
    return pa.array(codes, pa.list_(pa.int64()))


def _verify_candidates(
    threshold: float, tables: int, tile: Tile
) -> tuple[np.ndarray, ...]:
    """Return a tile's linked nodes, each one's minimum reachable node and its new link count.

    A pair may collide in many buckets. To avoid double counting, it is counted only in the first
    table where it collides, and in the smaller node's bucket if each probes the other's.
    """
    unit_vectors = _l2_normalize(np.stack(tile["vector"]))
    rows = np.flatnonzero(tile["in_row"])
    cols = np.flatnonzero(tile["in_column"])
    is_link = (unit_vectors[rows] @ unit_vectors[cols].T >= threshold) & (
        rows[:, None] != cols
    )
    if not is_link.any():
        return (tile["node"][:0],) * 3
    left, right = np.nonzero(is_link)
    left, right = rows[left], cols[right]
    codes = np.stack(tile["codes"]).reshape(len(unit_vectors), tables, -1)
    current_table = tile["bucket"][0] % tables
    for table in range(current_table + 1):
        left_codes = codes[left, table]
        right_codes = codes[right, table]
        if table < current_table:
            is_counted = _probes_bucket(left_codes, right_codes) | _probes_bucket(
                right_codes, left_codes
            )
        else:
            is_counted = _probes_bucket(left_codes, right_codes) & (right < left)
        left = left[~is_counted]
        right = right[~is_counted]

    src = np.concatenate((left, right))
    dst = np.concatenate((right, left))
    degrees = np.bincount(src, tile["copies"][dst], len(unit_vectors))
    roots = np.arange(len(unit_vectors))
    while np.any(roots[left] != roots[right]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return (
        tile["node"][degrees > 0],
        tile["node"][roots[degrees > 0]],
        degrees[degrees > 0],
    )


def _probes_bucket(query_codes: np.ndarray, target_codes: np.ndarray) -> np.ndarray:
    """Return whether each query probes its target's primary bucket in a single table."""
    return np.any(query_codes == target_codes[:, :1], axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, rescaling first to avoid overflow when squaring."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
