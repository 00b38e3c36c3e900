"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Each distinct text gets a MinHash signature, and texts with an identical band share an LSH bucket.
Full signatures are compared within each bucket, and the matches form candidate clusters. Texts are
compared only within a cluster, to verify edges by Jaccard similarity on their full shingle sets.
Both stages emit a spanning forest rather than all matching pairs, and connected components are
computed with alternating large-star and small-star passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from closebook.functions.sql import exprs
from closebook.llm.arrays import combine_hashes, distinct, apply_in_chunks, hash_uint64
from closebook.llm.columns import restore_input_columns, to_working_frame
from closebook.llm.copies import collapse_duplicates, with_components
from closebook.llm.tiles import Tile, compare_in_tiles
from closebook.llm.words import Words
from closebook.operators.components import connected_components
from closebook.operators.groups import first_per_key
from closebook.operators.joins import lookup, shuffle_join
from closebook.sources.scratch import materialize, materialize_scoped

# Takes a sequence of items and returns a function: (index, candidate indices) -> boolean match mask.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_SHINGLE_BATCH_SIZE = 256
_ROW_BYTES = 256
_MEMBER_COLUMNS = ("group", "node", "centrality")


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    ``miss`` bounds the false-negative probability for a pair at the threshold, separately for LSH
    banding and for the signature comparison. ``tile_bytes`` bounds per-task memory and does not
    affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 5
    miss: float = 1e-8
    tile_bytes: int = 2**20

    @property
    def bands(self) -> int:
        match_prob = (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss) / math.log1p(-match_prob))
            if match_prob < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """Matching hashes required to keep the false-negative rate at the threshold within ``miss``."""
        n_hashes = self.bands * self.band_size
        p = self.percent / 100
        cdf = 0.0
        for k in range(n_hashes if p < 1 else 0):
            log_comb = math.log(math.comb(n_hashes, k))
            cdf += math.exp(
                log_comb + k * math.log(p) + (n_hashes - k) * math.log1p(-p)
            )
            if cdf > self.miss:
                return k
        return n_hashes

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes.

        A text shorter than ``shingle_words`` has a single shingle, or none if it has no words.
        """
        words = Words.split(texts)
        ngram_hashes = [words.hashes()]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                combine_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
            )
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            length = min(max(count, 1), self.shingle_words)
            yield distinct(ngram_hashes[length - 1][start : start + count - length + 1])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``n_shingles`` and ``signature`` (16 bits per multiply-add MinHash)."""
        seeds = hash_uint64(
            np.arange(1, 2 * self.bands * self.band_size + 1, dtype=np.uint64)
        )
        multipliers = seeds[::2] | 1
        increments = seeds[1::2].copy()
        sizes, signatures = [], []
        for shingles in self.shingle_sets(texts):
            min_hashes = np.full(len(multipliers), 2**64 - 1, np.uint64)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                hashes += increments
                np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
            sizes.append(len(shingles))
            signatures.append((min_hashes >> 16).astype("<u2").tobytes())
        columns = [pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    def signature_matcher(self) -> Matcher:
        min_matches = self.least_agreement

        def build_match_fn(signatures: Sequence[bytes]):
            hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(
                len(signatures), -1
            )
            return (
                lambda i, others: (hashes[others] == hashes[i]).sum(axis=1)
                >= min_matches
            )

        return build_match_fn

    def text_matcher(self) -> Matcher:
        def build_match_fn(texts: Sequence[bytes]):
            sets = list(self.shingle_sets(pa.array(texts, pa.large_binary())))
            sizes = np.array([len(shingles) for shingles in sets])
            bitsets = _to_bitsets(sets)

            def meets_jaccard_threshold(i: int, others: np.ndarray) -> np.ndarray:
                overlap = np.bitwise_count(bitsets[others] & bitsets[i]).sum(
                    axis=1, dtype=np.int64
                )
                return 100 * overlap >= self.percent * (
                    sizes[others] + sizes[i] - overlap
                )

            return meets_jaccard_threshold

        return build_match_fn


def mark_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    The full ``text`` is split on ASCII whitespace, with A-Z lowercased. Text that is null or has no
    words never matches. Matching depends only on text: no rows are dropped, duplicate rows get the
    same result, and a null id is marked ``kept`` only if its component has no non-null id.
    Empty input gives empty output. Output columns overwrite columns of the same name.
    """
    working_df = _prepare_docs(docs)
    components = materialize_scoped(
        docs.sparkSession, lambda: _find_components(working_df, minhash)
    )
    marked_df = (
        shuffle_join(working_df, components.drop("id"), ["digest"], "left")
        .fillna({"n_shingles": 0})
        .withColumn("component_id", coalesce("component_id", "id"))
    )
    return restore_input_columns(
        marked_df, docs, "n_shingles", "component_id", kept="id <=> component_id"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows ``mark_near_duplicates`` keeps, one per component even with duplicate ids."""
    working_df = _prepare_docs(docs)
    components = materialize_scoped(
        docs.sparkSession, lambda: _find_components(working_df, minhash)
    )
    near_duplicates = components.join(
        first_per_key(components, ["root"], "id NULLS LAST, digest"), "digest", "anti"
    )
    # Exact deduplication and the anti join share a single shuffle of the texts.
    distinct_docs = first_per_key(working_df.drop("text"), ["digest"], "id NULLS LAST")
    return restore_input_columns(
        distinct_docs.join(near_duplicates, "digest", "anti"), docs
    )


def _prepare_docs(docs: DataFrame) -> DataFrame:
    """Add a content ``digest``. Texts without words use their id, so they are not deduplicated."""
    digest = r"if(text RLIKE '\\S', unhex(md5(text)), binary(string(doc_id)))"
    return to_working_frame(docs, id="doc_id", text="string(text)", digest=digest)


def _find_components(working_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shingle count and connected component of each distinct text that has words."""
    return_type = "struct<n_shingles: bigint, signature: binary>"
    sketches = working_df.select(
        "id", "digest", apply_in_chunks(minhash.sketch, "text", return_type).alias("s")
    )
    nodes = collapse_duplicates(
        sketches.select("id", "digest", "s.*").filter("n_shingles > 0")
    )
    buckets = materialize(_candidate_buckets(nodes, minhash))
    # Centrality favours an original, which shares more buckets with its edited copies than they
    # share with each other.
    candidates = nodes.join(
        buckets.groupBy("node").agg(*exprs("sum(size) AS centrality")), "node"
    )

    signatures = buckets.join(candidates, "node").selectExpr(
        *_MEMBER_COLUMNS, "signature AS item"
    )
    leaves = connected_components(
        _spanning_forest(signatures, minhash.signature_matcher(), minhash.tile_bytes)
    )
    clusters = leaves.union(leaves.select("root", "root").distinct()).toDF(
        "node", "group"
    )

    cluster_members = clusters.join(candidates, "node")
    texts = (
        working_df.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(cluster_members, "digest")
    )
    texts = texts.selectExpr(*_MEMBER_COLUMNS, "binary(text) AS item")
    edges = _spanning_forest(texts, minhash.text_matcher(), minhash.tile_bytes)
    components = with_components(nodes.drop("signature"), edges)
    return components.select("digest", "id", "n_shingles", "root", "component_id")


def _candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(group, node, size)`` for multi-member LSH buckets, deduplicated by membership."""
    band_bytes = 2 * minhash.band_size
    bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    ).selectExpr(
        "node",
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes})) AS group",
    )
    fingerprint_aggs = exprs(
        "count(*) AS size", "min(node) AS least", "bit_xor(xxhash64(node)) AS roster"
    )
    distinct_buckets = (
        bands.groupBy("group")
        .agg(*fingerprint_aggs)
        .filter("size > 1")
        .groupBy("size", "least", "roster")
        .agg(*exprs("min(group) AS group"))
    )
    return shuffle_join(
        bands, distinct_buckets.select("group", "size"), ["group"], "inner"
    )


def _spanning_forest(
    members: DataFrame, matcher: Matcher, tile_bytes: int
) -> DataFrame:
    """Return edges that give each ``group`` the same connectivity as all of its matching pairs.

    In a group too large for one tile, every member is first compared with a pivot, the most central
    node. Members that match it are already connected and are not compared with each other, so a
    large cluster of near-duplicates takes linear time. The rest are still compared with all members.
    """
    members = materialize(
        members.selectExpr("*", f"octet_length(item) + {_ROW_BYTES} AS weight")
    )
    group_stats = members.groupBy("group").agg(
        *exprs("max_by(node, centrality) AS node", "sum(weight) AS total")
    )
    large_groups = materialize(
        group_stats.filter(f"total > {tile_bytes}").drop("total")
    )
    pivots = lookup(members, large_groups, ["group", "node"])
    pivots = materialize(
        pivots.selectExpr("group", "node AS pivot", "item AS pivot_item")
    )

    @arrow_udf("boolean")
    def matches_pivot(items: pa.Array, pivot_items: pa.Array) -> pa.Array:
        pairs = (
            [item.as_py(), pivot.as_py()] for item, pivot in zip(items, pivot_items)
        )
        return pa.array(
            [matcher(pair)(0, np.array([1]))[0] for pair in pairs], pa.bool_()
        )

    def build_star_edges(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        roots = tile["node"][_component_roots(matcher(tile["item"]), len(tile["node"]))]
        is_leaf = roots != tile["node"]
        return tile["node"][is_leaf], roots[is_leaf]

    large_group_members = lookup(members, large_groups.select("group"), ["group"])
    pivot_pairs = shuffle_join(large_group_members, pivots, ["group"], "inner")
    pivot_edges = materialize(
        pivot_pairs.filter(matches_pivot("item", "pivot_item")).select(
            "group", "node", "pivot"
        )
    )
    marked_df = members.join(pivot_edges, ["group", "node"], "left")
    marked_df = marked_df.selectExpr(*members.columns, "pivot IS NULL AS is_active")
    tile_edges = compare_in_tiles(
        marked_df, ["group"], tile_bytes, build_star_edges, ["node", "root"]
    )
    return tile_edges.union(pivot_edges.select("node", "pivot"))


def _component_roots(
    match_fn: Callable[[int, np.ndarray], np.ndarray], n_items: int
) -> np.ndarray:
    """Return the lowest index in each item's component, skipping visited items as candidates."""
    roots = np.arange(n_items)
    unvisited = np.arange(n_items)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def _to_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per value that occurs in more than one set."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    is_shared = counts[inverse] > 1
    bit_pos = np.cumsum(counts > 1)[inverse[is_shared]]
    bitsets = np.zeros((len(sets), bit_pos.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (set_ids[is_shared], bit_pos // 64),
        1 << (bit_pos % 64).astype(np.uint64),
    )
    return bitsets
