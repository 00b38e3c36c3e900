from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.minhash import MinHash, drop_near_duplicates, mark_near_duplicates
from closebook.llm.queries import minhash_dedup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    components,
    document,
    documents,
    replace_random_words,
    generate_words,
    min_component_ids,
    generate_text,
    read_table,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_dedup(rows, shingle_size, threshold_pct):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    )
    component_ids = min_component_ids(ids, components(len(rows), edges))
    return [
        (i, len(shingle_set), root, i == root)
        for i, shingle_set, root in zip(ids, shingle_sets, component_ids)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of near-duplicates.

    Covers a similarity chain, pairs on both sides of the threshold, tight and loose clusters,
    and documents that share a passage.
    """
    words = generate_words(900, 5)
    tight_base = generate_text(200, 1)
    loose_base = generate_text(200, 2)
    passage = generate_text(80, 3)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(words[400 : 400 + count]) for count in (102, 87)]
    texts += [" ".join(words[600 : 600 + count]) for count in (102, 86)]
    texts += (
        [replace_random_words(tight_base, 1, seed) for seed in range(60)]
        + [tight_base] * 40
        + [tight_base.upper()]
    )
    texts += [
        replace_random_words(loose_base, 4 + seed % 4, seed) for seed in range(60)
    ] + [loose_base]
    texts += [
        f"{passage} {generate_text(5 + seed % 12, 100 + seed)}" for seed in range(60)
    ]
    texts += ["one", "one two", "ONE\ttwo", "two one", "école", "ÉCOLE"]
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [*map(document, ids, texts), *EDGE_CASE_ROWS, document(None, loose_base)]


def result_tuples(rows):
    return [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows]


def test_components_match_brute_force(spark, corpus):
    marked = collect_and_check_passthrough(
        mark_near_duplicates(documents(spark, corpus), MinHash(3, 85)), "kept"
    )
    assert_same_rows(result_tuples(marked), reference_dedup(corpus, 3, 85))


def test_small_tiles_and_salted_joins_match_brute_force(spark, corpus, tight_limits):
    marked = mark_near_duplicates(
        documents(spark, corpus), MinHash(3, 85, tile_bytes=12_000)
    )
    assert_same_rows(result_tuples(marked.collect()), reference_dedup(corpus, 3, 85))


def test_keeps_one_row_per_component(spark, corpus):
    docs = documents(spark, corpus)
    deduped_df = drop_near_duplicates(docs)
    expected = {
        row[:2]
        for row, reference in zip(corpus, reference_dedup(corpus, 5, 80))
        if reference[-1]
    }
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in collect_and_check_passthrough(deduped_df)], expected
    )


def test_signature_agreement_approximates_jaccard_similarity():
    method, base = MinHash(), generate_text(1000, 1)
    texts = [
        base,
        *(replace_random_words(base, n_edits, n_edits) for n_edits in range(5, 200, 5)),
    ]
    signatures = method.sketch(pa.array(texts)).field("signature").to_pylist()
    min_hashes = np.array([np.frombuffer(signature, "<u2") for signature in signatures])
    shingle_sets = [shingles(text, 5) for text in texts]
    similarities = [
        len(other & shingle_sets[0]) / len(other | shingle_sets[0])
        for other in shingle_sets
    ]
    assert (
        np.abs((min_hashes == min_hashes[0]).mean(axis=1) - similarities).max() < 0.12
    )
    assert (1 - 0.8**method.band_size) ** method.bands <= method.miss


def test_handles_empty_input(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert_same_rows(
        minhash_dedup(spark, sample_dir).collect(), reference_dedup(rows, 3, 85)
    )
