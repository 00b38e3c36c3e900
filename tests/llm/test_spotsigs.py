import hashlib
import re
from itertools import combinations

import pytest

from closebook.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigsConfig,
    fingerprint,
    likeness,
    match_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, make_df, physical_plan


def reference_spot_signatures(text, chain_length=3, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_indices = [n for n, word in enumerate(words) if word not in COMMON_WORDS]
    chain_starts = [
        j for j, n in enumerate(content_indices) if n and words[n - 1] in COMMON_WORDS
    ]
    signatures = {
        (
            *words[max(content_indices[j] - 1, 0) : content_indices[j]],
            *(
                words[n]
                for n in content_indices[j : j + chain_length * distance : distance]
            ),
        )
        for j in chain_starts or range(len(content_indices))
    }
    return signatures or ({text.lower()} if text else set())


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def compare(spark, pairs, threshold, config=SpotSigsConfig()):
    signatures_df = make_df(spark, "a string, b string", pairs).selectExpr(
        f"{config.signatures('a')} AS a", f"{config.signatures('b')} AS b"
    )
    return [
        row[0]
        for row in signatures_df.selectExpr(likeness("a", "b", threshold)).collect()
    ]


def test_ignores_boilerplate_without_stopwords(spark):
    article = "The quick brown fox jumps over a lazy sleeping dog"
    with_boilerplate = f"Home | Login | {article.upper()}! Contact | Jobs"
    pairs = [
        (article, with_boilerplate),
        (article, article.replace("dog", "cat")),
        (article, ""),
        (None, ""),
    ]
    assert compare(spark, pairs, 0.1) == [1, pytest.approx(1 / 3), 0, 1]


@pytest.mark.parametrize(
    ("threshold", "chain", "distance"), [(0.01, 3, 1), (0.6, 2, 2), (1, 1, 1)]
)
def test_pruning_preserves_similarities_above_threshold(
    spark, threshold, chain, distance
):
    base = generate_text(300, 1)
    texts = [
        base,
        base[:1200],
        base[:400],
        replace_random_words(base, 9, 2),
        "no anchors here",
        "of the",
        "?!",
    ]
    pairs = [(left, right) for left in texts for right in texts]
    exact = [
        jaccard(*(reference_spot_signatures(text, chain, distance) for text in pair))
        for pair in pairs
    ]
    actual = compare(
        spark, pairs, threshold, SpotSigsConfig(chain=chain, distance=distance)
    )
    assert actual == pytest.approx([value * (value >= threshold) for value in exact])


def test_handles_edge_case_rows(spark):
    result = fingerprint(documents(spark, EDGE_CASE_ROWS))
    rows = collect_and_check_passthrough(result, "signatures")
    assert len(rows) == len(EDGE_CASE_ROWS) and "Python" not in physical_plan(result)
    for row in rows:
        assert len(row.signatures) == len(reference_spot_signatures(row.text))
        assert row.fingerprint == "".join(
            f"{signature:012x}" for signature in sorted(row.signatures)
        )
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_similar_pairs_match_brute_force(spark):
    passage = generate_text(50, 0)
    base_texts = [f"{passage} {generate_text(30 + 25 * n, n + 1)}" for n in range(8)]
    texts = [
        replace_random_words(base, n_edits, n_edits)
        for base in base_texts
        for n_edits in (0, 0, 1, 3, 6, 12)
    ]
    texts += [
        f"{generate_text(60, 99)} of {generate_text(4, 100 + n)} x{n}"
        for n in range(300)
    ]
    rows = [*(document(n, text) for n, text in enumerate(texts)), *EDGE_CASE_ROWS]
    fingerprints_df = fingerprint(documents(spark, rows))
    rows_with_class = [
        (row, hashlib.md5(row.fingerprint.encode()).hexdigest())
        for row in fingerprints_df.collect()
    ]
    signatures = {
        class_id: reference_spot_signatures(row.text)
        for row, class_id in rows_with_class
    }
    expected = [
        (a, b, jaccard(signatures[a], signatures[b]))
        for a, b in combinations(sorted(signatures), 2)
    ]
    expected = [pair for pair in expected if pair[2] >= 0.7]
    members, pairs = match_fingerprints(fingerprints_df, 0.7)
    assert len(expected) > 20
    assert_same_rows(pairs.collect(), expected)
    assert_same_rows(
        members.collect(), [(row.doc_id, class_id) for row, class_id in rows_with_class]
    )


def test_handles_empty_input(spark):
    members, pairs = match_fingerprints(fingerprint(documents(spark, [])))
    assert members.collect() == pairs.collect() == []
