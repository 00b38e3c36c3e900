import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.automaton import Automaton, Smoothing, Stream
from closebook.llm.language_model import score_language
from closebook.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    document,
    documents,
    replace_random_words,
    generate_text,
    read_table,
    split_words,
)
from tests.support import assert_same_rows, physical_plan

START, END = object(), object()


def reference_scores(rows, is_training, smoothing):
    """Compute interpolated n-gram scores directly from n-gram and context counts."""
    sequences = [(START, *split_words(row[1]), END) for row in rows]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (
        tokens for tokens, row in zip(sequences, rows) if is_training(row[0])
    ):
        for end in range(1, len(tokens)):
            for start in range(max(end - smoothing.order + 1, 0), end + 1):
                ngram_counts[tokens[start : end + 1]] += 1
                context_counts[tokens[start:end]] += 1
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (total_tokens + vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        pseudocount = smoothing.strength * max(context_count, 1) ** smoothing.growth
        return (ngram_counts[ngram] + pseudocount * probability(ngram[1:])) / (
            context_count + pseudocount
        )

    for row, tokens in zip(rows, sequences):
        ngrams = [
            tokens[max(end - smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]
        n_known = sum(ngram[-1:] in ngram_counts for ngram in ngrams)
        base_score = math.fsum(math.log10(probability(ngram[-1:])) for ngram in ngrams)
        score = math.fsum(math.log10(probability(ngram)) for ngram in ngrams)
        yield row[0], is_training(row[0]), len(
            ngrams
        ), n_known, total_tokens, base_score, score


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 2**22), (3, 2**22), (3, 9000), (5, 50_000)]
)
def test_scores_match_reference_interpolation(spark, order, block_bytes):
    rows = [
        document(n, replace_random_words(generate_text(150, n % 9), n % 20, n))
        for n in range(60)
    ]
    rows += [document(70, "a A a a a a"), document(72, "a a b"), *EDGE_CASE_ROWS]
    smoothing = Smoothing(order, strength=2.0)
    scored = score_language(
        documents(spark, rows), "doc_id % 3 != 0", smoothing, block_bytes
    )
    assert_same_rows(
        scored.collect(), reference_scores(rows, lambda i: bool(i and i % 3), smoothing)
    )


def test_transition_probabilities_sum_to_one_in_every_state():
    texts = pa.array(["a b a b c", "b a c", "", "a a a unknown b"])
    stream = Stream.read(texts, order=3)
    counts = stream.counts(np.array([True, True, True, False]))
    unigram_probs = (counts[0] + 1) / (
        counts[0].sum() + np.count_nonzero(counts[0]) + 1
    )
    automaton = Automaton.build(stream, counts, unigram_probs, Smoothing(strength=1.0))
    reached, pending = set(), [0]
    while pending:
        state = pending.pop()
        targets, log_probs = automaton.advance(
            np.full(len(unigram_probs), state), np.arange(len(unigram_probs))
        )
        assert (10**log_probs).sum() == pytest.approx(1)
        pending += set(targets) - reached
        reached |= set(targets)
    assert len(reached) == 11


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_language(
        documents(spark, [document(1, "a b"), document(2, None)]), "false"
    )
    assert sorted(untrained.collect()) == [
        (1, False, 3, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0),
    ]
    assert score_language(documents(spark, [document(2, None)])).first().n_known == 1
    assert score_language(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_scores(spark, sample_dir):
    result = language_model_scores(spark, sample_dir)
    rows = result.collect()
    texts = [
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ]
    expected = reference_scores(
        texts, lambda i: zlib.crc32(str(i).encode()) % 7 != 2, Smoothing()
    )
    assert_same_rows(
        [(row.doc_id, not row.held_out, *row[2:]) for row in rows], expected
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
    assert physical_plan(result).count("ReusedExchange") >= 2
