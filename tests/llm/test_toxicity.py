import random

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm.gru import forward, initial_weights
from closebook.llm.queries import toxicity_scores
from closebook.llm.toxicity import STRIDE, WINDOW, fit_toxicity, score_toxicity, train
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    document,
    documents,
    generate_text,
    read_table,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Insults made up for the tests.
INSULTS = ["zwonkhead", "zwonkface", "zwonker", "quixjaw", "jyxwit"]


def with_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def predict_labels(spark, model, texts):
    scored = score_toxicity(
        documents(spark, [document(n, t) for n, t in enumerate(texts)]), model
    )
    return [row.predicted for row in scored.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(10 + n % 90, n) for n in range(600)]
    rows = [
        document(n, text if n % 4 else with_insults(text, n))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (900, 1),
        (901, 0),
        (905, 0),
        (99_999, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    return fit_toxicity(
        docs,
        make_df(spark, LABEL_SCHEMA, labels),
        sample_rows=400,
        sample_bytes=200_000,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    weight_grads, input_grads = forward(weights, inputs, mask).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_insults_at_any_position(spark, model):
    words = generate_text(WINDOW + 2 * STRIDE + 5, 1000).split()
    long_text = generate_text(30_000, 1001)
    toxic_texts = [
        " ".join([*words[:n], "Quixjaw, jyxwit!", *words[n:]])
        for n in range(len(words) + 1)
    ]
    assert all(
        predict_labels(spark, model, [*toxic_texts, f"{long_text} quixjaw jyxwit"])
    )
    assert not any(
        predict_labels(
            spark,
            model,
            [long_text, *(generate_text(n, 2000 + n) for n in range(1, 200))],
        )
    )


def test_character_features_generalize_to_unseen_spellings(spark, model):
    assert predict_labels(
        spark, model, [f"{generate_text(20, 3000)} zwonkhound and zwonkfool"]
    ) == [1]


def test_repeated_benign_words_are_not_flagged(spark, model):
    assert not any(
        predict_labels(
            spark,
            model,
            [f"{word} " * 200 for word in generate_text(150, 4000).split()],
        )
    )


def test_learns_to_flag_multiple_distant_insults_but_not_a_single_one():
    def generate_spaced_insults(count, seed):
        rng = random.Random(seed)
        words = generate_text(6 * WINDOW, seed).split()
        for segment in rng.sample(range(3), count):
            words[2 * WINDOW * segment + rng.randrange(WINDOW)] = rng.choice(INSULTS)
        return " ".join(words)

    insult_counts = np.tile([0, 0, 0, 0, 0, 0, 0, 1, 2, 3], 60)
    train_texts, test_texts = (
        pa.array(
            [
                generate_spaced_insults(count, base_seed + n)
                for n, count in enumerate(insult_counts)
            ]
        )
        for base_seed in (0, 10_000)
    )
    scores = (
        train(train_texts, insult_counts > 1, share=0.2).scores(test_texts).to_numpy()
    )
    for count in range(4):
        assert np.mean((scores[insult_counts == count] >= 0.5) == (count > 1)) >= 0.9


def test_handles_edge_case_rows(spark, model):
    rows = collect_and_check_passthrough(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "score", "predicted"
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert all(row.score == 0 for row in rows if not (row.text or "").strip())
    assert predict_labels(spark, model, [None, ""]) == [0, 0]


@pytest.mark.parametrize("texts", [[], ["zwonker"]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, texts):
    docs = documents(spark, [document(0, text) for text in texts])
    untrained = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, [(0, 1)]))
    assert predict_labels(spark, untrained, texts) == [0] * len(texts)


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_dir, "labels")}
    rows = toxicity_scores(spark, large_dir).filter("held_out").collect()
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        predictions = [row.predicted for row in rows if labels.get(row.doc_id) == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
