"""A toxicity classifier that scores sliding windows with a GRU and pools the top-k scores.

Each word is represented by a word embedding and a prefix/suffix embedding, so out-of-vocabulary
spellings are still recognised. Labels are document-level, so training uses multiple-instance
learning: it selects the window that best explains each label and reselects as the network improves.
An output layer then combines a text's highest-scoring windows, so that insults far apart add up
while one isolated word does not flag a long text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from closebook.functions.sql import exprs
from closebook.llm.arrays import (
    distinct,
    apply_in_chunks,
    lengths_to_offsets,
    expand_run_indices,
)
from closebook.llm.columns import restore_input_columns, to_working_frame
from closebook.llm.gru import Weights, forward, initial_weights
from closebook.llm.training import Adam, bounded_sample, labels_for_docs, sigmoid
from closebook.llm.words import WHITE_SPACE, Words
from closebook.operators.union import union_all
from closebook.sources.scratch import materialize_measured, scratch_scope

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 5_000_000
THRESHOLD = 0.5
WINDOW, STRIDE = 32, 24

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_PREFIX_BYTES = (3, 4, 5, 6, 7)
_SUFFIX_BYTES = (3, 5)
_EMBEDDING, _UNITS, _INPUT_BOUND = 6, 8, 3.0
_COMMON = 256
_TELLING = 4096
_SUSPECTS = 3
_SIGNIFICANCE = 16.0
_PASSES = 2
_STEPS = 120
_BATCH = 32
_RATE = 0.02
_DECAY = 0.01
_REPETITIVE_WINDOWS, _WORD_DROPOUT = 8, 0.5
_WINDOW_BATCH_SIZE = 512
# The output layer takes the top _WORST windows. All but the first are soft-binarized at _CALM.
_WORST, _CALM = 3, -3.0
_VERDICT_STEPS = 300
_VERDICT_RATE = 0.1
_VERDICT_DECAY = 0.1
_LABEL_NOISE_RATE = 0.01


@dataclass(frozen=True)
class _Windows:
    """Overlapping windows over a batch of texts, each a row of indices into its distinct words."""

    words: np.ndarray
    offsets: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def cover(cls, texts: pa.Array) -> "_Windows":
        """Build windows padded with -1. ``features`` holds distinct word hashes, then affixes."""
        words = Words.split(texts, _SEPARATORS)
        hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
        occurrence = np.empty(len(hashes), np.int64)
        occurrence[word_ids] = np.arange(len(word_ids))
        features = [
            hashes,
            *_affixes(words, words.starts[occurrence], words.lengths[occurrence]),
        ]

        window_counts = (words.counts > 0) + -(
            -np.maximum(words.counts - WINDOW, 0) // STRIDE
        )
        text_ids, window_ids = expand_run_indices(window_counts)
        positions = (words.offsets[text_ids] + STRIDE * window_ids)[
            :, None
        ] + np.arange(WINDOW)
        window_words = word_ids.astype(np.int32).take(positions, mode="clip")
        window_words[positions >= words.offsets[text_ids + 1, None]] = -1
        return cls(window_words, lengths_to_offsets(window_counts), features)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        ends = self.offsets[1:][np.diff(self.offsets) > 0]
        return np.lexsort((scores, self.owners))[ends - 1]

    def worst(self, logits: np.ndarray, attention_peaks: np.ndarray) -> np.ndarray:
        """Build output layer inputs (top-k window scores and a bias) for each text that has words.

        If two overlapping windows attend most to the same word, only the higher logit is kept.
        """
        text_ids, window_ids = expand_run_indices(np.diff(self.offsets))
        order = np.lexsort((-logits, text_ids))
        peak_keys = (text_ids << 32 | STRIDE * window_ids + attention_peaks)[order]
        order = order[np.sort(np.unique(peak_keys, return_index=True)[1])]
        row, rank = expand_run_indices(
            np.unique(text_ids[order], return_counts=True)[1]
        )
        top_k = np.full((row.max(initial=-1) + 1, _WORST), -np.inf)
        top_k[row[rank < _WORST], rank[rank < _WORST]] = logits[order[rank < _WORST]]
        return np.column_stack(
            (top_k[:, 0], sigmoid(top_k[:, 1:] - _CALM), np.ones(len(top_k)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary per feature type and the network weights. Under a megabyte by design."""

    vocabularies: list[np.ndarray]
    weights: Weights

    def scores(self, texts: pa.Array) -> pa.Array:
        windows = _Windows.cover(texts)
        scores = np.zeros(len(texts))
        pooled = windows.worst(*self.read(windows))
        scores[np.diff(windows.offsets) > 0] = sigmoid(pooled @ self.weights["verdict"])
        return pa.array(scores)

    def read(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's logit and the position of its highest attention weight."""
        vectors = self.embed(self.rows(windows))
        logits = np.empty(len(windows.words), np.float32)
        attention_peaks = np.empty(len(logits), np.int64)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            words = windows.words[batch].T
            output = forward(self.weights, vectors.take(words, axis=0), words >= 0)
            logits[batch], attention_peaks[batch] = (
                output.logits,
                output.attention.argmax(axis=0),
            )
        return logits, attention_peaks

    def rows(self, windows: _Windows) -> np.ndarray:
        """Return embedding indices by feature type and distinct word, padding last; 0 if unknown."""
        rows = np.zeros(
            (len(self.vocabularies), len(windows.features[0]) + 1), np.int32
        )
        offset = 1
        for i, (vocab, values) in enumerate(zip(self.vocabularies, windows.features)):
            if len(vocab):
                positions = np.searchsorted(vocab, values)
                rows[i, :-1] = (offset + positions) * (
                    vocab.take(positions, mode="clip") == values
                )
            offset += len(vocab)
        return rows

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Look up embeddings, bounded so a word with many toxic affixes cannot count as two."""
        table = self.weights["embedding"]
        affix_vectors = sum(table.take(affix_rows, axis=0) for affix_rows in rows[1:])
        vectors = np.concatenate((table.take(rows[0], axis=0), affix_vectors), axis=-1)
        return _INPUT_BOUND * np.tanh(vectors / _INPUT_BOUND)


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Whole texts are sampled, up to ``sample_rows`` rows and ``sample_bytes`` bytes per class.
    Null ids, labels and texts are ignored, and an id with conflicting labels is treated as toxic.
    If either class has no words, the model predicts every text as non-toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("max(toxic) AS toxic"))
    )
    doc_labels, metrics = materialize_measured(
        labels_for_docs(docs, doc_labels), "avg(toxic) AS share"
    )
    sampled_labels = union_all(
        bounded_sample(doc_labels.filter(f"toxic = {n}"), sample_rows) for n in (0, 1)
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        texts.filter(f"octet_length(text) <= {sample_bytes}")
        .groupBy("toxic", "text")
        .agg(*exprs("min(lot) AS lot"))
        .selectExpr(
            "*",
            "sum(octet_length(text)) OVER (PARTITION BY toxic ORDER BY lot) AS bytes",
        )
        .filter(f"bytes <= {sample_bytes}")
        .toArrow()
        .sort_by([("lot", "ascending"), ("text", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    return train(sample["text"].combine_chunks(), is_toxic, metrics["share"])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full ``text``, and ``predicted`` (1 if toxic).

    Scores depend only on the text, so duplicate rows score the same and ids may be null. Null text
    and text without words score 0.
    Empty input returns an empty result. Existing columns with the output names are replaced.
    """
    score = apply_in_chunks(model.scores, "text", "double", size=2**21)
    scored = to_working_frame(docs, text="string(text)").select(
        "*", score.alias("score")
    )
    return restore_input_columns(
        scored, docs, "score", predicted=f"int(score >= {threshold}D)"
    )


def train(
    texts: pa.Array, is_toxic: np.ndarray, share: float, seed: int = 0
) -> ToxicityModel:
    """Fit the network on in-memory texts. ``share`` is the toxic class prior in the corpus."""
    rng = np.random.default_rng(seed)
    windows = _Windows.cover(texts)
    labels = is_toxic[windows.owners]
    weights = initial_weights(2 * _EMBEDDING, _UNITS, rng)
    if labels.all() or not labels.any():
        weights["embedding"] = np.zeros((1, _EMBEDDING), np.float32)
        weights["verdict"] = np.array([*np.zeros(_WORST), -np.inf])
        return ToxicityModel([values[:0] for values in windows.features], weights)

    vocabularies, log_odds = zip(*_select_features(windows, is_toxic))
    log_odds = np.concatenate(([0], *log_odds))
    weights["embedding"] = rng.normal(0, 0.02, (len(log_odds), _EMBEDDING)).astype(
        np.float32
    )
    weights["embedding"][:, 0] = log_odds
    initial_embedding = weights["embedding"].copy()
    model = ToxicityModel(list(vocabularies), weights)
    rows = model.rows(windows)
    negatives = np.flatnonzero(~labels)
    optimizer = Adam(weights)
    window_log_odds = log_odds[rows].sum(axis=0)[windows.words].sum(axis=1)
    for epoch in range(_PASSES):
        best = windows.best(model.read(windows)[0] if epoch else window_log_odds)
        positives = best[labels[best]]
        # Positives without predictive features would only train the network to flag common words.
        supported = positives[window_log_odds[positives] > 0]
        pools = (
            supported if len(supported) else positives,
            best[~labels[best]],
            negatives,
        )
        for step in range(_STEPS):
            batch = np.concatenate([rng.choice(pool, _BATCH) for pool in pools])
            words = windows.words[batch]
            # Augment the negatives so that repeating a harmless word does not make it toxic.
            words[-_REPETITIVE_WINDOWS:] = words[-_REPETITIVE_WINDOWS:, :1]
            batch_rows = rows[:, words.T]
            # Word dropout: mask words as unknown so the model also learns from their affixes.
            batch_rows[0] *= rng.random(batch_rows[0].shape) >= _WORD_DROPOUT
            gradients = _gradients(model, batch_rows, words.T >= 0, labels[batch])
            gradients["embedding"] += _DECAY * (
                weights["embedding"] - initial_embedding
            )
            optimizer.step(gradients, _RATE * (1 - step / _STEPS))
    pooled = windows.worst(*model.read(windows))
    weights["verdict"] = _fit_output_layer(
        pooled, is_toxic[np.diff(windows.offsets) > 0], share
    )
    return model


def _fit_output_layer(
    pooled: np.ndarray, is_toxic: np.ndarray, share: float
) -> np.ndarray:
    """Fit the output layer weights, allowing for a small amount of label noise.

    Weights are initialized to use only the top window. Window weights stay non-negative, so clean
    text cannot dilute an insult. Classes are reweighted to match their ``share`` of the corpus.
    """
    initial = np.array([1, *np.zeros(_WORST - 1), np.log(share / (1 - share))])
    sample_weight = np.where(
        is_toxic, share / is_toxic.mean(), (1 - share) / (1 - is_toxic.mean())
    )
    weights = initial.copy()
    optimizer = Adam({"verdict": weights})
    for step in range(_VERDICT_STEPS):
        p_toxic = sigmoid(pooled @ weights)
        p_label = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * p_toxic
        logit_grads = (
            (p_label - is_toxic) * p_toxic * (1 - p_toxic) / (p_label * (1 - p_label))
        )
        gradient = (sample_weight * logit_grads) @ pooled + _VERDICT_DECAY * (
            weights - initial
        )
        optimizer.step(
            {"verdict": gradient}, _VERDICT_RATE * (1 - step / _VERDICT_STEPS)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _gradients(
    model: ToxicityModel, batch_rows: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the mean logistic loss gradients for a batch of windows given as embedding indices."""
    inputs = model.embed(batch_rows)
    output = forward(model.weights, inputs, mask)
    gradients, input_grads = output.gradients(
        (sigmoid(output.logits) - labels) / len(labels)
    )
    input_grads *= 1 - (inputs / _INPUT_BOUND) ** 2
    table_grads = np.zeros_like(model.weights["embedding"])
    for feature_type, rows in enumerate(batch_rows):
        for dim in range(_EMBEDDING):
            dim_grads = input_grads[..., dim + _EMBEDDING * (feature_type > 0)]
            table_grads[:, dim] += np.bincount(
                rows.ravel(), dim_grads.ravel(), len(table_grads)
            )
    return gradients | {"embedding": table_grads}


def _affixes(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    for size in _PREFIX_BYTES:
        yield words.read(starts, np.minimum(lengths, size))
    for size in _SUFFIX_BYTES:
        yield words.read(
            starts + np.maximum(lengths - size, 0), np.minimum(lengths, size)
        )


def _select_features(
    windows: _Windows, is_toxic: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each feature type's frequent and predictive values, with log odds for the latter.

    A predictive value is significantly associated with toxic texts and belongs to one of the
    top-scoring words in some of them. The second condition excludes values that merely co-occur
    with an insult in a text that was duplicated a few times.
    """
    pairs = distinct(
        (windows.owners[:, None] << 32 | windows.words)[windows.words >= 0]
    )
    text_ids, word_ids = np.divmod(pairs, 2**32)
    feature_stats = [
        _Tally.count(values, text_ids, word_ids, is_toxic)
        for values in windows.features
    ]

    word_scores = sum(stats.surprise[stats.of_word] for stats in feature_stats)
    text_ids, word_ids = text_ids[is_toxic[text_ids]], word_ids[is_toxic[text_ids]]
    ranked = word_ids[np.lexsort((-word_scores[word_ids], text_ids))]
    top_words = ranked[expand_run_indices(np.bincount(text_ids))[1] < _SUSPECTS]
    for stats in feature_stats:
        is_candidate = (
            np.bincount(stats.of_word[top_words], minlength=len(stats.values)) > 1
        )
        predictive = np.flatnonzero(is_candidate & (stats.surprise >= _SIGNIFICANCE))
        predictive = predictive[
            np.argsort(-stats.surprise[predictive], kind="stable")[:_TELLING]
        ]
        selected = np.union1d(
            predictive, np.argsort(-stats.texts, kind="stable")[:_COMMON]
        )
        yield stats.values[selected], np.where(
            np.isin(selected, predictive), stats.log_odds[selected], 0
        )


@dataclass(frozen=True)
class _Tally:
    """The distinct values of one feature type and their association with the toxic class."""

    values: np.ndarray
    of_word: np.ndarray
    texts: np.ndarray
    log_odds: np.ndarray
    surprise: np.ndarray

    @classmethod
    def count(
        cls,
        feature: np.ndarray,
        text_ids: np.ndarray,
        word_ids: np.ndarray,
        is_toxic: np.ndarray,
    ) -> "_Tally":
        """Aggregate distinct (text, word) pairs. ``surprise`` is a one-sided G statistic."""
        values, word_to_value = np.unique(feature, return_inverse=True)
        pair_texts, pair_values = np.divmod(
            distinct(text_ids << 32 | word_to_value[word_ids]), 2**32
        )
        n_toxic = np.bincount(pair_values, is_toxic[pair_texts])
        n_total = np.bincount(pair_values)
        n_clean = n_total - n_toxic
        share = is_toxic[pair_texts].mean()
        log_odds = np.log(
            (n_toxic + share) / (n_clean + 1 - share) * (1 - share) / share
        )
        g_statistic = 2 * sum(
            observed * np.log(np.maximum(observed, 1) / (expected_rate * n_total))
            for observed, expected_rate in ((n_toxic, share), (n_clean, 1 - share))
        )
        metrics = (n_total, log_odds, np.where(log_odds > 0, g_statistic, 0))
        return cls(
            values,
            word_to_value.astype(np.int32),
            *(m.astype(np.float32) for m in metrics),
        )
