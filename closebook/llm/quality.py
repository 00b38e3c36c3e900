"""A text quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of positive (high-quality) and negative text. Given the class prior, the
negative risk is the risk on the corpus minus the prior-weighted risk on trusted text. Keeping this
estimate non-negative prevents overfitting (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The prior is the best-bin estimate of Garg et al., "Mixture
Proportion Estimation and PU Learning: A Modern Approach" (2021).
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from closebook.functions.sql import array_of
from closebook.llm.arrays import combine_hashes, distinct, apply_in_chunks, unpack_bytes
from closebook.llm.columns import restore_input_columns, let, to_working_frame
from closebook.llm.training import Adam, bounded_sample, labels_for_docs, sigmoid
from closebook.llm.words import Words
from closebook.sources.scratch import materialize, scratch_scope

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

# Uppercase letters, digits, prose punctuation, all other ASCII symbols, and newlines.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
# Smoothing terms added to ratio denominators, so that very short texts do not get extreme values.
_PADDING_WORDS, _PADDING_BYTES = 2, 12
_MIN_POSITIVES = 4
_STEPS, _RATE, _DECAY = 400, 0.05, 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the style features, with the estimated positive class prior."""

    weights: tuple[float, ...] = ()
    bias: float = 0.0
    prior: float = 0.5

    def logit(self, features: str) -> str:
        terms = (
            f"{weight!r}D * {features}[{i}]" for i, weight in enumerate(self.weights)
        )
        return " + ".join((f"{self.bias!r}D", *terms))


@scratch_scope()
def fit_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a model on ``docs`` as unlabelled data, with the ids in ``trusted`` as positives.

    Weights are fitted on at most ``sample_rows`` rows each of positive and unlabelled data; the
    prior is estimated on all documents. Texts without words are excluded, trusted ids are
    deduplicated, and null ids are never trusted. With fewer than four positives the model scores
    every text 0.5.
    """
    texts = docs.selectExpr("doc_id", "string(text) AS text")
    features_df = materialize(
        texts.select("doc_id", _features_column()).dropna(subset="features")
    )
    sampled_ids = bounded_sample(
        labels_for_docs(features_df, trusted.select("doc_id")), sample_rows
    )
    positives_df = features_df.join(broadcast(sampled_ids), "doc_id")
    positives = _collect_feature_matrix(
        positives_df.orderBy("lot", "features").limit(sample_rows)
    )
    unlabelled = _collect_feature_matrix(
        bounded_sample(features_df, sample_rows, seed=1)
    )
    if len(positives) < _MIN_POSITIVES or not len(unlabelled):
        return QualityModel()
    ranker = _fit_linear(positives[::2], unlabelled, prior=None)
    prior = _estimate_prior(ranker, positives[1::2], features_df)
    # Shrink the prior: an overestimate leaves some false positives unpenalised, while an
    # underestimate does little harm.
    conservative_prior = prior / (
        1 + _sampling_error(len(positives) // 2, len(unlabelled))
    )
    return replace(_fit_linear(positives, unlabelled, conservative_prior), prior=prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted`` (1 for high quality).

    Scores depend only on the text, so duplicate rows get the same score and ids may be null. Text
    that is null or has no words scores 0.
    Empty input gives empty output. Output columns overwrite columns of the same name.
    """
    features_df = to_working_frame(docs, text="string(text)").select(
        "*", _features_column()
    )
    score_expr = (
        f"if(features IS NULL, 0D, 1 / (1 + exp(-({model.logit('features')}))))"
    )
    scored_df = features_df.selectExpr("*", f"{score_expr} AS score")
    return restore_input_columns(
        scored_df, docs, "score", predicted=f"int(score >= {threshold}D)"
    )


def style_features(texts: pa.Array) -> pa.Array:
    """Compute language-independent features for each full text; null for text without words."""
    data, bounds = unpack_bytes(texts)
    histograms = np.array(
        [np.bincount(raw, minlength=256) for raw in np.split(data, bounds[1:-1])]
    )
    char_counts = [
        histograms[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_KINDS
    ]

    words = Words.split(texts)
    hashes, text_ids = words.hashes(), words.owners
    starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    trigrams = combine_hashes(
        combine_hashes(hashes[starts], hashes[starts + 1]), hashes[starts + 2]
    )
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    def count_duplicates(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = distinct(ids << 40 | (values >> 24).astype(np.int64))
        return count_per_text(ids) - count_per_text(keys >> 40)

    word_stats = [
        count_per_text(text_ids[words.lengths <= 3]),
        count_per_text(text_ids[words.lengths > 20]),
        count_per_text(
            text_ids[np.isin(first_bytes, list(string.punctuation.encode()))]
        ),
        count_per_text(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        count_duplicates(hashes, text_ids),
        count_duplicates(trigrams, text_ids[starts]),
    ]
    features = np.column_stack(
        [
            *(counts / (np.diff(bounds) + _PADDING_BYTES) for counts in char_counts),
            *(counts / (words.counts + _PADDING_WORDS) for counts in word_stats),
            np.log(
                (np.diff(bounds) + _PADDING_BYTES) / (words.counts + _PADDING_WORDS)
            ),
            np.log1p(words.counts),
        ]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(
        offsets, features.ravel(), mask=pa.array(words.counts == 0)
    )


def _features_column() -> Column:
    return apply_in_chunks(style_features, "text", "array<double>").alias("features")


def _collect_feature_matrix(sample: DataFrame) -> np.ndarray:
    return np.array(sample.select("features").toArrow()["features"].to_pylist())


def _fit_linear(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None
) -> QualityModel:
    """Minimise the non-negative sigmoid risk. Without a prior, treat unlabelled rows as negatives."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    x_positive, x_unlabelled = (
        np.column_stack(((sample - mean) / scale, np.ones(len(sample))))
        for sample in (positives, unlabelled)
    )
    weights = np.zeros(x_positive.shape[1])

    def compute_loss_and_grad(
        sample: np.ndarray, label: int
    ) -> tuple[float, np.ndarray]:
        losses = sigmoid(-label * (sample @ weights))
        return losses.mean(), -label * (losses * (1 - losses)) @ sample / len(sample)

    optimizer = Adam({"weights": weights})
    for step in range(_STEPS):
        _, positive_grad = compute_loss_and_grad(x_positive, +1)
        negative_risk, negative_grad = compute_loss_and_grad(x_unlabelled, -1)
        if prior is not None:
            correction_risk, correction_grad = compute_loss_and_grad(x_positive, -1)
            positive_grad *= prior
            negative_risk -= prior * correction_risk
            negative_grad -= prior * correction_grad
        grad = positive_grad + negative_grad if negative_risk >= 0 else -negative_grad
        grad[:-1] += _DECAY * weights[:-1]
        optimizer.step({"weights": grad}, _RATE * (1 - step / _STEPS))
    raw_weights = weights[:-1] / scale
    return QualityModel(
        tuple(raw_weights.tolist()), float(weights[-1] - raw_weights @ mean)
    )


def _estimate_prior(
    ranker: QualityModel, positives: np.ndarray, features_df: DataFrame
) -> float:
    """Estimate the positive class prior using positives held out from the ranker.

    Above a score threshold that no negative reaches, the ratio of the corpus pass rate to the
    positive pass rate equals the prior. The chosen threshold minimises the upper confidence bound
    of this ratio.
    """
    scores = positives @ ranker.weights + ranker.bias
    thresholds = np.quantile(scores, np.linspace(0, 0.9, 46)) - 1e-9
    bin_expr = let(
        score=ranker.logit("features"),
        result=f"size(filter({array_of(thresholds.tolist())}, cut -> cut <= score))",
    )
    histogram = np.zeros(len(thresholds) + 1)
    for bin_idx, count in features_df.groupBy(expr(bin_expr)).count().collect():
        histogram[bin_idx] = count
    corpus_pass_rate = 1 - np.cumsum(histogram)[:-1] / histogram.sum()
    positive_pass_rate = (scores >= thresholds[:, None]).mean(axis=1)
    margin = _sampling_error(len(scores), histogram.sum())
    best_idx = np.argmin((corpus_pass_rate + margin) / positive_pass_rate)
    return float(
        np.clip(corpus_pass_rate[best_idx] / positive_pass_rate[best_idx], 0.01, 0.99)
    )


def _sampling_error(*sizes: int) -> float:
    """Sum the 95% Hoeffding bounds for proportions estimated from samples of the given sizes."""
    return sum(math.sqrt(math.log(2 / 0.05) / (2 * size)) for size in sizes)
