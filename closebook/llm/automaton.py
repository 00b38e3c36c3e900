"""An n-gram language model represented as a weighted automaton with failure (backoff) arcs.

Each state is a context seen in training. It has an arc for each word observed after that context,
and a failure arc to the context that is one word shorter (Allauzen, Mohri and Roark, "Generalized
Algorithms for Constructing Statistical Language Models", 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from closebook.llm.arrays import combine_hashes, lengths_to_offsets, expand_run_indices
from closebook.llm.words import Words

_ROOT = 0
# The end token hashes to 0, so it has word index 0 in every stream.
_END = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation, with the number of distinct successors estimated by Heaps' law.

    A context seen ``c`` times gives ``strength * c ** growth`` pseudo-counts to the lower-order
    model. Only raw counts are needed, so the successors of a frequent context are never collected.
    """

    order: int = 3
    strength: float = 30.0
    growth: float = 0.6

    def lent(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams of one length, sorted by hash. ``at`` indexes the one ending at each token."""

    hashes: np.ndarray
    at: np.ndarray

    def examples(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        positions = np.flatnonzero(self.at >= 0)
        end_positions = np.empty(len(self.hashes), np.int32)
        end_positions[self.at[positions]] = positions
        return end_positions


@dataclass(frozen=True)
class Stream:
    """Texts concatenated into one token stream. Each text's end token is the next one's context."""

    lengths: np.ndarray
    grams: list[NGrams]

    @classmethod
    def read(cls, texts: pa.Array, order: int) -> "Stream":
        """Tokenize the texts and index their n-grams. Token 0 is an extra leading end token."""
        words = Words.split(texts)
        lengths = words.counts + 1
        tokens = np.zeros(1 + lengths.sum(), np.uint64)
        tokens[1 + words.owners + np.arange(len(words.starts))] = words.hashes()
        context_lengths = np.concatenate(([0], expand_run_indices(lengths)[1] + 1))
        ngrams, hashes = [], tokens
        for min_context in range(order):
            if min_context:
                hashes = combine_hashes(np.roll(hashes, 1) + np.uint64(1), tokens)
            has_context = context_lengths >= min_context
            ids = np.full(len(tokens), -1, np.int32)
            unique_hashes, ids[has_context] = np.unique(
                hashes[has_context], return_inverse=True
            )
            ngrams.append(NGrams(unique_hashes, ids))
        return cls(lengths, ngrams)

    @property
    def words(self) -> np.ndarray:
        return self.grams[0].at

    def counts(self, text_mask: np.ndarray) -> list[np.ndarray]:
        """Count the occurrences of each n-gram in the selected texts, one array per length."""
        token_mask = np.concatenate(([False], np.repeat(text_mask, self.lengths)))
        return [
            np.bincount(
                ngrams.at[token_mask & (ngrams.at >= 0)], minlength=len(ngrams.hashes)
            )
            for ngrams in self.grams
        ]

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values over each text, including its end token."""
        return np.add.reduceat(token_values, 1 + lengths_to_offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class Automaton:
    """Arcs keyed by ``state * n_words + word``, plus a failure arc per state. Weights are log10."""

    n_words: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    @classmethod
    def build(
        cls,
        stream: Stream,
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> "Automaton":
        """Build the part of the model reachable by a stream from its n-grams' corpus counts.

        The root has an arc for every word. Out-of-vocabulary words loop back to the root.
        """
        n_words = len(unigram_probs)
        probs = unigram_probs
        count = counts[0]
        is_context = counts[0] > 0
        backoff = np.full(n_words, _ROOT, np.int32)
        keys = np.arange(n_words)
        has_arc = np.ones(n_words, bool)
        arcs = []
        failures = [([_ROOT], [0.0])]
        n_states = 1
        for lower, higher, higher_count in zip(
            stream.grams, stream.grams[1:], counts[1:]
        ):
            states = np.arange(n_states, n_states + len(count), dtype=np.int32)
            target = np.where(is_context, states, backoff)
            pseudo_count = smoothing.lent(count)
            arcs.append((keys[has_arc], target[has_arc], np.log10(probs[has_arc])))
            failures.append((backoff, np.log10(pseudo_count / (count + pseudo_count))))
            n_states += len(states)

            end = higher.examples()
            context, suffix = lower.at[end - 1], lower.at[end]
            # A hash collision must not make an n-gram more frequent than its prefix or suffix.
            freq = np.minimum(higher_count, np.minimum(count[context], count[suffix]))
            probs = (freq + pseudo_count[context] * probs[suffix]) / (
                count + pseudo_count
            )[context]
            keys = states[context].astype(np.int64) * n_words + stream.words[end]
            count = freq
            backoff = target[suffix]
            has_arc = freq > 0
            is_context = has_arc & (stream.words[end] != _END)
        arcs.append((keys[has_arc], backoff[has_arc], np.log10(probs[has_arc])))
        keys, targets, weights = map(np.concatenate, zip(*arcs))
        return cls(
            n_words,
            pd.Index(keys),
            targets,
            weights,
            *map(np.concatenate, zip(*failures))
        )

    def advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed. Return the new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self.arcs.get_indexer(states[pending] * self.n_words + words[pending])
            matched, arc, pending = pending[arc >= 0], arc[arc >= 0], pending[arc < 0]
            weights[matched] += self.arc_weight[arc]
            states[matched] = self.arc_target[arc]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return states, weights

    def traverse(self, words: np.ndarray, order: int) -> np.ndarray:
        """Return the log probability of each token given its left context.

        The stream is split into lanes that are processed in lockstep. A state depends on at most
        ``order - 1`` words, so overlapping lanes by that many gives each its exact start state.
        """
        overlap = order - 1
        n_lanes = -(-len(words) // _LANE_TOKENS)
        padded = np.pad(
            words, (overlap, n_lanes * _LANE_TOKENS - len(words)), mode="edge"
        )
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((overlap + _LANE_TOKENS, n_lanes))
        for step in range(len(weights)):
            states, weights[step] = self.advance(
                states, padded[step::_LANE_TOKENS][:n_lanes]
            )
        return weights[overlap:].T.ravel()[: len(words)]
