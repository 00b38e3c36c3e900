"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    hash_uint64,
    unpack_bytes,
    expand_run_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words as byte spans of ``data``. Text ``n`` contains words ``offsets[n]:offsets[n + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lowercase A-Z and split on ``separators`` (must include a space). Nulls have no words."""
        data, bounds = unpack_bytes(texts)
        joined = b" ".join(
            data[start:end].data for start, end in zip(bounds, bounds[1:])
        )
        joined = joined.lower() + b" " * 8
        word_mask = joined.translate(
            bytes(code not in separators for code in range(256))
        )
        word_bounds = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = word_bounds[::2].copy()
        offsets = np.searchsorted(starts, bounds + np.arange(len(bounds)))
        return cls(joined, starts, word_bounds[1::2] - starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian integer."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = hash_uint64(self.read(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx, chunk_idx = expand_run_indices(n_extra_chunks)
        word_idx = long_words[word_idx]
        offsets = 8 * (chunk_idx + 1)
        chunks = self.read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        chunks = combine_hashes(hash_uint64(chunks), offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return combine_hashes(hashes, self.lengths.astype(np.uint64))
