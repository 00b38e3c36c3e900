"""Varint encoding (seven bits per byte) for lists of unsigned integers, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from closebook.llm.arrays import lengths_to_offsets, pack_bytes, unpack_bytes


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice ``values[offsets[n]:offsets[n + 1]]`` as one binary value."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_bytes(data, starts[offsets])


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into a flat array of values and the offsets of each list."""
    data, byte_offsets = unpack_bytes(encoded)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = values[pending] << 7 | data[ends[pending] - i] & 127
    return values, np.searchsorted(ends, byte_offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` lists of values. Each list must be non-empty and ascending."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(encoded)
    prefix_sums = np.cumsum(deltas)
    base_sums = prefix_sums[offsets[:-1]] - deltas[offsets[:-1]]
    return prefix_sums - np.repeat(base_sums, np.diff(offsets)), offsets
