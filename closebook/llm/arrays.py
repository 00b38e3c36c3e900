"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashes, in this order."""
    return hash_uint64(first * np.uint64(_GOLDEN) + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of runs of these lengths, the number of its run and its place there."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. A null has none."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries that lie between the offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes or list items, never cutting a value."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    numbers = (
        np.cumsum(pc.fill_null(measure(values), 0).to_numpy(), dtype=np.int64) // size
    )
    cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(values)]
    return (values[start:end] for start, end in zip(cuts, cuts[1:]) if end > start)


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    column: str,
    returns: str,
    size: int = 2**20,
) -> Column:
    """Apply a function of Arrow arrays to a column, in portions that bound its working memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch, size))

    # Otherwise the optimizer would run it again for every filter on its result.
    return arrow_udf(apply, returns).asNondeterministic()(column)
