"""A double-array trie over bytes (Aoe, "An Efficient Digital Search Algorithm", 1989)."""

from collections import deque
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0


@dataclass(frozen=True)
class DoubleArray:
    """Node ``n`` transitions on byte ``b`` to ``base[n] + b`` if ``check[base[n] + b] == n``.

    ``value`` holds the value of the key ending at each node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: dict[bytes, int]) -> "DoubleArray":
        """Build the trie breadth-first, placing each node's children at the first base that fits."""
        occupied = bytearray(b"\x01") + bytearray(512)
        base, check, value = {}, {}, {}
        search_start = 0
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            first_byte, *other_bytes = children
            # A single child fits any free slot. With several, skip regions where placement failed.
            slot = occupied.find(0, max(first_byte, search_start if other_bytes else 0))
            while any(occupied[slot - first_byte + byte] for byte in other_bytes):
                slot = occupied.find(0, slot + 1)
            if other_bytes:
                search_start = max(search_start, slot - 32)
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            base[node] = slot - first_byte
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))
        size = len(occupied)
        return cls(
            _to_dense(base, size, 0),
            _to_dense(check, size, -1),
            _to_dense(value, size, -1),
        )


def _to_dense(entries: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int64)
    array[list(entries)] = list(entries.values())
    return array
