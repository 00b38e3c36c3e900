"""Shared classifier training utilities: bounded, deterministic sampling and an optimizer."""

import math

import numpy as np
from pyspark.sql import DataFrame

from closebook.functions.sql import literal


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample approximately ``limit`` rows, never more, with the lowest ``doc_id`` hashes.

    The hash is returned as ``lot``. Rows are filtered within each partition before the global sort.
    """
    fraction = (limit + 5 * math.sqrt(limit)) / max(df.count(), 1)
    hashed = df.selectExpr(
        "*", f"pmod(xxhash64({seed}, doc_id), {2**53}) / {2**53} AS lot"
    )
    return (
        hashed.filter(f"lot < {literal(fraction)}")
        .orderBy("lot", *df.columns)
        .limit(limit)
    )


def labels_for_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct label rows whose ``doc_id`` appears in ``docs``."""
    return labels.distinct().join(docs.select("doc_id").distinct(), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters = parameters
        self._mean = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._square = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
