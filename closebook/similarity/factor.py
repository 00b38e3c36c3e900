"""The market factor, estimated as the first principal component of all return profiles."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closebook.functions.sql import array_of, literal
from closebook.similarity.profiles import Profiles


def factor_loadings(profiles: Profiles) -> DataFrame:
    """Compute each ticker's ``loading`` on the first principal component of all profiles.

    The component is the leading eigenvector of the days-by-days Gram matrix. That matrix is
    aggregated from per-partition sums, and its size is independent of the number of tickers.
    """
    if not profiles.width:
        return profiles.rows.selectExpr(
            "ticker", "0D AS loading", "0D AS explained_share"
        )
    moments = _second_moments(profiles)
    gram_matrix = moments[:-1, :-1]
    column_sums = moments[-1, :-1]
    count = moments[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    factor = (
        eigenvectors[:, -1]
        if eigenvectors[:, -1] @ column_sums >= 0
        else -eigenvectors[:, -1]
    )
    terms = f"zip_with(profile, {array_of(factor)}, (p, f) -> p * f)"
    return profiles.rows.selectExpr(
        "ticker",
        f"aggregate({terms}, 0D, (total, term) -> total + term) AS loading",
        f"{literal(eigenvalues[-1] / count)} AS explained_share",
    )


def _second_moments(profiles: Profiles) -> np.ndarray:
    """Sum the profiles' outer products, appending a 1 to each to get column sums and a count."""
    size = profiles.width + 1

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [np.stack(batch["profile"]), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = profiles.rows.select("profile").mapInPandas(
        sum_partition, "cell bigint, value double"
    )
    cells = sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return cells.column(1).to_numpy().reshape(size, size)
