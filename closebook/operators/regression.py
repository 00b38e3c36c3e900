"""A linear fit that outliers cannot drag away."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from closebook.functions.sql import literal


def fit_huber(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    threshold: float,
    tolerance: float = 1e-3,
    ridge: float = 1.0,
) -> str:
    """Fit ``target`` to an intercept and the features, and return the prediction as SQL.

    Residuals count squared up to ``threshold`` and by their size beyond it. Each pass reweights the
    rows and sums their normal equations, so only a features-by-features matrix is collected. The
    ridge pulls toward predicting 0, which is also the result without any rows. The loss is
    convex and falls with every pass; they end once no weight moves by more than ``tolerance``.
    """
    terms = ["1D", *(f"({feature})" for feature in features)]
    products = ", ".join(
        f"coalesce(sum(_weight * {a} * {b}), 0D)"
        for a in terms
        for b in (*terms, f"({target})")
    )
    prediction, weights, moved = "0D", np.zeros(len(terms)), np.inf
    while moved > tolerance:
        weight = (
            f"1 / greatest(1D, abs(({target}) - {prediction}) / {literal(threshold)})"
        )
        reweighted = rows.selectExpr("*", f"{weight} AS _weight")
        (sums,) = reweighted.selectExpr(f"array({products})").first()
        system = np.reshape(sums, (len(terms), -1))
        solved = np.linalg.solve(
            system[:, :-1] + ridge * np.eye(len(terms)), system[:, -1]
        )
        weights, moved = solved, np.abs(solved - weights).max()
        weighted = (
            f"{literal(w)} * {term}" for w, term in zip(weights, terms, strict=True)
        )
        prediction = f"({' + '.join(weighted)})"
    return prediction
