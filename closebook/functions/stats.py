"""Aggregate expressions that handle constant series safely."""


def has_distinct_values(column: str) -> str:
    """Return a SQL predicate that is true if a group has at least two distinct values.

    Variance is unreliable here: merged across tasks, it can be slightly above 0 for a constant.
    """
    return f"(min({column}) < max({column}))"


def pearson(x: str, y: str) -> str:
    """Return a SQL expression for the Pearson correlation of non-null pairs.

    The result is null if either side is constant, whereas ``corr`` raises an error.
    """
    correlation = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"if({has_distinct_values(x)} AND {has_distinct_values(y)}, {correlation}, NULL)"
