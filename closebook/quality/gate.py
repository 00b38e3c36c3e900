"""Not-null and uniqueness checks that every model build must pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.functions.sql import exprs, literal
from closebook.models.publish import Models
from closebook.operators.union import union_all
from closebook.sources.warehouse import DAY_KEY, RATE_KEY


@dataclass(frozen=True)
class ModelChecks:
    """The not-null and unique key constraints for one model."""

    model: str
    not_null: Sequence[str]
    unique: Sequence[str]

    def run(self, rows: DataFrame) -> DataFrame:
        """Run all checks in a single pass over the model and return one row per check.

        Not-null checks count one failure per row, and uniqueness checks one per duplicate key.
        Nulls are ignored in a single-column key but compare as equal within a composite key.
        """
        per_key_df = rows.groupBy(*self.unique).agg(
            *exprs(
                "count(*) AS _rows",
                *(f"count({c}) AS _filled_{c}" for c in self.not_null),
            )
        )
        checks = [
            ("not_null", c, f"coalesce(sum(_rows - _filled_{c}), 0)")
            for c in self.not_null
        ]
        key = ",".join(self.unique)
        if len(self.unique) == 1:
            checks.append(("unique", key, f"count_if(_rows > 1 AND {key} IS NOT NULL)"))
        else:
            checks.append(("unique_combination", key, "count_if(_rows > 1)"))
        results_sql = ", ".join(
            f"struct({literal(name)} AS check_name, {literal(columns)} AS column_names,"
            f" {failures_expr} AS failures)"
            for name, columns, failures_expr in checks
        )
        return (
            per_key_df.selectExpr(f"array({results_sql}) AS outcomes")
            .selectExpr(f"{literal(self.model)} AS model", "inline(outcomes)")
            .selectExpr("*", "failures = 0 AS passed")
        )


MODEL_CHECKS = (
    ModelChecks(
        "stg_price_history", (*DAY_KEY, "close_price", "ticker_name"), unique=DAY_KEY
    ),
    ModelChecks("stg_exchange_rates", (*RATE_KEY, "rate"), unique=RATE_KEY),
    ModelChecks("mart_daily_performance", (*DAY_KEY, "close_price"), unique=DAY_KEY),
    ModelChecks(
        "mart_executive_summary",
        ("ticker", "ticker_name", "latest_close", "latest_price_date"),
        unique=("ticker",),
    ),
)


def check_models(
    models: Models, model_checks: Sequence[ModelChecks] = MODEL_CHECKS
) -> DataFrame:
    """Run every check, even if some fail. The models are not modified."""
    return union_all(
        checks.run(getattr(models, checks.model)) for checks in model_checks
    )
