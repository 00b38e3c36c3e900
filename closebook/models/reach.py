"""Lookback planning for incremental refreshes of tickers with new bars."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from closebook.config import RETURN_HORIZON_DAYS, VOLATILITY_ROWS
from closebook.functions.sql import exprs
from closebook.operators.joins import lookup
from closebook.sources.scratch import materialize_measured
from closebook.sources.table import Table

WARMUP_DAYS = max(VOLATILITY_ROWS, *RETURN_HORIZON_DAYS)
# A bar more than _RETAINED_DAYS - WARMUP_DAYS trading days late forces a read of its ticker's
# full history.
_RETAINED_DAYS = 2 * WARMUP_DAYS


@dataclass(frozen=True)
class Reach:
    """The date ranges to read and recompute for each ticker with new bars.

    Recomputation starts at ``affected_from``, and its warm-up period starts at ``read_from``.
    ``first_affected`` and ``first_read`` are their minimums, or None if there are no new bars.
    """

    tickers: DataFrame
    first_affected: date | None
    first_read: date | None

    @classmethod
    def of(cls, new_bars: DataFrame, state_table: Table) -> "Reach":
        """Plan the refresh from a ``recent_days`` state table, and add the new bars' dates to it.

        The state update is idempotent, so a batch can be replanned after an interruption.
        """
        incoming = recent_days(new_bars).toDF("ticker", "affected_from", "new_days")
        merged = incoming.join(
            state_table.prepare().read(), "ticker", "full"
        ).selectExpr(
            "ticker",
            "affected_from",
            "least(first_date, affected_from) AS first_date",
            "sort_array(array_union(coalesce(days, array()), coalesce(new_days, array())), false)"
            " AS days",
        )
        warmup_start = (
            f"get(filter(days, day -> day < affected_from), {WARMUP_DAYS - 1})"
        )
        plan, min_dates = materialize_measured(
            merged.selectExpr(
                "* EXCEPT (days)",
                f"slice(days, 1, {_RETAINED_DAYS}) AS days",
                f"if(affected_from IS NULL, NULL, coalesce({warmup_start}, first_date)) AS read_from",
            ),
            "string(min(affected_from)) AS affected",
            "string(min(read_from)) AS read",
        )
        tickers = plan.dropna().select("ticker", "affected_from", "read_from")
        if min_dates["affected"] is None:
            return cls(tickers, None, None)
        state_table.rewrite(plan)
        return cls(
            tickers,
            *(date.fromisoformat(min_dates[name]) for name in ("affected", "read")),
        )

    def needed(self, df: DataFrame) -> DataFrame:
        """Return the affected rows plus the warm-up rows that their metrics depend on."""
        return self._from(df, "read_from")

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows dated on or after their ticker's earliest new bar."""
        return self._from(df, "affected_from")

    def _from(self, df: DataFrame, start_col: str) -> DataFrame:
        joined = lookup(df, self.tickers.select("ticker", start_col), ["ticker"])
        return joined.filter(f"price_date >= {start_col}").select(df.columns)


def recent_days(bars: DataFrame) -> DataFrame:
    """Return each ticker's ``first_date`` and its latest trading ``days``, newest first."""
    days = f"slice(sort_array(collect_set(price_date), false), 1, {_RETAINED_DAYS})"
    return bars.groupBy("ticker").agg(
        *exprs("min(price_date) AS first_date", f"{days} AS days")
    )
