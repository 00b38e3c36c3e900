"""A merge-on-read table that supports upserts without rewriting its base files."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from closebook.functions.sql import array_of
from closebook.operators.days import anti_join_keys
from closebook.sources.table import Table


@dataclass(frozen=True)
class RevisedTable(Table):
    """A table with numbered revisions, each superseding all earlier rows with the same keys.

    Revisions are stored in a hidden subdirectory, so overwriting the table also discards them.
    ``read`` merges them in; direct readers of the base files see them only after ``fold``.
    """

    @property
    def revisions(self) -> Table:
        schema = StructType([*self.schema, StructField("revision", LongType())])
        return Table(self.spark, f"{self.path}/_revisions/rows", schema)

    def has_revisions(self) -> bool:
        return self.revisions.exists() and not self.revisions.read().isEmpty()

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        base_df = super().read(months)
        if not self.revisions.exists():
            return base_df
        revisions = self.revisions.read()
        if months is not None and self.dated_by:
            revisions = revisions.filter(
                f"array_contains({array_of(months)}, {self.month_of_row})"
            )
        return anti_join_keys(base_df, revisions, self.key).unionByName(
            self._newest(revisions)
        )

    def read_chosen(
        self, key_filter: Callable[[DataFrame], DataFrame], start: date
    ) -> DataFrame:
        """Read the rows selected by ``key_filter``, which must all be dated ``start`` or later.

        The filter must select by key only. It is applied before revisions are merged in, which
        avoids the merge cost for all other rows.
        """
        base_table = Table(self.spark, self.path, self.schema, self.key, self.dated_by)
        base_df = key_filter(
            base_table.read_from(start) if self.dated_by else base_table.read()
        )
        if not self.revisions.exists():
            return base_df
        revisions = self.revisions.read()
        unrevised = anti_join_keys(base_df, revisions, self.key)
        return unrevised.unionByName(key_filter(self._newest(revisions)))

    def resolving_sql(
        self, base_table: str, revisions: str, columns: Sequence[str]
    ) -> str:
        """Build the merge-on-read query, given the names of the base and revision tables."""
        key = ", ".join(self.key)
        cols = ", ".join(columns)
        latest = self._latest_numbers_sql(revisions)
        unrevised = (
            f"SELECT {cols} FROM {base_table} LEFT ANTI JOIN {latest} USING ({key})"
        )
        return f"{unrevised} UNION ALL {self._newest_sql(revisions, columns)}"

    def revise(self, df: DataFrame) -> None:
        """Upsert ``df`` as a new revision, replacing all existing rows with the same keys."""
        # Files are append-only between compactions, so their count gives an increasing number.
        revision = 1 + len(self.revisions.files())
        self.revisions.bulk_load(df.selectExpr("*", f"{revision} AS revision"))

    def prepare(self) -> "RevisedTable":
        super().prepare()
        self.revisions._apply_pending()
        return self

    def fold(self) -> None:
        """Compact revisions into the affected month partitions. An interruption changes no rows."""
        if not self.prepare().has_revisions():
            return
        revisions = self.revisions.read()
        (months,) = revisions.selectExpr(f"collect_set({self.month_of_row})").first()
        self.rewrite(self.read(months))
        self.revisions.rewrite(self.revisions.read_files([]))

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return self.spark.sql(
            self._newest_sql("{revisions}", self.columns), revisions=revisions
        )

    def _newest_sql(self, revisions: str, columns: Sequence[str]) -> str:
        key = ", ".join(self.key)
        cols = ", ".join(columns)
        latest = self._latest_numbers_sql(revisions)
        return f"SELECT {cols} FROM {revisions} LEFT SEMI JOIN {latest} USING ({key}, revision)"

    def _latest_numbers_sql(self, revisions: str) -> str:
        key = ", ".join(self.key)
        return (
            f"(SELECT {key}, max(revision) AS revision FROM {revisions} GROUP BY {key})"
        )
