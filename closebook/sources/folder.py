"""Access to a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.sources import schemas

_CSV_OPTIONS = {"header": True, "enforceSchema": False, "escape": '"'}


@dataclass(frozen=True)
class InputFolder:
    """A directory of ``<table>.<format>`` files or subdirectories, in Parquet, CSV or JSON Lines.

    It contains the landed feed data and, optionally, an export of the three raw tables. Tables are
    loaded lazily, so a missing table fails only the step that reads it.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"

    @property
    def asset_registry(self) -> DataFrame:
        return self._read("asset_registry", schemas.ASSET_REGISTRY)

    @property
    def price_bars(self) -> DataFrame:
        return self._read("price_bars", schemas.PRICE_BARS)

    @property
    def bar_lines(self) -> DataFrame:
        return self._read("bar_lines", schemas.BAR_LINES)

    @property
    def fx_payloads(self) -> DataFrame:
        return self._read("fx_payloads", schemas.FX_PAYLOADS)

    @property
    def price_history(self) -> DataFrame:
        return self._read("price_history", schemas.PRICE_HISTORY)

    @property
    def exchange_rates(self) -> DataFrame:
        return self._read("exchange_rates", schemas.EXCHANGE_RATES)

    @property
    def ingestion_log(self) -> DataFrame:
        return self._read("ingestion_log", schemas.INGESTION_LOG)

    def create_registry(self, registry: DataFrame) -> None:
        """Write the asset registry. Fails if one already exists."""
        registry.write.save(
            self._path_of("asset_registry"), self.format, **self._options
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            self._path_of(table), self.format, schema, **self._options
        )

    def _path_of(self, table: str) -> str:
        return f"{self.path}/{table}.{self.format}"

    @property
    def _options(self) -> dict:
        return _CSV_OPTIONS if self.format == "csv" else {}
