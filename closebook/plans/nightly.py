"""Nightly pipeline: load the sources, rebuild the models, and run data quality checks."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row

from closebook.config import DAILY_LOOKBACK_DAYS, HISTORICAL_LOOKBACK_DAYS
from closebook.models.metastore import register_warehouse
from closebook.models.publish import Models, publish_models
from closebook.plans.load import LoadRecord, run_load
from closebook.quality.gate import check_models
from closebook.sources.folder import InputFolder
from closebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyResult:
    loads: list[LoadRecord]
    models: Models
    failed_checks: list[Row]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


def run_nightly(
    landing: InputFolder, warehouse: Warehouse, as_of: date, historical: bool = False
) -> NightlyResult:
    """Load both sources, then rebuild and check all models. ``historical`` loads a year of bars.

    A failed source does not stop the rebuild, and failed checks fail the run without rolling back
    the marts. Every step is idempotent, so an interrupted run can be restarted from the beginning.
    """
    lookback_days = HISTORICAL_LOOKBACK_DAYS if historical else DAILY_LOOKBACK_DAYS
    load_records = run_load(landing, warehouse, as_of, lookback_days)
    models = rebuild(landing, warehouse)
    return NightlyResult(load_records, models, run_checks(models))


def rebuild(landing: InputFolder, warehouse: Warehouse) -> Models:
    """Build all models from the warehouse's raw layer and register them in the catalog."""
    warehouse.create_raw_tables()
    history_df = warehouse.price_history.read()
    rates_df = warehouse.exchange_rates.read()
    models = publish_models(warehouse, history_df, rates_df, landing.asset_registry)
    register_warehouse(warehouse)
    return models


def run_checks(models: Models) -> list[Row]:
    """Run the quality gate, then log and return the failed checks."""
    failed_checks = check_models(models).filter("NOT passed").collect()
    for check in failed_checks:
        log.warning(
            "%s: %s(%s) has %d failures",
            check.model,
            check.check_name,
            check.column_names,
            check.failures,
        )
    return failed_checks
