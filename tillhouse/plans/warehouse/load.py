"""End-to-end warehouse load: calendar, staging, both dimensions, then the fact table.

Each step is idempotent and commits before the next reads its output. An interrupted load can
therefore be recovered by rerunning it, and previously assigned surrogate keys remain valid.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import Period
from tillhouse.model.shop import ORDERS
from tillhouse.model.table import Table
from tillhouse.model.warehouse import (
    DIM_DATE,
    FACT_SALES,
    PERSISTENT_TABLES,
    STG_ORDERS,
    STG_SALES,
)
from tillhouse.plans.run_log import RunLog
from tillhouse.plans.shop.maintenance import cancel_stale_orders
from tillhouse.plans.warehouse.calendar import extend_calendar
from tillhouse.plans.warehouse.dimensions import add_staged_members
from tillhouse.plans.warehouse.facts import (
    UNLOADED_LINES,
    load_lines,
    retry_quarantined_lines,
)
from tillhouse.plans.warehouse.staging import stage_orders, stage_sales
from tillhouse.sources.database import Database, Snapshot
from tillhouse.sources.scratch import temporary_pins
from tillhouse.sources.threads import run_concurrently

LOADED_TABLES = (DIM_DATE, STG_SALES, *PERSISTENT_TABLES, UNLOADED_LINES)
# Job names used in the run log.
LOAD, NIGHTLY = "warehouse_load", "nightly"

RowsByTable = dict[Table, DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """The facts appended by a load and its run log entries."""

    new_facts: DataFrame
    steps: DataFrame

    @property
    def row_counts(self) -> dict[str, int]:
        """The row count of each table after the load."""
        return dict(self.steps.select("table_name", "stored_rows").collect())


def load_warehouse(
    shop: Snapshot, warehouse: Database, run_date: date, calendar: Period
) -> LoadResult:
    """Load the shop's delivered sales into a new or existing warehouse.

    Persistent tables still read from the source are copied into the warehouse during staging.
    """
    with warehouse.begin() as txn:
        txn.create(*LOADED_TABLES)
        new_dates, staged, *_ = run_concurrently(
            txn.spark,
            partial(extend_calendar, txn, calendar),
            partial(stage_sales, shop, txn),
            *(partial(txn.adopt, table) for table in PERSISTENT_TABLES),
        )
    written = {
        DIM_DATE: new_dates,
        STG_SALES: staged,
        **load_staged(warehouse, run_date),
    }
    return LoadResult(written[FACT_SALES], RunLog(warehouse, LOAD).record(written))


def prepare_warehouse(warehouse: Database, calendar: Period) -> DataFrame:
    """Create missing tables and extend the calendar to cover a period. Returns the new dates."""
    with warehouse.begin() as txn:
        txn.create(*LOADED_TABLES)
        return extend_calendar(txn, calendar)


def load_staged(warehouse: Database, run_date: date) -> RowsByTable:
    """Load dimensions and facts using only warehouse tables. Returns the rows added per table."""
    return {**_load_dimensions(warehouse, run_date), **_load_facts(warehouse)}


def retry_unloaded(warehouse: Database) -> DataFrame:
    """Extend the calendar to cover the years of the quarantined lines, then retry loading them.

    Reads only the warehouse. Returns each retried line with `outcome` and, if loaded, `sale_key`.
    """
    order_years = (
        warehouse.read(UNLOADED_LINES)
        .select(F.year("order_date").alias("year"))
        .dropna()
    )
    if periods := [Period.year(year) for (year,) in order_years.distinct().collect()]:
        with warehouse.begin() as txn:
            extend_calendar(txn, *periods)
    with temporary_pins() as retain, warehouse.begin() as txn:
        return retain(retry_quarantined_lines(txn))


def run_nightly(
    database: Database, run_date: date, calendar: Period, limit_days: int
) -> None:
    """Cancel stale orders and load the warehouse in one database, logging each completed step."""
    log = RunLog(database, NIGHTLY)
    log.record(
        {ORDERS: cancel_stale_orders(database, run_date, limit_days).filter("changed")}
    )
    log.record({STG_ORDERS: stage_orders(database, database)})
    prepare_warehouse(database, calendar)
    log.record({STG_SALES: stage_sales(database, database)})
    log.record(_load_dimensions(database, run_date))
    log.record({FACT_SALES: _load_facts(database)[FACT_SALES]})


def _load_dimensions(warehouse: Database, run_date: date) -> RowsByTable:
    added = add_staged_members(warehouse, run_date)
    return {dimension.table: versions for dimension, versions in added.items()}


@temporary_pins()
def _load_facts(warehouse: Database) -> RowsByTable:
    with warehouse.begin() as txn:
        return load_lines(txn, txn.read(STG_SALES)).written
