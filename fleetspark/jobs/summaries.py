"""Derived tables that let the incremental ledger jobs avoid rescanning or reparsing historical data.

Each table is refreshed from its source by ``catch_up``. None is a source of truth: a table that is missing, or
stale because another job wrote to its source, is refreshed before use.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.config import Settings
from fleetspark.operators.keyed import conform
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import ledger, lines, totals
from fleetspark.plans.lines import SOURCES
from fleetspark.sources.derived import (
    FILE,
    catch_up,
    get_column_maxima,
    hash_settings,
    build_lookup_layout,
)
from fleetspark.sources.layouts import Layout, by_month
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.tables import Table
from fleetspark.sources.warehouse import Warehouse

SHEET_LINES_TABLE = "sheet_lines"


def typed_lines(warehouse: Warehouse, settings: Settings) -> Table:
    """Refresh and return the month-partitioned table of standardised sheet lines, parsing only new files."""

    def parse_sheets(*sheet_dfs: DataFrame) -> DataFrame:
        schemas = (
            StructType(list(SCHEMAS[name])).add(FILE, "string") for name in SOURCES
        )
        return lines.standardize_unioned(
            lines.union_sheets(*map(conform, sheet_dfs, schemas)), settings, [FILE]
        )

    layout = Layout(
        by_month("created_at"), sort_by=["vehicle_plate"], searched=["vehicle_plate"]
    )
    sources = [warehouse.table(name) for name in SOURCES]
    return catch_up(
        warehouse.table(SHEET_LINES_TABLE, layout),
        sources,
        parse_sheets,
        hash_settings(settings.ledger),
    )


class LedgerSummary:
    """Summary tables of a ledger: ``totals`` per vehicle, part and month, and loaded order and sheet-row ``keys``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._ledger = warehouse.table(name)
        self.totals = warehouse.table(
            f"{name}_totals", build_lookup_layout("vehicle_plate")
        )
        self.keys = warehouse.table(f"{name}_keys", build_lookup_layout("key"))

    def catch_up(self) -> "LedgerSummary":
        run_concurrently(
            self._ledger.spark,
            partial(
                catch_up,
                self.totals,
                [self._ledger],
                partial(totals.per_month, within=[FILE]),
            ),
            partial(
                catch_up,
                self.keys,
                [self._ledger],
                partial(totals.loaded_keys, within=[FILE]),
            ),
        )
        return self

    def progress(self) -> ledger.LoadCheckpoint:
        maxima = get_column_maxima(
            self.totals, "last_log_id", *totals.WATERMARK_COLUMNS.values()
        )
        watermarks = {
            source: maxima[column]
            for source, column in totals.WATERMARK_COLUMNS.items()
            if maxima[column]
        }
        return ledger.LoadCheckpoint(watermarks, maxima["last_log_id"] or 0)

    def monthly_units(self) -> DataFrame:
        """Return the total ``units``, latest timestamp and maximum ``log_id`` per vehicle, part and month."""
        aggs = F.sum("units").alias("units"), F.max("created_at").alias("latest_at")
        grouped = self.totals.read().groupBy("vehicle_plate", "sku", "month")
        return grouped.agg(*aggs, F.max("last_log_id").alias("last_log_id"))
