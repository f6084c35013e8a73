"""Incremental ledger updates that match a full rebuild even when lines arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.jobs.report import log_report
from fleetspark.operators.keyed import prefilter_with_pushdown
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import late_lines, ledger, lines
from fleetspark.sources.layouts import (
    Layout,
    by_month,
    by_month_and_hash,
    month_partition_filter,
)
from fleetspark.sources.tables import Table
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

RECEIVED_LINES = "live_ledger_lines"
LIVE_LEDGER = "live_ledger"
# The only state a batch needs from closed months: latest vehicle details, and unit counts per vehicle and spare part.
LATEST_VEHICLE_DETAILS = "live_ledger_details"
MONTHLY_COUNTS = "live_ledger_counts"

_PLATE_LAYOUT_OPTIONS = {"sort_by": ["vehicle_plate"], "searched": ["vehicle_plate"]}
_VEHICLE_MONTH_LAYOUT = Layout(
    by_month_and_hash("created_at", "vehicle_plate"), **_PLATE_LAYOUT_OPTIONS
)


def start_ledger_sync(
    warehouse: Warehouse, landing: LandingZone, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Store every incoming line and recompute each affected vehicle from the month of its earliest new line.

    This places late lines in event-time order and renumbers the vehicle's later units. Assets and catalog
    are snapshots taken when the stream starts. Lines and units from earlier months are not read, and within
    a reopened month only the partitions containing affected vehicles are rewritten.
    """
    assets_df = warehouse.require("assets")
    catalog_df = warehouse.require("part_catalog")
    lines_table = warehouse.table(
        RECEIVED_LINES, Layout(by_month("created_at"), **_PLATE_LAYOUT_OPTIONS)
    )
    units_table, counts_table = (
        warehouse.table(name, _VEHICLE_MONTH_LAYOUT)
        for name in (LIVE_LEDGER, MONTHLY_COUNTS)
    )
    details_table = warehouse.table(
        LATEST_VEHICLE_DETAILS, Layout(**_PLATE_LAYOUT_OPTIONS)
    )
    summary_specs = (details_table, lines_table, late_lines.last_details), (
        counts_table,
        units_table,
        late_lines.monthly_counts,
    )
    for summary_table, source_table, summarize in summary_specs:
        if source_table.exists() and not summary_table.exists():
            summary_table.replace(summarize(source_table.read()), source_table.label())
    stream_df = lines.union_sheets(
        *(landing.stream(warehouse.spark, name) for name in lines.SOURCES)
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if all(map(batch.is_in, (units_table, counts_table, details_table))):
            return
        new_lines_df = ledger.prepare_lines(
            lines.standardize_unioned(batch_df, settings), assets_df, catalog_df
        )
        new_lines_df = (
            materialize(new_lines_df)
            if batch.is_in(lines_table)
            else lines_table.append(new_lines_df, batch)
        )

        def read_for_batch_vehicles(
            table: Table, partition_filter: Column | None = None
        ) -> DataFrame | None:
            existing_df = table.read_if_exists(partition_filter)
            return existing_df and prefilter_with_pushdown(
                existing_df, new_lines_df, "vehicle_plate", nulls_match=True
            )

        reopened_df = materialize(
            late_lines.find_reopened_vehicles(
                new_lines_df, read_for_batch_vehicles(details_table) or new_lines_df
            )
        )
        recent_lines_df = read_for_batch_vehicles(
            lines_table,
            month_partition_filter(
                reopened_df.agg(F.min("first_open")).first()[0], None
            ),
        )
        recomputed_df = materialize(
            late_lines.recompute_units(
                reopened_df,
                recent_lines_df,
                read_for_batch_vehicles(counts_table),
                catalog_df,
                settings,
            )
        )
        # These writes can commit in any order: they change only reopened months, which a replay does not read.
        num_units_written, *_ = run_concurrently(
            warehouse.spark,
            lambda: units_table.upsert(
                recomputed_df, late_lines.VEHICLE_MONTH_KEY, batch
            ).count(),
            lambda: counts_table.upsert(
                late_lines.monthly_counts(recomputed_df),
                late_lines.VEHICLE_MONTH_KEY,
                batch,
            ),
            lambda: batch.is_in(details_table)
            or details_table.append(late_lines.last_details(new_lines_df), batch),
        )
        log_report(
            LIVE_LEDGER,
            batch=batch.number,
            lines_received=new_lines_df.count(),
            units_stored=num_units_written,
        )

    return start(warehouse, LIVE_LEDGER, landing, stream_df, write_batch)


def read_live_ledger(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the live ledger with normalized odometer readings.

    Readings are stored as recorded and normalized on read, because one order can link the readings of several plates.
    """
    units_df = materialize(warehouse.read(LIVE_LEDGER))
    normalized_df = ledger.with_normalized_odometer(units_df, ledger.UNIT_ID, settings)
    return normalized_df.withColumn("odometer", F.col("normalized_odometer")).select(
        units_df.columns
    )
