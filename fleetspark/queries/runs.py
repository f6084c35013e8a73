"""Dry runs: each function runs a job on a temporary copy of the tables and returns its output.

Use them to preview a job without modifying a real warehouse. To run against a real warehouse, use
``fleetspark.jobs`` or the CLI.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.config import DEFAULT_SETTINGS, Settings, load_settings
from fleetspark.functions.text import clean, normalize_key
from fleetspark.functions.times import timestamp_literal
from fleetspark.jobs import (
    chains,
    ledger,
    lookups,
    service_items,
    sheets,
    tracking,
    work_orders,
)
from fleetspark.jobs.summaries import LedgerSummary
from fleetspark.operators.keyed import union_by_name, with_missing_columns
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans.assets import VEHICLE_DETAILS
from fleetspark.plans.history import LOOKUP_KEYS, Period
from fleetspark.plans.ledger import UNIT_ID
from fleetspark.plans.tracking import LINE_KEY, STATUS_COLUMNS
from fleetspark.plans.warranty import DECISION_COLUMNS
from fleetspark.plans.work_orders import FORM_ROW_ID
from fleetspark.queries.tracking import tracked_lines
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse

# Disable jitter so that estimated odometer readings can be verified by hand.
NO_JITTER_SETTINGS = load_settings(mileage={"jitter": 0})

_UNIT_COLUMNS = (*UNIT_ID, "created_at", "order_number", "vehicle_plate", "sku")
_DECISION_COLUMNS = ("total_no", "yearly_no", "warranty_coverage")
_VISIT_COLUMNS = (
    "data_source",
    "processing_at",
    "vehicle_license_plate",
    "vehicle_vin",
    "service_location_name",
    "item_name",
)


def work_orders_full_refresh(
    spark: SparkSession, data: str, settings: Settings = NO_JITTER_SETTINGS
) -> DataFrame:
    """Run a full refresh from all forms and return the resulting work orders."""
    warehouse = Warehouse.scratch(spark, data)
    work_orders.load_work_orders(warehouse, settings=settings)
    return warehouse.read(work_orders.WORK_ORDERS_TABLE).select(
        "row_id",
        "order_id",
        "data_source",
        "created_at",
        "completed_at",
        "vehicle_license_plate",
        "vehicle_vin",
        "bike_type",
        "customer_type",
        "customer_name",
        "odometer",
        "service_type",
        "service_location_name",
        "service_location_id",
        "completed_by",
        "customer_problems",
        "item_name",
        "total_price",
    )


def work_orders_incremental(
    spark: SparkSession,
    data: str,
    nights: Sequence[datetime] = (
        datetime(2026, 6, 29),
        datetime(2026, 6, 30),
        datetime(2026, 7, 1),
    ),
    settings: Settings = NO_JITTER_SETTINGS,
) -> DataFrame:
    """Return the work orders appended to a new table by nightly incremental loads with overlapping windows."""
    warehouse = Warehouse.scratch(spark, data)
    table = warehouse.table(target := "nightly_work_orders")
    for run_time in nights:
        work_orders.load_work_orders(
            warehouse,
            work_orders.INCREMENTAL,
            run_time,
            target=target,
            settings=settings,
        )
    return _select_loaded_orders(
        spark, table.read_if_exists(), "run_date", *_VISIT_COLUMNS
    )


def work_orders_backfill(
    spark: SparkSession,
    data: str,
    period: Period = Period(date(2025, 3, 1), date(2025, 5, 31)),
    settings: Settings = NO_JITTER_SETTINGS,
) -> DataFrame:
    """Backfill a historical date range and return the work orders added."""
    warehouse = Warehouse.scratch(spark, data)
    work_orders.load_work_orders(warehouse, backfill=period, settings=settings)
    return _select_loaded_orders(
        spark,
        warehouse.read(work_orders.WORK_ORDERS_TABLE),
        *_VISIT_COLUMNS,
        "total_price",
    )


def work_orders_remap_locations(spark: SparkSession, data: str) -> DataFrame:
    """Resolve work order locations against the master data and return the review table."""
    warehouse = Warehouse.scratch(spark, data)
    work_orders.remap_locations(warehouse)
    return warehouse.read(work_orders.LOCATION_REVIEW_TABLE).select(
        "row_id",
        clean("order_id").alias("order_id"),
        "service_location_name",
        "service_location_id",
        F.col("location_unresolved").alias("unresolved"),
        F.col("location_status").alias("status"),
    )


def service_items_build(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build order lines from work order part lists, with prices, replacement numbers and warranty labels."""
    warehouse = Warehouse.scratch(spark, data)
    service_items.build_service_items(warehouse, settings)
    return warehouse.read("service_items").select(
        F.col("order_number").alias("order_id"),
        "sku",
        "warranty",
        "vehicle_license_plate",
        "item_name",
        "created_at",
        "base_price",
        "qty",
        "subtotal_price",
        "replacement_nos",
    )


def ledger_full_rebuild(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild and return the ledger of installed units from the part usage and service item sheets."""
    warehouse = Warehouse.scratch(spark, data)
    ledger.rebuild(warehouse, settings)
    return _read_published_ledger(warehouse)


def nightly_forms_to_ledger(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the nightly pipeline from raw forms through work orders and service items, and return the ledger."""
    warehouse = Warehouse.scratch(spark, data)
    chains.run_forms_to_ledger(warehouse, "trial", settings)
    return _read_published_ledger(warehouse)


def ledger_incremental_sync(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load order lines newer than the high-water marks and return the units appended to the ledger."""
    warehouse = Warehouse.scratch(spark, data)
    ledger.sync_new_lines(warehouse, settings)
    return _read_appended_units(warehouse)


def ledger_reconcile_missing(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load orders missing from the ledger and return the appended units."""
    warehouse = Warehouse.scratch(spark, data)
    ledger.load_missing_orders(warehouse, settings)
    return _read_appended_units(warehouse)


def ledger_monthly_totals(spark: SparkSession, data: str) -> DataFrame:
    """Return unit counts per vehicle, part and month from the ledger summary that seeds incremental load counters."""
    return (
        LedgerSummary(Warehouse.scratch(spark, data), ledger.LEDGER_TABLE)
        .catch_up()
        .monthly_units()
    )


def ledger_key_lookup(
    spark: SparkSession,
    data: str,
    night: datetime = datetime(2026, 1, 1),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Look up units in the serving ledger by the vehicle, order and part of the latest staff edit.

    The ledger is loaded in two overlapping batches: units ingested before ``night``, then from one day earlier onward.
    """
    warehouse = Warehouse.scratch(spark, data)
    ingested_at = F.col("ingested_at")
    units = materialize(
        ledger.read_ledger_with_decisions(warehouse, settings).select(
            *SCHEMAS[ledger.LEDGER_TABLE].names, *_DECISION_COLUMNS
        )
    )
    for batch_filter in (
        F.isnull(ingested_at) | (ingested_at < timestamp_literal(night)),
        ingested_at >= timestamp_literal(night - timedelta(1)),
    ):
        lookups.load_units(warehouse, units.filter(batch_filter))
    latest_edits = (
        warehouse.read("tracking_edits")
        .orderBy(F.desc("edited_at"), F.desc("edit_id"))
        .take(1)
    )

    def lookup_by_key(column: str) -> DataFrame:
        matches = lookups.lookup_units(
            warehouse, column, [edit[column] for edit in latest_edits]
        )
        return matches.withColumn("lookup_by", F.lit(column))

    return union_by_name(
        run_concurrently(
            spark, *(partial(lookup_by_key, column) for column in LOOKUP_KEYS)
        )
    ).select(
        "lookup_by",
        "log_id",
        "position",
        "hits",
        "created_at",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "service_location_name",
        "final_price",
        "odometer",
        *_DECISION_COLUMNS,
    )


def ledger_recalculate(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add and recompute the warranty columns, and return the updated ledger."""
    warehouse = Warehouse.scratch(spark, data)
    ledger.recalculate(warehouse, settings)
    base_columns = ("log_id", "vehicle_plate", "sku", "warranty_status", "odometer")
    return (
        warehouse.read(ledger.LEDGER_TABLE)
        .select(*base_columns, *DECISION_COLUMNS)
        .drop("warranty_months", "warranty_km")
    )


def ledger_refresh_chain(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the usage sheet, rebuild the ledger and return the partner extract."""
    warehouse = Warehouse.scratch(spark, data)
    chains.refresh_ledger(warehouse, UNIT_ID, settings)
    detail_columns = ("bike_type", "delivery_date", "final_price", "odometer")
    return warehouse.read(ledger.PARTNER_EXTRACT_TABLE).select(
        *_UNIT_COLUMNS, *detail_columns, *_DECISION_COLUMNS
    )


def ledger_upsert_corrections(
    spark: SparkSession, data: str, as_of: datetime = datetime(2026, 7, 7)
) -> DataFrame:
    """Upsert corrected usage lines into the ledger and return each row with its merge action."""
    _, merged = ledger.merge_corrections(Warehouse.scratch(spark, data), as_of)
    return merged.select(
        "log_id",
        "order_number",
        "sku",
        "source_system",
        *ledger.CORRECTED_COLUMNS,
        "ingested_at",
        "action",
    )


def partner_extract(
    spark: SparkSession, data: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish and return the fleet partner's service history from the stored ledger."""
    warehouse = Warehouse.scratch(spark, data)
    ledger.publish_partner_extract(warehouse, settings=settings)
    return warehouse.read(ledger.PARTNER_EXTRACT_TABLE).select(
        "log_id",
        "created_at",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "service_location_name",
        "final_price",
        "odometer",
        "bike_type",
        "delivery_date",
        "age_months",
        "year_cycle",
        *_DECISION_COLUMNS,
    )


def part_usage_load(
    spark: SparkSession, data: str, second_upload: date = date(2026, 1, 1)
) -> DataFrame:
    """Load the exports into a new table in two batches split at ``second_upload``, and return its order lines."""
    warehouse = Warehouse.scratch(spark, data)
    target = "loaded_usage"
    exports = warehouse.read("part_usage")
    in_first_batch = F.col("export_date") < second_upload
    for batch in (exports.filter(in_first_batch), exports.filter(~in_first_batch)):
        sheets.load_usage(warehouse, batch, target)
    return warehouse.read(target).select(
        normalize_key("order_number").alias("order_key"),
        normalize_key("sku").alias("sku_key"),
        "row_id",
        "created_at",
        "vehicle_license_plate",
        *VEHICLE_DETAILS,
    )


def part_usage_backfill(spark: SparkSession, data: str) -> DataFrame:
    """Backfill the usage sheet and return the patched cells with the source of each new value."""
    warehouse = Warehouse.scratch(spark, data)
    sheets.backfill_usage(warehouse)
    return warehouse.read(sheets.USAGE_PATCHES_TABLE)


def stored_sheets_reenrich(spark: SparkSession, data: str) -> DataFrame:
    """Report missing vehicle details in both order line sheets, before and after enrichment from the assets table."""
    return sheets.reenrich(Warehouse.scratch(spark, data))


def ledger_append_with_rejects(spark: SparkSession, data: str) -> DataFrame:
    """Load raw usage lines into a strictly typed table and return each line's status and failing column, if any."""
    warehouse = Warehouse.scratch(spark, data)
    sheets.append_typed(warehouse, warehouse.read("part_usage"))
    loaded = warehouse.read(sheets.TYPED_USAGE_TABLE).select("row_id", "final_price")
    rejected = warehouse.read(f"{sheets.TYPED_USAGE_TABLE}_rejects").select(
        "row_id", "reject_column"
    )
    load_results = union_by_name([loaded, rejected]).withColumn(
        "loaded", F.isnull("reject_column")
    )
    return load_results.select("row_id", "loaded", "reject_column", "final_price")


def typed_load_account(spark: SparkSession, data: str) -> DataFrame:
    """Load both order line sheets, reload the first, and return loaded and rejected row counts per load."""
    warehouse = Warehouse.scratch(spark, data)
    for name in ("part_usage", "service_items", "part_usage"):
        sheets.append_typed(
            warehouse,
            warehouse.read(name).withColumnRenamed("qty", "quantity"),
            load=name,
        )
    return sheets.count_lines_by_load(warehouse)


def tracking_status_upsert(
    spark: SparkSession, data: str, second_batch: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Upsert the edits in two batches split at ``second_batch``, and return the tracking table."""
    warehouse = Warehouse.scratch(spark, data)
    edits = warehouse.read("tracking_edits")
    in_first_batch = F.col("edited_at") < timestamp_literal(second_batch)
    for batch in (edits.filter(in_first_batch), edits.filter(~in_first_batch)):
        tracking.save_edits(warehouse, batch)
    return warehouse.read(tracking.TRACKING_TABLE).select(*LINE_KEY, *STATUS_COLUMNS)


def list_tracked_lines(
    spark: SparkSession, data: str, batches: int = 3, primed_only: bool = False
) -> DataFrame:
    """Upsert the edits in out-of-order batches and return the tracked lines with status counts."""
    warehouse = Warehouse.scratch(spark, data)
    edits = warehouse.read("tracking_edits")
    for batch_index in range(batches):
        tracking.save_edits(
            warehouse, edits.filter(F.pmod("edit_id", F.lit(batches)) == batch_index)
        )
    return tracked_lines(spark, warehouse, primed_only)


def _select_loaded_orders(
    spark: SparkSession, orders: DataFrame | None, *columns: str
) -> DataFrame:
    """Select work orders loaded from forms, with the form's ``row_id``. The result is empty if nothing was loaded."""
    orders_df = (
        spark.createDataFrame([], SCHEMAS["work_orders"]) if orders is None else orders
    )
    loaded = _ensure_columns(
        orders_df, f"{FORM_ROW_ID} bigint, run_date date, processing_at timestamp_ntz"
    )
    return loaded.filter(F.isnotnull(FORM_ROW_ID)).select(
        F.col(FORM_ROW_ID).alias("row_id"), "order_id", *columns
    )


def _read_appended_units(warehouse: Warehouse) -> DataFrame:
    """Read the units that have a source ``row_id``, which rows with the legacy schema lack."""
    added_columns_ddl = "row_id bigint, unit_no int, year_cycle int, total_no bigint, yearly_no bigint, warranty_coverage string"
    units = _ensure_columns(
        warehouse.read(ledger.LEDGER_TABLE), added_columns_ddl
    ).filter(F.isnotnull("row_id"))
    return units.select(
        *_UNIT_COLUMNS, "customer_type", "year_cycle", *_DECISION_COLUMNS
    )


def _ensure_columns(rows: DataFrame, columns: str) -> DataFrame:
    """Add any missing columns from a DDL string. A table only gains them once a job has appended to it."""
    return with_missing_columns(rows, StructType.fromDDL(columns))


def _read_published_ledger(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(ledger.LEDGER_TABLE).select(
        *_UNIT_COLUMNS,
        "item_name",
        "service_location_name",
        *VEHICLE_DETAILS,
        "final_price",
        "old_price",
        "odometer",
        "age_months",
        "year_cycle",
        "total_no",
        "yearly_no",
        "customer_category",
        "warranty_coverage",
    )
