"""Jobs that rebuild, append to, correct and publish the ledger of installed units.

Each job ends with a single write to the ledger, so a failed job leaves it unchanged. The ledger is
partitioned by month, and jobs that update stored units rewrite only the affected partitions. Append jobs
never scan the stored units: they use the derived tables in ``summaries`` instead.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import PARTNER_USER
from fleetspark.functions.text import any_of
from fleetspark.functions.times import truncate_to_date, timestamp_literal
from fleetspark.jobs.report import SKIPPED, JobReport, compute_metrics, log_report
from fleetspark.jobs.summaries import LedgerSummary, typed_lines
from fleetspark.operators.keyed import (
    INSERTED,
    KEPT,
    UPDATED,
    last_per_key,
    lookup,
    upsert,
    prefilter_with_pushdown,
    union_by_name,
    with_missing_columns,
)
from fleetspark.operators.lineage import materialize, temporary_steps
from fleetspark.operators.ordered import sort_with_scaled_partitions
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import ledger, lines, totals, warranty
from fleetspark.plans.history import LOOKUP_KEYS
from fleetspark.plans.lines import PART_USAGE, SOURCES
from fleetspark.plans.warranty import DECISION_COLUMNS
from fleetspark.sources.derived import FILE
from fleetspark.sources.layouts import Layout, by_month, month_partition_filter
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.tables import Table
from fleetspark.sources.warehouse import Warehouse

LEDGER_TABLE = "part_logs"
# Sheet rows dropped by deduplication. An entry is valid only while the line kept in its place is in the ledger.
DUPLICATES_TABLE = "part_logs_duplicates"
PARTNER_EXTRACT_TABLE = "partner_extract"

# Columns shared with the fleet partner. Excludes the source system, product id and claimed label.
EXTRACT_COLUMNS = (
    "created_at",
    "order_number",
    "vehicle_plate",
    "sku",
    "item_name",
    "item_type",
    "service_type",
    "service_location_name",
    "completed_by",
    "customer_type",
    "quantity",
    "unit_price",
    "final_price",
    "subtotal_price",
    "old_price",
    "status",
    "odometer",
    "bike_type",
    "delivery_date",
    "age_months",
    "year_cycle",
    "limit_per_year",
    "total_no",
    "yearly_no",
    "warranty_coverage",
)

CORRECTION_KEYS = ("source_system", "order_number", "sku")
CORRECTED_COLUMNS = ("final_price", "status", "warranty_status")


def get_ledger_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        LEDGER_TABLE,
        Layout(by_month("created_at"), ledger.LEDGER_ORDER, searched=LOOKUP_KEYS),
    )


@temporary_steps()
def rebuild(warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS) -> JobReport:
    """Rebuild the ledger from both source sheets, overwriting the existing table."""
    assets = warehouse.require("assets")
    catalog = warehouse.require("part_catalog")
    sheet_lines = lines.standardize(*map(warehouse.read_declared, SOURCES), settings)
    prepared_df = materialize(
        ledger.prepare_lines(sheet_lines, assets, catalog), wide=True
    )
    counted_df = materialize(
        ledger.deduplicate_and_count(prepared_df, settings), wide=True
    )
    change_aggs = {
        "filled": F.count_if("details_filled"),
        "overridden": F.count_if("type_overridden"),
    }
    units_df, input_metrics, output_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: ledger.build_ledger_units(counted_df, catalog, settings=settings),
        lambda: compute_metrics(
            prepared_df,
            lines=F.count("*"),
            excluded=F.count_if(lines.is_test_plate(settings)),
        ),
        lambda: compute_metrics(
            counted_df.filter("kept"),
            kept=F.count("*"),
            **change_aggs,
            units=F.zeroifnull(F.sum("units")),
        ),
        lambda: _duplicates(warehouse).replace(
            ledger.get_duplicate_entries(counted_df)
        ),
    )
    get_ledger_table(warehouse).replace(units_df, in_order=True)
    return log_report("ledger_rebuild", **input_metrics, **output_metrics)


@temporary_steps()
def sync_new_lines(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Append lines newer than their source's watermark, continuing the running counts.

    The first run summarises the ledger and parses both sheets. Later runs parse only new sheet files, read the
    partitions from each watermark's month onward, and look up those lines' vehicles and orders in the summaries.
    """
    assets = warehouse.read("assets")
    catalog = warehouse.read("part_catalog")
    sheet_lines, summary, checkpoint = _refresh_sync_state(warehouse, settings)

    def filter_and_flag_new(df: DataFrame) -> DataFrame:
        return ledger.flag_new_lines(
            df.filter(~lines.is_test_plate(settings)).drop(FILE), checkpoint.marks
        )

    watermarks = dict.fromkeys(SOURCES) | {
        source: datetime.fromisoformat(ts) for source, ts in checkpoint.marks.items()
    }
    is_recent = any_of(
        (F.col("source_system") == source) & month_partition_filter(ts, None)
        for source, ts in watermarks.items()
    )
    incoming_df = filter_and_flag_new(sheet_lines.read(is_recent)).filter("is_new")
    vehicle_lines_df = filter_and_flag_new(
        prefilter_with_pushdown(sheet_lines.read(), incoming_df, "vehicle_plate")
    )
    new_with_history_df = ledger.select_new_with_history(
        incoming_df, vehicle_lines_df, checkpoint.marks
    )
    prepared_df = materialize(
        ledger.prepare_lines(new_with_history_df, assets, catalog)
    )
    prior_totals_df, loaded = _lookup_existing_state(
        warehouse, summary, prepared_df.filter("is_new")
    )

    history_order = lines.line_history_order(prepared_df)
    enriched_df = history_order.partition(
        lines.with_ledger_donor(
            prepared_df, totals.get_latest_vehicle_details(prior_totals_df)
        )
    )
    new_df = loaded.without_handled(
        lines.fill_details(
            enriched_df, history_order, lines.from_donor, settings
        ).filter("is_new")
    )
    counted_df = _continue_running_counts(
        ledger.count_lines(new_df, history_order, settings),
        prior_totals_df,
        loaded,
        assets,
    )

    source_aggs = {
        f"new_{source}": F.count_if(F.col("source_system") == source)
        for source in SOURCES
    }
    skipped_agg = F.zeroifnull(F.sum(F.when(F.col("order_stored"), F.col("units"))))
    inserted_count, metrics = run_concurrently(
        warehouse.spark,
        lambda: _append_new_units(warehouse, counted_df, checkpoint, settings),
        lambda: compute_metrics(
            counted_df.filter("kept"), **source_aggs, skipped_units=skipped_agg
        ),
    )
    return log_report("ledger_sync", **metrics, inserted_units=inserted_count)


@temporary_steps()
def load_missing_orders(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Append orders that are in the sheets but missing from the ledger, regardless of their age."""
    assets = warehouse.read("assets")
    catalog = warehouse.read("part_catalog")
    sheet_lines, summary, checkpoint = _refresh_sync_state(warehouse, settings)
    all_lines_df = sheet_lines.read().drop(FILE)
    order_counts_df = materialize(
        ledger.count_rows_per_order(all_lines_df, summary.keys.read())
    )
    missing_df = materialize(
        ledger.prepare_lines(
            ledger.filter_to_missing_orders(all_lines_df, order_counts_df),
            assets,
            catalog,
        )
    )
    prior_totals_df, loaded = _lookup_existing_state(warehouse, summary, missing_df)

    history_order = lines.line_history_order(missing_df)
    eligible_df = loaded.without_handled(
        missing_df.filter(~lines.is_test_plate(settings))
    )
    filled_df = lines.fill_details(
        history_order.partition(eligible_df), history_order, None, settings
    )
    counted_df = _continue_running_counts(
        ledger.count_lines(filled_df, history_order, settings),
        prior_totals_df,
        loaded,
        assets,
    )

    order_aggs = {
        "source_orders": F.count_if(F.col("sheet_lines") > 0),
        "stored_orders": F.count_if(F.col("stored_rows") > 0),
        "missing_orders": F.count_if(F.col("stored_rows") == 0),
    }
    inserted_count, metrics = run_concurrently(
        warehouse.spark,
        lambda: _append_new_units(warehouse, counted_df, checkpoint, settings),
        lambda: compute_metrics(order_counts_df, **order_aggs),
    )
    return log_report("ledger_reconcile", **metrics, inserted_units=inserted_count)


@temporary_steps()
def recalculate(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Recompute the warranty decision of every stored unit from the current assets and catalog.

    If decision columns are missing, the ledger is rewritten to add them. Otherwise, only units whose
    decision changed are upserted on ``log_id``.
    """
    assets = warehouse.require("assets")
    catalog = warehouse.require("part_catalog")
    table = get_ledger_table(warehouse)
    existing_df = table.read()
    missing_columns = [
        name for name in DECISION_COLUMNS if name not in existing_df.columns
    ]
    if missing_columns:
        written_df = table.replace(
            warranty.compute_warranty_decisions(
                existing_df, assets, catalog, settings
            ).select(*existing_df.columns, *missing_columns)
        )
    else:
        decision = F.struct(*DECISION_COLUMNS)
        recomputed_df = warranty.compute_warranty_decisions(
            existing_df.withColumn("_stored", decision), assets, catalog, settings
        )
        # Units with a null id cannot be matched individually, so they are always written together.
        changed_df = recomputed_df.filter(
            ~F.equal_null("_stored", decision) | F.isnull("log_id")
        )
        written_df = table.upsert(changed_df.select(existing_df.columns), ["log_id"])
    return log_report(
        "ledger_recalculate",
        added_columns=len(missing_columns),
        written_units=written_df.count(),
    )


@temporary_steps()
def merge_corrections(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    keys: Sequence[str] = CORRECTION_KEYS,
    overwrite: Sequence[str] = CORRECTED_COLUMNS,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[JobReport, DataFrame]:
    """Upsert the latest export of each usage line; return the report and the ledger rows with their ``action``."""
    usage_df = warehouse.read_declared(PART_USAGE)
    table = get_ledger_table(warehouse)
    existing_df = table.read()
    parsed_df = lines.parse_usage_lines(usage_df).withColumn(
        "ingested_at", timestamp_literal(as_of or datetime.now())
    )
    parsed_df = parsed_df.withColumn(
        "quantity", F.col("quantity").try_cast(existing_df.schema["quantity"].dataType)
    )
    incoming_df = materialize(
        last_per_key(parsed_df.dropna(subset=list(keys)), keys, ["row_id"]).drop(
            "row_id"
        )
    )
    affected_times_df = union_by_name(
        df.select("created_at")
        for df in (lookup(existing_df, incoming_df, keys, "left_semi"), incoming_df)
    )

    def upsert_corrections(partitions_df: DataFrame) -> DataFrame:
        return upsert(
            with_missing_columns(partitions_df, SCHEMAS[LEDGER_TABLE]),
            incoming_df,
            keys,
            [*overwrite, "ingested_at"],
        )

    rewritten_df, untouched_df = table.rewrite_around(
        affected_times_df, upsert_corrections, remarks=["action"]
    )
    merged_df = union_by_name(
        [rewritten_df, untouched_df.withColumn("action", F.lit(KEPT))]
    )
    action_aggs = {
        action: F.count_if(F.col("action") == action)
        for action in (UPDATED, INSERTED, KEPT)
    }
    return (
        log_report("ledger_corrections", **compute_metrics(merged_df, **action_aggs)),
        merged_df,
    )


@temporary_steps()
def publish_partner_extract(
    warehouse: Warehouse,
    unit_id: Sequence[str] = ("log_id",),
    settings: Settings = DEFAULT_SETTINGS,
) -> JobReport:
    """Overwrite the partner extract, keeping the previous one if no unit qualifies. ``unit_id`` is the row key."""
    units_df = read_ledger_with_decisions(warehouse, settings).filter(
        F.col("customer_category") == PARTNER_USER
    )
    delivery_date = F.coalesce("delivery_date", truncate_to_date("created_at")).cast(
        "string"
    )
    extract_df = materialize(
        units_df.withColumn("delivery_date", delivery_date).select(
            *unit_id, *EXTRACT_COLUMNS
        ),
        wide=True,
    )
    table = warehouse.table(PARTNER_EXTRACT_TABLE)
    row_count = extract_df.count()
    if not row_count and table.exists():
        return log_report(
            PARTNER_EXTRACT_TABLE,
            SKIPPED,
            "no unit qualifies; the previous extract stays",
            rows=0,
        )
    table.replace(
        sort_with_scaled_partitions(
            extract_df,
            row_count,
            *map(F.asc_nulls_last, (*ledger.LEDGER_ORDER, *unit_id)),
        )
    )
    return log_report(PARTNER_EXTRACT_TABLE, rows=row_count)


def read_ledger_with_decisions(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the ledger, computing warranty decisions for units that have none stored."""
    return warranty.fill_missing_decisions(
        *map(warehouse.read, (LEDGER_TABLE, "assets", "part_catalog")), settings
    )


def _duplicates(warehouse: Warehouse) -> Table:
    return warehouse.table(DUPLICATES_TABLE, Layout(searched=["entry"]))


def _refresh_sync_state(
    warehouse: Warehouse, settings: Settings
) -> tuple[Table, LedgerSummary, ledger.LoadCheckpoint]:
    summary = LedgerSummary(warehouse, LEDGER_TABLE)
    sheet_lines, checkpoint = run_concurrently(
        warehouse.spark,
        partial(typed_lines, warehouse, settings),
        lambda: summary.catch_up().progress(),
    )
    return sheet_lines, summary, checkpoint


def _lookup_existing_state(
    warehouse: Warehouse, summary: LedgerSummary, new_df: DataFrame
) -> tuple[DataFrame, totals.LoadedKeyLookup]:
    """Return stored totals for the new lines' vehicles, and a lookup of their already loaded orders and sheet rows."""
    loaded = totals.LoadedKeyLookup(
        new_df, summary.keys.read(), _duplicates(warehouse).read_if_exists()
    )
    return (
        prefilter_with_pushdown(summary.totals.read(), new_df, "vehicle_plate"),
        loaded,
    )


def _continue_running_counts(
    counted_df: DataFrame,
    prior_totals_df: DataFrame,
    loaded: totals.LoadedKeyLookup,
    assets: DataFrame,
) -> DataFrame:
    """Offset the running counts by the stored totals per vehicle and part, and flag lines whose order is stored."""
    return materialize(
        loaded.with_order_stored(
            ledger.offset_counters(
                counted_df, warranty.with_age(prior_totals_df, assets)
            )
        )
    )


def _append_new_units(
    warehouse: Warehouse,
    counted_df: DataFrame,
    checkpoint: ledger.LoadCheckpoint,
    settings: Settings,
) -> int:
    """Append the units of orders not yet in the ledger, and return the number appended."""
    pending_df = counted_df.filter(~F.col("order_stored"))

    def count_units_and_record_duplicates() -> int:
        unit_count = pending_df.agg(F.zeroifnull(F.sum("units"))).first()[0]
        if unit_count:
            _duplicates(warehouse).append(ledger.get_duplicate_entries(counted_df))
        return unit_count

    units_df, unit_count = run_concurrently(
        warehouse.spark,
        lambda: ledger.build_ledger_units(
            pending_df, warehouse.read("part_catalog"), checkpoint.last_log_id, settings
        ),
        count_units_and_record_duplicates,
    )
    if unit_count:
        get_ledger_table(warehouse).append(
            units_df.withColumn("ingested_at", F.localtimestamp()), in_order=True
        )
        LedgerSummary(warehouse, LEDGER_TABLE).catch_up()
    return unit_count
