"""Queries for each stage of transforming service item and part usage lines into ledger units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean
from fleetspark.jobs.report import compute_metrics, log_report
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import ledger, lines
from fleetspark.plans.assets import VEHICLE_DETAILS, parse_sheet_value
from fleetspark.plans.lines import LINE_ID
from fleetspark.queries.inputs import DataSource, read_table, read_tables


def standardize_ledger_lines(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map service items and usage exports to a common typed schema and add landed prices."""
    return lines.with_costs(
        _read_standardized_lines(spark, data, settings),
        read_table(spark, data, "part_catalog"),
    ).select(
        *LINE_ID,
        "created_at",
        *lines.COLUMN_WIDTHS,
        "quantity",
        "unit_price",
        "final_price",
        "subtotal_price",
        "old_price",
        "odometer",
    )


def fill_vehicle_attributes(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Exclude test plates, fill each line's customer type, model and delivery date, and log affected row counts."""
    all_lines = _read_standardized_lines(spark, data, settings)
    is_test_plate = lines.is_test_plate(settings)
    non_test_lines = all_lines.filter(~is_test_plate)
    enriched = lines.with_asset_details(
        non_test_lines, read_table(spark, data, "assets")
    )
    filled = lines.fill_details(
        enriched,
        lines.line_history_order(non_test_lines),
        lines.from_older_columns,
        settings,
    )
    flags = {"filled": "details_filled", "overridden": "type_overridden"}
    filled, test_line_count = run_concurrently(
        spark,
        lambda: materialize(
            filled.select(*LINE_ID, "vehicle_plate", *VEHICLE_DETAILS, *flags.values())
        ),
        all_lines.filter(is_test_plate).count,
    )
    metrics = compute_metrics(
        filled, **{metric: F.count_if(flag) for metric, flag in flags.items()}
    )
    log_report("fill_vehicle_attributes", excluded=test_line_count, **metrics)
    return filled.drop(*flags.values())


def backfill_from_ledger(spark: SparkSession, data: DataSource) -> DataFrame:
    """Backfill missing vehicle details on usage lines from the vehicle's latest stored ledger row."""
    usage, part_logs = read_tables(spark, data, "part_usage", "part_logs")
    plate = F.upper(clean("vehicle_license_plate")).alias("vehicle_plate")
    parsed_usage = usage.select(
        "row_id",
        plate,
        *(parse_sheet_value(name).alias(name) for name in VEHICLE_DETAILS),
    )
    return lines.backfill_from_ledger(parsed_usage, part_logs)


def dedup_cross_source(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each line to the record retained when deduplicating by part, vehicle, day and workshop."""
    flagged = lines.mark_duplicates(
        _read_standardized_lines(spark, data, settings), settings=settings
    )
    return flagged.select(*LINE_ID, "kept", "kept_source", "kept_row_id", "group_size")


def ledger_backlog(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ledger's high-water mark and the number of pending lines for each source sheet."""
    watermarks = ledger.get_load_checkpoint(read_table(spark, data, "part_logs")).marks
    return ledger.summarize_backlog(
        ledger.flag_new_lines(
            _read_standardized_lines(spark, data, settings), watermarks
        )
    )


def missing_orders(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return orders present in the source sheets but missing from the ledger, with their total amounts."""
    return ledger.missing_order_totals(
        _read_standardized_lines(spark, data, settings),
        read_table(spark, data, "part_logs"),
    )


def _read_standardized_lines(
    spark: SparkSession, data: DataSource, settings: Settings
) -> DataFrame:
    return lines.standardize(*read_tables(spark, data, *lines.SOURCES), settings)
