"""Queries on the manual entry status of ledger lines. A line is "primed" once staff have entered it."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.jobs.tracking import tracking_status
from fleetspark.plans import tracking
from fleetspark.plans.history import Period
from fleetspark.queries.inputs import DataSource, as_warehouse, read_decided_units


def manual_entry_queue(
    spark: SparkSession,
    data: DataSource,
    period: Period = Period(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the partner's uncovered units installed at in-house workshops, with their manual entry status."""
    status = tracking_status(as_warehouse(spark, data))
    return tracking.build_manual_entry_queue(
        read_decided_units(spark, data, settings), status, period, settings
    ).select(
        "log_id",
        "created_at",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "service_location_name",
        "final_price",
        "old_price",
        "is_primed",
    )


def tracking_stats(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the tracked lines that are primed and those reverted to pending."""
    return tracking.count_tracked_lines(tracking_status(as_warehouse(spark, data)))


def list_primed_lines(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the primed lines, ranked with the most recently primed first."""
    lines = tracking.rank_tracked_lines(
        tracking_status(as_warehouse(spark, data)), primed_only=True
    )
    return lines.select(
        *tracking.LINE_KEY, "position", "primed_at", "primed_by", "notes"
    )


def tracked_lines(
    spark: SparkSession, data: DataSource, primed_only: bool = False
) -> DataFrame:
    """Return the tracked lines with the total primed and pending counts."""
    status = tracking_status(as_warehouse(spark, data))
    counts = [
        tracking.count_tracked_lines(status).select(name).scalar().alias(name)
        for name in ("primed", "pending")
    ]
    detail_columns = ("is_primed", "primed_at", "primed_by", "notes", "created_at")
    return tracking.rank_tracked_lines(status, primed_only).select(
        *tracking.LINE_KEY, "position", *detail_columns, *counts
    )
