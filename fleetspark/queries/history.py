"""Service history views for the after-sales dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions import labels
from fleetspark.operators.lineage import materialize
from fleetspark.plans import history
from fleetspark.plans.history import UNFILTERED, HistoryFilter, Period
from fleetspark.queries.inputs import (
    DataSource,
    as_warehouse,
    read_pruned_decided_units,
    read_decided_units,
    read_filtered_units,
    read_table,
)

# Default filters for the views.
PARTNER_UNITS_FILTER = HistoryFilter(customer_type="GEL")
PARTNER_BILLING_FILTER = HistoryFilter(
    customer_type="GEL",
    warranty_status=labels.NOT_COVERED,
    order_pattern="^wo-",
    period=Period(date(2025, 1, 1), date(2025, 6, 30)),
    location_category=labels.OWN_WORKSHOP,
    excluded_skus=("GEN-006", "GEN-007"),
)
PACKAGE_UNITS_FILTER = HistoryFilter(warranty_coverage=labels.PACKAGE_SERVICE)
YEAR_2025_FILTER = HistoryFilter(period=Period.year(2025))


def history_search(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = PARTNER_BILLING_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the installed units that match all filters."""
    return read_filtered_units(spark, data, criteria, settings).select(
        "log_id",
        "created_at",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "service_location_name",
        "final_price",
        "odometer",
    )


def history_page(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = PARTNER_UNITS_FILTER,
    page: int = 2,
    page_size: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one page of the filtered history, newest first, with the total row count."""
    return history.page(
        read_filtered_units(spark, data, criteria, settings), page, page_size, settings
    ).select(
        "log_id",
        "position",
        "total_count",
        "created_at",
        "source_system",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "bike_type",
        "final_price",
        "warranty_status",
        "odometer",
        "service_location_name",
        "location_category",
    )


def coverage_history_page(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = PACKAGE_UNITS_FILTER,
    page: int = 1,
    page_size: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one page of the filtered history, with each unit's coverage and counters computed over the full ledger."""
    filtered = criteria.apply(
        read_pruned_decided_units(spark, data, criteria, settings), settings
    ).select(
        "log_id",
        "created_at",
        "source_system",
        "order_number",
        "vehicle_plate",
        "sku",
        "item_name",
        "bike_type",
        "customer_type",
        "quantity",
        "final_price",
        "subtotal_price",
        "old_price",
        "warranty_coverage",
        "total_no",
        "yearly_no",
        "odometer",
        "service_location_name",
    )
    page_rows = history.page(materialize(filtered), page, page_size, settings)
    return page_rows.select("log_id", "position", "total_count", *filtered.columns[1:])


def coverage_facets(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the computed coverage labels available in the dashboard's coverage filter."""
    return history.get_facet_values(
        read_decided_units(spark, data, settings), ["warranty_coverage"]
    )


def filter_facets(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the available values for each dashboard filter."""
    return history.get_facet_values(read_table(spark, data, "part_logs"))


def cohort_timeline(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = YEAR_2025_FILTER,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List replacements by vehicle and month. Counters and coverage are computed over the full ledger before filtering."""
    return history.cohort_timeline(
        read_pruned_decided_units(spark, data, criteria, settings), criteria, settings
    ).select(
        "log_id",
        "vehicle_plate",
        "sku",
        "item_name",
        "month",
        "created_at",
        "total_no",
        "yearly_no",
        "final_price",
        "odometer",
        "warranty_coverage",
    )


def most_active_vehicle(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the history of the vehicle with the most installed units."""
    return history.most_active_vehicle(
        read_filtered_units(spark, data, criteria, settings)
    ).select(
        "log_id",
        "vehicle_plate",
        "units",
        "created_at",
        "sku",
        "item_name",
        "odometer",
        "final_price",
    )


def replacement_matrix(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each vehicle's odometer reading at the n-th replacement of each part, flagging packages and resets."""
    tables = map(
        as_warehouse(spark, data).read, ("part_logs", "assets", "part_catalog")
    )
    return history.replacement_matrix(*tables, criteria, settings)


def replacement_grid(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pivot the replacement matrix to one row per vehicle, part and group of 12 replacements."""
    return history.pivot_to_grid(replacement_matrix(spark, data, criteria, settings))
