"""Queries that apply individual cleaning steps to the stored work orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.times import format_iso_timestamp
from fleetspark.plans import identity, order_ids, timeline, visits
from fleetspark.queries.inputs import (
    DataSource,
    read_order_texts,
    read_table,
    read_work_orders,
)


def impute_timeline(spark: SparkSession, data: DataSource, seed: int = 0) -> DataFrame:
    """Impute each visit's four timestamps from the best available one and enforce chronological order."""
    orders = read_work_orders(spark, data, *timeline.VISIT_TIME_COLUMNS)
    return timeline.impute_timeline(orders, seed).select(
        "row_id", "anchor", *timeline.VISIT_TIME_COLUMNS
    )


def assign_order_ids(spark: SparkSession, data: DataSource) -> DataFrame:
    """Generate timestamp-based IDs for work orders that have a creation time but no ID."""
    orders = read_work_orders(spark, data, "order_id", "created_at", "vehicle_vin")
    orders_without_id = orders.filter(F.isnull("order_id") & F.isnotnull("created_at"))
    assigned = order_ids.assign_order_ids(
        orders_without_id, read_table(spark, data, "work_orders")
    )
    return assigned.select("row_id", "created_at", "sequence", "order_id")


def service_type_codes(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each work order's free-text service type to a standard class and code."""
    return visits.classify_service(
        read_work_orders(spark, data, "service_type"), settings
    ).drop("service_type")


def fill_driver_details(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing rider names and categories from the same bike's other visits."""
    orders = read_work_orders(
        spark,
        data,
        "vehicle_license_plate",
        "customer_name",
        "driver_category",
        "customer_type",
        "created_at",
    )
    return visits.fill_rider_details(orders, settings).drop(
        "customer_type", "created_at"
    )


def rider_habits(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each rider's usual bike and category, used to resolve visits with an unparseable plate."""
    orders = read_work_orders(
        spark, data, "customer_name", "vehicle_license_plate", "driver_category"
    )
    return identity.build_rider_profiles(orders)


def work_orders_json_export(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the customer class, ISO timestamp and JSON columns that the workshop system imports."""
    orders = read_order_texts(
        spark, data, "customer_type", "created_at", "odometer", "customer_problems"
    )
    return visits.with_export_columns(orders, settings).select(
        "row_id",
        "customer_class",
        "partner_name",
        format_iso_timestamp("created_at").alias("created_text"),
        "asset_metadata",
        "asset_telemetry",
        "customer_metadata",
        "customer_problems_parsed",
    )


def match_mechanics(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each work order's free-text mechanic name to an employee."""
    orders = read_work_orders(spark, data, "service_type", "completed_by")
    mechanic_matches = visits.match_mechanic_names(
        orders, read_table(spark, data, "mechanics")
    )
    return visits.with_mechanics(orders, mechanic_matches, settings).select(
        "row_id", "mechanic_name", "operator_id"
    )


def location_status_breakdown(
    spark: SparkSession, data: DataSource, to_review: int = 20
) -> DataFrame:
    """Summarize location match statuses and list the top unmatched names to add to the master data."""
    orders = read_work_orders(spark, data, "service_location_name")
    location_matches = visits.match_location_names(
        orders, read_table(spark, data, "workshops")
    )
    return visits.summarize_location_status(
        visits.with_locations(orders, location_matches), to_review
    )
