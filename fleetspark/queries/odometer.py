"""Queries for odometer anomaly detection, repair and mileage estimation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.models import daily_km
from fleetspark.plans import ledger, odometer, visits
from fleetspark.plans.odometer_strict import repair_strictly
from fleetspark.queries.inputs import DataSource, read_table, read_work_orders

_READING_COLUMNS = ("vehicle_vin", "created_at", "odometer")


def estimate_zero_odometer(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing work order readings from the vehicle's last observed reading."""
    orders = read_work_orders(
        spark, data, "vehicle_license_plate", "created_at", "odometer"
    )
    return odometer.impute_zero_readings(
        orders, visits.order_visits_by_plate(orders), settings
    ).select("row_id", "odometer", "estimated")


def flag_odometer_anomalies(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each reading with the vehicle's previous one and flag decreases or implausibly fast increases."""
    return odometer.flag_anomalies(
        read_work_orders(spark, data, *_READING_COLUMNS), settings
    ).select(
        "row_id",
        "reading",
        "delta_days",
        "delta_km",
        "km_per_day",
        "is_anomaly",
        "needs_impute",
    )


def flag_odometer_outliers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the readings that are outliers for their vehicle."""
    flagged = odometer.flag_outliers(
        read_work_orders(spark, data, "vehicle_vin", "odometer")
    )
    return flagged.filter(F.isnotnull("side"))


def repair_odometer(
    spark: SparkSession,
    data: DataSource,
    jitter: float = 0.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Repair each vehicle's readings sequentially. No noise is added to the estimates when ``jitter`` is zero."""
    settings = replace(settings, mileage=replace(settings.mileage, jitter=jitter))
    repaired = odometer.repair(
        read_work_orders(spark, data, *_READING_COLUMNS),
        read_table(spark, data, "assets"),
        settings,
    )
    return repaired.select("row_id", "vehicle_vin", "odometer_clean")


def repair_odometer_strict(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Force each vehicle's readings to increase monotonically at a plausible rate, and report the repair step applied."""
    repaired = repair_strictly(
        read_work_orders(spark, data, *_READING_COLUMNS),
        read_table(spark, data, "assets"),
        settings,
    )
    return repaired.select("row_id", *_READING_COLUMNS, "odometer_clean", "repair")


def rescale_odometer_by_age(spark: SparkSession, data: DataSource) -> DataFrame:
    """Drop extra digits from work order readings that are implausibly high for the vehicle's age."""
    orders = read_work_orders(spark, data, "vehicle_license_plate", "odometer")
    rescaled = odometer.rescale_by_age(orders, read_table(spark, data, "assets"))
    return rescaled.select("row_id", "vehicle_age", "odometer", "rescaled")


def normalize_ledger_odometer(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize ledger readings to a single value per order and impute missing values."""
    normalized = ledger.with_normalized_odometer(
        read_table(spark, data, "part_logs"), ["log_id"], settings
    )
    return normalized.select("log_id", F.col("normalized_odometer").alias("odometer"))


def daily_km_model(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit daily mileage per customer type and vehicle model, and compare its error with the fixed-rate baseline."""
    return daily_km.fit_rates(
        read_work_orders(spark, data, *_READING_COLUMNS, *daily_km.SEGMENT_COLUMNS),
        settings,
    )
