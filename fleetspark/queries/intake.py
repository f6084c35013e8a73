"""Standardization and data quality queries for workshop intake forms and sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import repartition_if_small
from fleetspark.plans import identity, intake, sheets
from fleetspark.queries.inputs import DataSource, read_table, read_tables

MANUAL_SHEETS = ("assets", "work_orders", "service_items", "part_usage")

_IDENTITY_COLUMNS = (
    "row_id",
    "created_at",
    "completed_at",
    "vehicle_license_plate",
    "customer_name",
    "driver_category",
)


def intake_harmonize(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map all forms to a common schema with normalized plates, readings and prices, and a single parts list."""
    submissions = intake.harmonize(_forms(spark, data), settings)
    return submissions.drop(*intake.TIME_FIELDS)


def intake_parse_dates(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse timestamps as day-first or month-first, depending on the form and field."""
    return intake.read_submissions(_forms(spark, data), settings).select(
        "row_id",
        F.col("data_source").alias("source"),
        *intake.TIME_FIELDS,
        "created_month_first",
        "completed_month_first",
    )


def fuzzy_match_plates(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest the closest known plate for each submitted plate that matches no asset."""
    forms = _forms(spark, data)
    assets = read_table(spark, data, "assets")
    return identity.suggest_plate_corrections(
        intake.get_submitted_plates(forms, settings), assets, settings
    )


def resolve_vehicle_identity(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each submission's resolved vehicle and match method, or its rejection reason."""
    forms = _forms(spark, data)
    assets = read_table(spark, data, "assets")
    submissions = materialize(
        intake.read_submissions(forms, settings).select(*_IDENTITY_COLUMNS)
    )
    return identity.resolve_vehicles(submissions, assets, settings).select(
        "row_id",
        "outcome",
        "accepted",
        "vehicle_license_plate",
        "vehicle_vin",
        "bike_type",
        "customer_type",
    )


def intake_quality_scorecard(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count filtered, usable, repaired and rejected submissions per form, and how many lack an odometer reading or parts."""
    forms = _forms(spark, data)
    assets = read_table(spark, data, "assets")
    missing_flags = {
        "without_odometer": F.col("odometer") == 0,
        "without_spares": F.isnull("item_name"),
    }
    submissions = intake.read_submissions(forms, settings).withColumns(missing_flags)
    resolved = identity.resolve_vehicles(
        materialize(
            submissions.select(
                *_IDENTITY_COLUMNS, F.col("data_source").alias("source"), *missing_flags
            )
        ),
        assets,
        settings,
    )
    excluded = intake.get_excluded_submissions(forms, settings).select(
        "source", F.lit("filtered").alias("outcome")
    )
    outcome_counts = (
        union_by_name([resolved, excluded])
        .groupBy("source", "outcome")
        .agg(
            F.count("*").alias("submissions"),
            *(F.count_if(name).alias(name) for name in missing_flags),
        )
    )
    share = F.col("submissions") / F.sum("submissions").over(
        Window.partitionBy("source")
    )
    return outcome_counts.select(
        "source", "outcome", "submissions", share.alias("share"), *missing_flags
    )


def sheet_completeness(
    spark: SparkSession, data: DataSource, names: Sequence[str] = MANUAL_SHEETS
) -> DataFrame:
    """Count missing values in each column of the manually maintained sheets."""
    return union_by_name(
        sheets.profile_missing_values(sheet, sheet.drop("row_id").columns).select(
            F.lit(name).alias("sheet"), "*"
        )
        for name, sheet in zip(names, read_tables(spark, data, *names))
    )


def _forms(spark: SparkSession, data: DataSource) -> DataFrame:
    return repartition_if_small(read_table(spark, data, "intake_forms"))
