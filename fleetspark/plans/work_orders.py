"""Build cleaned work orders from accepted submissions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.times import format_iso_timestamp
from fleetspark.operators.keyed import anti_join_stored
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import SLICE_COLUMN
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import complaints, identity, odometer, visits
from fleetspark.plans.order_ids import assign_order_ids
from fleetspark.plans.timeline import VISIT_TIME_COLUMNS, impute_timeline

# ID of a work order's source submission. Prevents overlapping loads from inserting duplicates.
FORM_ROW_ID = "form_row_id"

BUSINESS_COLUMNS = (
    "order_id",
    *VISIT_TIME_COLUMNS,
    "processing_at",
    "data_source",
    "vehicle_license_plate",
    "vehicle_vin",
    "vehicle_engine",
    "color",
    "bike_type",
    "customer_type",
    "customer_name",
    "driver_category",
    "odometer",
    "service_type",
    "service_location_name",
    "service_location_id",
    "completed_by",
    "operator_id",
    "customer_problems",
    "action_description",
    "item_name",
    "total_price",
)
AUDIT_COLUMNS = (
    "order_id",
    "created_at",
    "vehicle_vin",
    "vehicle_license_plate",
    "outcome",
    "anchor",
    "times_imputed",
    "delivery_date",
    "odometer_raw",
    "estimated",
    "reading",
    "delta_days",
    "delta_km",
    "km_per_day",
    "is_anomaly",
    "needs_impute",
    "odometer_clean",
    "complaint_raw",
    "customer_problems",
    "problems",
    "location_status",
    "location_unresolved",
)

_SHARED_COLUMNS = [
    "created_at",
    "vehicle_license_plate",
    "vehicle_vin",
    "customer_type",
]
_HISTORY_FILLED_COLUMNS = ["customer_name", "driver_category", "odometer"]


@dataclass(frozen=True)
class MasterTables:
    """Master tables used to clean submissions."""

    assets: DataFrame
    mechanics: DataFrame
    workshops: DataFrame
    complaint_phrases: DataFrame


@dataclass(frozen=True)
class SpellingLookups:
    """Lookup tables mapping distinct raw mechanic names, locations and complaint fragments to canonical values."""

    mechanics: DataFrame
    locations: DataFrame
    complaints: DataFrame


def build_spelling_lookups(
    submissions: DataFrame, masters: MasterTables, settings: Settings = DEFAULT_SETTINGS
) -> SpellingLookups:
    tables = run_concurrently(
        submissions.sparkSession,
        lambda: visits.match_mechanic_names(submissions, masters.mechanics),
        lambda: visits.match_location_names(submissions, masters.workshops),
        lambda: complaints.match_fragments(
            submissions, masters.complaint_phrases, settings
        ),
    )
    return SpellingLookups(*tables)


def resolve_submissions(
    submissions: DataFrame, assets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each submission's vehicle, add the ``accepted`` flag and impute its four timestamps as needed."""
    return impute_timeline(identity.resolve_vehicles(submissions, assets, settings))


def get_rejected_submissions(submissions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return rejected submissions with their original values and a ``reject_reason``.

    The reasons are materialized first so that Spark can broadcast them instead of shuffling all submissions.
    """
    reasons = resolved.filter(~F.col("accepted")).select(
        "row_id", F.col("outcome").alias("reject_reason")
    )
    return submissions.join(materialize(reasons), "row_id")


def clean_orders(
    resolved: DataFrame,
    lookups: SpellingLookups,
    assets: DataFrame,
    existing_orders: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return business and audit columns for accepted submissions not already in ``existing_orders``.

    Rider details and odometer readings are imputed from all accepted submissions, including those
    already loaded. Each step runs on its own narrow projection and the results are joined on ``row_id``,
    so the wide rows are shuffled only once.
    """
    new_submissions = accepted = resolved.filter("accepted").withColumn(
        FORM_ROW_ID, F.col("row_id")
    )
    if existing_orders is not None and FORM_ROW_ID in existing_orders.columns:
        new_submissions = anti_join_stored(accepted, existing_orders, [FORM_ROW_ID])

    order_id_inputs = new_submissions.select("row_id", "created_at", "vehicle_vin")
    imputed, order_ids = run_concurrently(
        accepted.sparkSession,
        lambda: materialize(_fill_from_vehicle_history(accepted, assets, settings)),
        lambda: materialize(
            assign_order_ids(order_id_inputs, existing_orders).select(
                "row_id", "order_id"
            )
        ),
    )
    problems = complaints.problems_per_visit(
        new_submissions, lookups.complaints, settings
    )
    enriched = (
        new_submissions.drop(*_HISTORY_FILLED_COLUMNS)
        .withColumn("complaint_raw", F.col("customer_problems"))
        .transform(visits.classify_service, settings)
        .transform(visits.with_mechanics, lookups.mechanics, settings)
        .transform(visits.with_locations, lookups.locations)
        .transform(complaints.with_problem_names, problems, settings)
    )
    cleaned_columns = {
        "odometer": F.col("odometer_clean"),
        "service_type": F.col("service_code"),
        "completed_by": F.col("mechanic_name"),
    }
    columns = dict.fromkeys([FORM_ROW_ID, *BUSINESS_COLUMNS, *AUDIT_COLUMNS])
    return (
        enriched.join(imputed, "row_id")
        .join(order_ids, "row_id")
        .withColumns(cleaned_columns)
        .select(*columns)
    )


def to_business_rows(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the business columns to publish, adding classifications, JSON and ISO timestamps for downstream import."""
    iso_times = {
        name.replace("_at", "_text"): format_iso_timestamp(name)
        for name in VISIT_TIME_COLUMNS
    }
    business_rows = orders.select(FORM_ROW_ID, *BUSINESS_COLUMNS).withColumns(
        {"order_status": F.lit("COMPLETED")} | iso_times
    )
    return visits.with_export_columns(business_rows, settings)


def to_audit_rows(orders: DataFrame) -> DataFrame:
    """Select the audit columns for each order's vehicle, timestamps, odometer, complaint and location."""
    return orders.select(FORM_ROW_ID, *AUDIT_COLUMNS)


def _fill_from_vehicle_history(
    submissions: DataFrame, assets: DataFrame, settings: Settings
) -> DataFrame:
    """Impute rider details and zero odometer readings in one pass by plate, then repair readings in one pass by VIN."""
    projected = submissions.select(
        "row_id",
        *_SHARED_COLUMNS,
        *_HISTORY_FILLED_COLUMNS,
        F.col("odometer").alias("odometer_raw")
    )
    plate_ordering = visits.order_visits_by_plate(projected)
    with_riders = visits.fill_rider_details(
        plate_ordering.partition(projected), settings, plate_ordering
    )
    imputed = odometer.impute_zero_readings(with_riders, plate_ordering, settings).drop(
        SLICE_COLUMN
    )
    return odometer.repair(
        imputed, assets, settings, odometer.vin_history_order(projected)
    ).drop(*_SHARED_COLUMNS)
