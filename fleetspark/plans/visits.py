"""Standardize the service, rider, mechanic and location fields of work orders.

All functions expect cleaned text columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import partner_name, classify_work_order_customer
from fleetspark.functions.text import (
    clean,
    clean_columns,
    label_by_keyword,
    list_items,
    slug,
    translate,
)
from fleetspark.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup,
    union_by_name,
)
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import KeyedOrder, time_order
from fleetspark.operators.patterns import pattern_join, search_regex
from fleetspark.plans.complaints import normalize_text

NO_LOCATION = "EMPTY_FROM_SOURCE"
EXACT_MATCH = "EXACT_MATCH"
PATTERN_MATCH = "PATTERN_MATCH"
NOT_IN_MASTER = "NOT_IN_MASTER:"

# Excludes initials and stray keystrokes from name matching.
MIN_MECHANIC_NAME_LENGTH = 3


def classify_service(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map the raw ``service_type`` to a ``service_class`` and its ``service_code``."""
    service = settings.service
    fallback_type = F.ifnull("service_type", F.lit(service.default_type))
    classified = visits.withColumn(
        "service_class",
        translate(F.col("service_type"), service.synonyms, fallback_type),
    )
    return classified.withColumn("service_code", slug("service_class"))


def order_visits_by_plate(visits: DataFrame) -> KeyedOrder:
    return time_order(visits, ["vehicle_license_plate"], ["row_id"])


def fill_rider_details(
    visits: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    plate_ordering: KeyedOrder | None = None,
) -> DataFrame:
    """Fill the rider's name and category from the bike's other visits, and standardize the category."""
    customers = settings.customers
    fallback_name = label_by_keyword(
        "customer_type", customers.stand_in_names, customers.default_name
    )
    categories = {category: category for category in customers.categories}
    filled = (plate_ordering or order_visits_by_plate(visits)).fill(
        visits, ["customer_name", "driver_category"]
    )
    return filled.withColumns(
        {
            "customer_name": F.coalesce("customer_name", fallback_name),
            "driver_category": label_by_keyword(
                "driver_category", categories, F.col("driver_category")
            ),
        }
    )


def match_mechanic_names(visits: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Map each distinct ``completed_by`` to the first ``employee`` whose pattern matches it."""
    rules = mechanics.select(
        "row_id",
        F.struct(*clean_columns("name", "mechanic_id")).alias("employee"),
        search_regex(clean("pattern"), edge=r"\b").alias("regex"),
    )
    input_names = (
        visits.select("completed_by")
        .distinct()
        .filter(F.length("completed_by") >= MIN_MECHANIC_NAME_LENGTH)
    )
    matches = pattern_join(input_names, "completed_by", rules)
    return materialize(
        first_per_key(matches, ["completed_by"], ["row_id"]).drop("row_id")
    )


def with_mechanics(
    visits: DataFrame, spellings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``mechanic_name`` and ``operator_id``, using placeholders for outsourced work and unmatched names."""
    service = settings.service

    def build_placeholder(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("name"),
            F.lit(service.default_mechanic_id).alias("mechanic_id"),
        )

    outsourced = F.when(
        F.col("service_type") == service.outsourced_type,
        build_placeholder(service.outsourced_mechanic),
    )
    employee = F.coalesce(
        outsourced, "employee", build_placeholder(service.default_mechanic)
    )
    return (
        lookup(visits, spellings, ["completed_by"])
        .withColumns(
            {"mechanic_name": employee["name"], "operator_id": employee["mechanic_id"]}
        )
        .drop("employee")
    )


def match_location_names(visits: DataFrame, workshops: DataFrame) -> DataFrame:
    """Match each distinct ``service_location_name`` to a workshop by name, falling back to pattern matching."""
    master = workshops.select(
        "row_id",
        clean("location_id").alias("service_location_id"),
        clean("name").alias("master_name"),
        search_regex(clean("pattern")).alias("regex"),
    ).dropna(subset=["service_location_id", "master_name"])
    input_names = visits.select("service_location_name").distinct()

    master_names = last_per_key(
        master.drop("regex").withColumn("name", F.lower("master_name")),
        ["name"],
        ["row_id"],
    )
    exact_matches = lookup(
        input_names, master_names, {"name": F.lower("service_location_name")}, "inner"
    )
    pattern_matches = pattern_join(input_names, "service_location_name", master)
    matches = union_by_name(
        [
            exact_matches.withColumn("location_status", F.lit(EXACT_MATCH)),
            pattern_matches.withColumn("location_status", F.lit(PATTERN_MATCH)),
        ]
    )
    precedence = [F.col("location_status") != EXACT_MATCH, "row_id"]
    return materialize(
        first_per_key(matches, ["service_location_name"], precedence).drop("row_id")
    )


def with_locations(visits: DataFrame, spellings: DataFrame) -> DataFrame:
    """Apply the name and ``service_location_id`` from master data. Unmatched locations keep their original name.

    ``location_status`` and ``location_unresolved`` record the match result.
    """
    unmatched_status = F.concat(F.lit(NOT_IN_MASTER), "service_location_name")
    location_columns = {
        "service_location_name": F.coalesce("master_name", "service_location_name"),
        "location_status": F.coalesce(
            "location_status", unmatched_status, F.lit(NO_LOCATION)
        ),
        "location_unresolved": F.isnull("master_name"),
    }
    joined = lookup(
        visits.drop("service_location_id", "location_status"),
        spellings,
        ["service_location_name"],
    )
    return joined.withColumns(location_columns).drop("master_name")


def summarize_location_status(visits: DataFrame, review_limit: int = 20) -> DataFrame:
    """Count orders per location status, with a ``review_rank`` for the most frequent unresolved statuses."""
    statuses = materialize(
        visits.groupBy(
            F.col("location_status").alias("status"),
            F.col("location_unresolved").alias("unresolved"),
        ).agg(F.count("*").alias("orders"))
    )
    sort_order = [F.desc("orders"), F.asc("status")]
    ranks = (
        statuses.filter("unresolved")
        .orderBy(*sort_order)
        .limit(review_limit)
        .select(
            "status",
            F.row_number().over(Window.orderBy(*sort_order)).alias("review_rank"),
        )
    )
    percent = F.col("orders") * 100 / statuses.agg(F.sum("orders")).scalar()
    return lookup(
        statuses.select("status", "orders", percent.alias("percent"), "unresolved"),
        ranks,
        ["status"],
    )


def with_export_columns(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the customer class, the partner and the JSON documents that the workshop system imports."""

    def build_struct(**fields: Column) -> Column:
        return F.struct(*(value.alias(key) for key, value in fields.items()))

    null_string = F.lit(None).cast("string")
    partner = F.col("partner_name")
    documents = {
        "asset_metadata": build_struct(
            partner_id=null_string,
            partner_name=partner,
            vehicle_owner_id=null_string,
            vehicle_owner_name=null_string,
        ),
        "asset_telemetry": build_struct(
            batteries=F.array().cast("array<string>"),
            vehicle=build_struct(odometer=F.ifnull("odometer", F.lit(0))),
        ),
        "customer_metadata": build_struct(
            customer_type=null_string,
            partner_id=null_string,
            partner_name=partner,
            user_type=F.col("customer_class"),
        ),
        "customer_problems_parsed": list_items(
            normalize_text(F.ifnull("customer_problems", F.lit("")))
        ),
    }
    customer_columns = {
        "customer_class": classify_work_order_customer(
            "customer_type", settings.customers
        ),
        "partner_name": partner_name("customer_type", settings.customers),
    }
    return visits.withColumns(customer_columns).withColumns(
        {
            name: F.to_json(value, {"ignoreNullFields": "false"})
            for name, value in documents.items()
        }
    )
