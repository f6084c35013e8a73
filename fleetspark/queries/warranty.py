"""Warranty coverage and cost queries for installed parts."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean_columns
from fleetspark.functions.times import parse_time
from fleetspark.plans import service_items, warranty
from fleetspark.plans.catalog import with_warranty_terms
from fleetspark.queries.inputs import DataSource, read_decided_units, read_tables


def replacement_counters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the vehicle age and the lifetime and yearly replacement numbers for each unit."""
    return warranty.with_counters(
        *read_tables(spark, data, "part_logs", "assets")
    ).select(
        "log_id",
        "delivery_date",
        "age_known",
        "age_months",
        "year_cycle",
        "total_no",
        "yearly_no",
    )


def warranty_coverage(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each unit's coverage: service package, warranty, insurance or none."""
    return read_decided_units(spark, data, settings).select(
        "log_id", "customer_category", "warranty_coverage"
    )


def warranty_from_rule_table(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Determine each unit's coverage from the configured quotas and insured parts."""
    ledger, assets, catalog = read_tables(
        spark, data, "part_logs", "assets", "part_catalog"
    )
    units_with_counters = warranty.with_counters(ledger, assets)
    return warranty.with_rule_table_warranty(
        units_with_counters, catalog, settings
    ).select("log_id", "warranty")


def warranty_cost_breakdown(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate installed unit counts and costs by warranty outcome and customer category."""
    return warranty.summarize_warranty_costs(read_decided_units(spark, data, settings))


def warranty_claim_audit(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report mismatches between claimed warranty labels and rule-based coverage per workshop."""
    return warranty.audit_warranty_claims(read_decided_units(spark, data, settings))


def service_item_warranty(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each stored service item's replacement number within the vehicle year, warranty label and payer."""
    raw_items, assets, catalog = read_tables(
        spark, data, "service_items", "assets", "part_catalog"
    )
    items = raw_items.select(
        "row_id",
        parse_time("created_at").alias("created_at"),
        *clean_columns("vehicle_license_plate", "sku", "item_name", "customer_type"),
    )
    enriched = with_warranty_terms(
        service_items.with_delivery_date(items, assets), catalog
    )
    labelled = service_items.with_warranty_labels(
        enriched, service_items.item_history_order(items, ["row_id"]), settings
    )
    return labelled.select(
        "row_id", "age_months", "replacement_no", "warranty", "payer"
    )
