"""Determine warranty coverage for installed units from vehicle age, replacement counters and coverage rules."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions import labels
from fleetspark.functions.numbers import int_div, sum_money
from fleetspark.functions.text import any_of, clean, list_items, translate, trim
from fleetspark.functions.times import calendar_months
from fleetspark.operators.keyed import distinct_keys, lookup, union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    row_number,
    time_order,
)
from fleetspark.plans.assets import fill_from_asset
from fleetspark.plans.catalog import WARRANTY_TERM_COLUMNS, with_warranty_terms

VEHICLE_SKU_KEY = ("vehicle_plate", "sku")

# Catalog value for a part that is covered for both customer categories.
ALL_CUSTOMER_CATEGORIES = "BOTH"

# Holds the reading used for coverage decisions when a unit's odometer may be an estimate.
BOOKED_ODOMETER = "booked_odometer"

# Columns that a warranty decision adds to or updates in the stored ledger.
DECISION_COLUMNS = (
    "delivery_date",
    "age_months",
    "year_cycle",
    "total_no",
    "yearly_no",
    "customer_category",
    *WARRANTY_TERM_COLUMNS,
    "warranty_coverage",
)


def is_countable() -> Column:
    """Check that a unit has both a plate and a SKU, which it needs to be part of a replacement sequence."""
    return F.isnotnull("vehicle_plate") & F.isnotnull("sku")


def with_age(units: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Add ``age_known``, ``age_months`` and ``year_cycle``; ``assets`` supply missing delivery dates."""
    if assets is not None:
        units = fill_from_asset(units, assets, "vehicle_plate", "delivery_date")
    units_with_age = units.withColumns(
        {
            "age_known": F.isnotnull("delivery_date") & F.isnotnull("created_at"),
            "age_months": F.greatest(
                calendar_months("delivery_date", "created_at"), F.lit(0)
            ),
        }
    )
    return units_with_age.withColumn(
        "year_cycle", int_div(F.col("age_months"), 12).cast("int")
    )


def with_counters(
    ledger: DataFrame, assets: DataFrame, plate_ordering: KeyedOrder | None = None
) -> DataFrame:
    """Add the vehicle age and each unit's replacement number per vehicle and SKU.

    ``total_no`` counts over the vehicle's lifetime and ``yearly_no`` within its year cycle; both share one shuffle.
    Callers that pass their own ``plate_ordering`` can reuse the partitioning in later scans.
    """
    ordering = plate_ordering or time_order(ledger, VEHICLE_SKU_KEY, ["log_id"])
    subgroup_keys = [name for name in VEHICLE_SKU_KEY if name not in ordering.keys]
    units_with_age = with_age(ledger, assets)
    units = ordering.scan(
        ordering.partition(units_with_age),
        subgroup_keys,
        outline=ledger,
        total_no=row_number(),
    )
    units = ordering.scan(
        units,
        [*subgroup_keys, "year_cycle"],
        outline=units_with_age,
        yearly_no=row_number(),
    )
    countable = is_countable()
    units = units.withColumns(
        {
            name: F.when(countable, F.col(name)).otherwise(1)
            for name in ("total_no", "yearly_no")
        }
    )
    return units if plate_ordering else units.drop(SLICE_COLUMN)


def with_coverage(
    units: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the catalog terms, ``customer_category`` and ``warranty_coverage`` to units with replacement counters."""

    def is_within_limit(limit_column: str, value: Column) -> Column:
        return (F.col(limit_column) <= 0) | (value <= F.col(limit_column))

    categories = list_items(F.upper("covered_for"))
    sku_columns = {
        "_kind": F.upper("warranty_type"),
        "_only_for": F.when(
            (F.size(categories) > 0)
            & ~F.array_contains(categories, ALL_CUSTOMER_CATEGORIES),
            categories,
        ),
    }
    warranty_type = F.col("_kind")
    is_excluded = ~F.array_contains("_only_for", F.col("customer_category"))
    km = F.coalesce(
        *(name for name in (BOOKED_ODOMETER, "odometer") if name in units.columns),
        F.lit(0)
    )
    in_term = is_within_limit("warranty_months", F.col("age_months")) & is_within_limit(
        "warranty_km", km
    )
    in_quota = is_within_limit("limit_per_year", F.col("yearly_no"))
    coverage = (
        F.when(~F.col("age_known"), labels.NO_DELIVERY_DATE)
        .when(is_excluded | warranty_type.isNull(), labels.NOT_COVERED)
        .when(
            (warranty_type == labels.PACKAGE_SERVICE) & ~(in_term & in_quota),
            labels.NOT_COVERED,
        )
        .when((warranty_type == labels.WARRANT) & ~in_term, labels.NOT_COVERED)
        .when(
            warranty_type.isin("INSURANCE, WARRANT", "INSURANCE,WARRANT"),
            F.when(in_term, labels.WARRANT).otherwise(labels.INSURANCE),
        )
        .otherwise(warranty_type)
    )
    classified = units.withColumn(
        "customer_category",
        labels.classify_ledger_customer("customer_type", settings.customers),
    )
    return (
        with_warranty_terms(classified, catalog, **sku_columns)
        .withColumn("warranty_coverage", coverage)
        .drop(*sku_columns)
    )


def compute_warranty_decisions(
    ledger: DataFrame,
    assets: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute vehicle age, replacement counters and coverage for every unit in the ledger."""
    return with_coverage(with_counters(ledger, assets), catalog, settings)


def fill_missing_decisions(
    ledger: DataFrame,
    assets: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill missing warranty decisions in the ledger, leaving stored decisions unchanged."""
    if "warranty_coverage" not in ledger.columns:
        return compute_warranty_decisions(ledger, assets, catalog, settings)
    flagged_units = ledger.withColumn("_undecided", F.isnull("warranty_coverage"))
    if flagged_units.filter("_undecided").isEmpty():
        return ledger
    affected_keys = distinct_keys(flagged_units.filter("_undecided"), VEHICLE_SKU_KEY)
    affected_history = lookup(
        flagged_units, affected_keys, VEHICLE_SKU_KEY, "left_semi", nulls_match=True
    )
    new_decisions = compute_warranty_decisions(
        affected_history, assets, catalog, settings
    ).filter("_undecided")
    return union_by_name(
        [flagged_units.filter(~F.col("_undecided")), new_decisions]
    ).drop("_undecided")


def with_rule_table_warranty(
    units: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``warranty`` to units with replacement counters, based on the configured quotas and insured parts.

    Use this to evaluate a policy without editing the catalog, which only supplies the warranty months.
    """
    item_name = F.col("_name")

    def starts_with_any(prefixes: Iterable[str]) -> Column:
        return any_of(item_name.startswith(prefix.lower()) for prefix in prefixes)

    in_package = any_of(
        (F.col("_partner") == quota.partner)
        & starts_with_any(quota.names)
        & (F.col("yearly_no" if quota.yearly else "total_no") <= quota.units)
        for quota in settings.coverage.quotas
    )
    warranty = (
        F.when(in_package, labels.PACKAGE_SERVICE)
        .when(
            F.col("age_known") & (F.col("age_months") < F.col("warranty_months")),
            labels.WARRANT,
        )
        .when(starts_with_any(settings.coverage.insured), labels.INSURANCE)
        .otherwise(labels.NOT_COVERED)
    )
    temp_columns = {
        "_name": F.lower(trim("item_name")),
        "_partner": labels.is_fleet_partner("customer_type", settings.customers),
    }
    return (
        with_warranty_terms(units, catalog)
        .withColumns(temp_columns)
        .withColumn("warranty", warranty)
        .drop(*temp_columns)
    )


def summarize_warranty_costs(decisions: DataFrame) -> DataFrame:
    """Aggregate unit counts, charges, costs and vehicle counts by coverage and customer category."""
    totals = decisions.groupBy("warranty_coverage", "customer_category").agg(
        F.count("*").alias("units"),
        sum_money("final_price").alias("charged"),
        sum_money("old_price").alias("landed_cost"),
        F.count_distinct("vehicle_plate").alias("vehicles"),
    )
    # An unpartitioned window is safe here: there are only two rows per catalog warranty type.
    percent = F.col("units") * 100 / F.sum("units").over(Window.partitionBy())
    return totals.select(
        "warranty_coverage",
        "customer_category",
        "units",
        percent.alias("percent"),
        "charged",
        "landed_cost",
        "vehicles",
    )


def audit_warranty_claims(decisions: DataFrame) -> DataFrame:
    """Summarize units and charges per workshop where the claimed status differs from the computed coverage."""

    def normalize_label(label: Column) -> Column:
        return translate(label, {labels.WARRANTY: labels.WARRANT}, label)

    claims = materialize(
        decisions.groupBy(
            "service_location_name",
            normalize_label(F.upper(clean("warranty_status"))).alias("claimed"),
            normalize_label(F.col("warranty_coverage")).alias("decided"),
        )
        .agg(F.count("*").alias("units"), sum_money("final_price").alias("charged"))
        .dropna(subset=["claimed"])
    )
    totals = claims.groupBy("service_location_name").agg(F.sum("units").alias("claims"))
    mismatches = claims.filter(F.col("claimed") != F.col("decided"))
    return (
        lookup(mismatches, totals, ["service_location_name"], nulls_match=True)
        .withColumn("share", F.col("units") / F.col("claims"))
        .drop("claims")
    )
