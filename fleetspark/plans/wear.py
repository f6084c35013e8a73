"""Metrics for part lifetimes, failure frequency and intervals between vehicle visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import is_fleet_partner
from fleetspark.functions.text import clean, translate
from fleetspark.functions.times import (
    DAYS_PER_100_MONTHS,
    TIMESTAMP_TYPE,
    truncate_to_date,
    truncate_to_month,
    elapsed_days,
)
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    group_sum,
    previous_row,
    row_number,
    running_sum,
    time_order,
)
from fleetspark.operators.patterns import contains_pattern
from fleetspark.plans.warranty import VEHICLE_SKU_KEY, is_countable

# Replacement numbers above this are reported in a single bucket.
MAX_REPLACEMENT_NO = 5


def get_cohort_names(settings: Settings = DEFAULT_SETTINGS) -> tuple[str, str]:
    """Return the names of the fleet partner and non-partner cohorts."""
    return settings.customers.partner_type, f"NON-{settings.customers.partner_type}"


def compute_part_lifetimes(
    ledger: DataFrame,
    item_pattern: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the lifetime of each replaced part matching ``item_pattern`` (tires by default).

    The first replacement in ``ledger`` is measured from delivery.
    """
    matching_units = ledger.filter(
        is_countable()
        & contains_pattern(item_pattern or settings.spares.tire_pattern, "item_name")
    )
    ordering = time_order(matching_units, ["vehicle_plate"], ["log_id"])
    units = matching_units.withColumns(
        {"customer_type": clean("customer_type"), "odometer": F.zeroifnull("odometer")}
    )
    units = ordering.fill(
        ordering.partition(units), ["delivery_date", "customer_type"], prefer_later=True
    )
    units = ordering.scan(
        units,
        ["sku"],
        replacement_no=row_number(),
        _before=previous_row("created_at", "odometer"),
    )

    partner, non_partner = get_cohort_names(settings)
    baseline_columns = {
        "cohort": F.when(
            is_fleet_partner("customer_type", settings.customers), partner
        ).otherwise(non_partner),
        "baseline_at": F.when(
            F.isnull("_before"), F.col("delivery_date").cast(TIMESTAMP_TYPE)
        ).otherwise(F.col("_before.created_at")),
        "baseline_km": F.zeroifnull("_before.odometer"),
    }
    days = F.greatest(elapsed_days("baseline_at", "created_at"), F.lit(0))
    lifetime_columns = {
        "life_km": F.greatest(F.try_subtract("odometer", "baseline_km"), F.lit(0)),
        "life_months": F.rint(days * 1000 / DAYS_PER_100_MONTHS) / 10,
    }
    return (
        units.withColumns(baseline_columns)
        .withColumns(lifetime_columns)
        .drop("_before", SLICE_COLUMN)
    )


def summarize_lifetimes(
    lifetimes: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Return the replacement count, mean lifetime and mean price, overall or per group."""
    return lifetimes.groupBy(*group_columns).agg(
        F.count("*").alias("replacements"),
        F.avg("life_months").alias("mean_months"),
        F.avg("life_km").alias("mean_km"),
        F.try_divide(F.sum("final_price").cast("double"), F.count("final_price")).alias(
            "mean_price"
        ),
    )


def summarize_lifetimes_by_cohort(lifetimes: DataFrame) -> DataFrame:
    """Apply ``summarize_lifetimes`` per replacement number and cohort."""
    number = F.col("replacement_no")
    sequence = F.when(number <= MAX_REPLACEMENT_NO, number.cast("string")).otherwise(
        f"{MAX_REPLACEMENT_NO + 1}+"
    )
    return summarize_lifetimes(lifetimes, sequence.alias("sequence"), "cohort")


def pivot_cohort_metrics(
    metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot ``summarize_lifetimes_by_cohort`` output to one row per replacement number; missing cohorts are null."""
    measures = {"km": "mean_km", "months": "mean_months", "count": "replacements"}
    prefixes = {
        cohort: cohort.lower().replace("-", "_")
        for cohort in get_cohort_names(settings)
    }
    return (
        metrics.withColumn("cohort", translate(F.col("cohort"), prefixes))
        .groupBy("sequence")
        .pivot("cohort", list(prefixes.values()))
        .agg(*(F.max(column).alias(suffix) for suffix, column in measures.items()))
    )


def compute_lifetime_quantiles(ledger: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate percentiles of kilometers between replacements per SKU, with rank error 1/accuracy."""
    valid_units = ledger.filter(
        is_countable() & F.isnotnull("created_at") & (F.col("odometer") > 0)
    )
    with_previous = time_order(valid_units, VEHICLE_SKU_KEY, ["log_id"]).scan(
        valid_units, _before=previous_row("odometer")
    )
    lifetime_km = F.col("odometer") - F.col("_before.odometer")
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        lifetime_km, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        with_previous.filter(lifetime_km > 0)
        .groupBy("sku")
        .agg(
            F.count("*").alias("lives"),
            *(
                quantiles[index].alias(f"p{percentile}_km")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_defect_pareto(ledger: DataFrame) -> DataFrame:
    """Rank SKUs by replacement count, with the rate per vehicle and the cumulative share."""
    sku_counts = materialize(
        ledger.filter(F.isnotnull("sku"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("replacements"),
            F.count_distinct("vehicle_plate").alias("vehicles"),
        )
        .withColumn("rarity", -F.col("replacements"))
    )
    ranked = KeyedOrder(sku_counts, [], ["rarity"], ["sku"]).scan(
        sku_counts,
        position=row_number(),
        so_far=running_sum("replacements"),
        total=group_sum("replacements"),
    )
    fleet_size = ledger.agg(F.count_distinct("vehicle_plate")).scalar()
    return ranked.select(
        "sku",
        "replacements",
        "vehicles",
        F.try_divide("replacements", fleet_size).alias("rate_per_vehicle"),
        "position",
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
    )


def estimate_affected_vehicles(
    ledger: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Count units and estimate distinct vehicles per month and SKU, with nulls marking the totals.

    HyperLogLog sketches are built once at the finest grain and then merged to compute the totals.
    """
    sketches = (
        ledger.filter(is_countable() & F.isnotnull("created_at"))
        .groupBy(truncate_to_month("created_at").alias("month"), "sku")
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg(F.xxhash64("vehicle_plate"), precision_bits).alias(
                "plates"
            ),
        )
    )
    return sketches.cube("month", "sku").agg(
        F.sum("units").alias("units"),
        F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("vehicles"),
    )


def compute_days_between_visits(visits: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum days between visits for each cleaned plate seen on at least two days."""
    plate = "vehicle_license_plate"
    visit_days = (
        visits.select(plate, truncate_to_date("created_at").alias("day"))
        .distinct()
        .dropna()
    )
    # Deduplicating to one row per day bounds each window partition, however many visits a vehicle has.
    gaps = visit_days.withColumn(
        "gap",
        F.datediff("day", F.lag("day").over(Window.partitionBy(plate).orderBy("day"))),
    )
    return (
        gaps.groupBy(plate)
        .agg(
            F.count("*").alias("visits"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.avg("gap").alias("mean_days"),
            F.min("gap").alias("shortest_days"),
            F.max("gap").alias("longest_days"),
        )
        .filter(F.col("visits") > 1)
    )
