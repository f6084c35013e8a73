"""Maintenance cost metrics for vehicles and workshops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import UNKNOWN, location_category
from fleetspark.functions.numbers import sum_money
from fleetspark.functions.plates import plate_key
from fleetspark.functions.times import truncate_to_month
from fleetspark.operators.keyed import lookup, union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.plans.assets import deduplicate_vehicles

_VEHICLE_KEY = ["vehicle_plate", "bike_type"]


def cost_per_km(ledger: DataFrame) -> DataFrame:
    """Divide each vehicle's spare part cost by the distance between its lowest and highest odometer readings."""
    valid_rows = ledger.filter(
        (F.col("odometer") > 0)
        & F.isnotnull("vehicle_plate")
        & F.isnotnull("bike_type")
    )
    return (
        valid_rows.groupBy(_VEHICLE_KEY)
        .agg(
            sum_money("final_price").alias("total_cost"),
            F.min("odometer").alias("min_odometer"),
            F.max("odometer").alias("max_odometer"),
            (F.max("odometer") - F.min("odometer")).alias("km_traveled"),
            F.count("*").alias("service_count"),
        )
        .filter(F.col("km_traveled") > 0)
        .withColumn(
            "cost_per_km",
            F.try_divide(F.col("total_cost").cast("double"), "km_traveled"),
        )
    )


def top_by_cost_per_km(
    costs: DataFrame, top: int = 100, charted: int = 20
) -> DataFrame:
    """Return the ``top`` vehicles by cost per kilometre, with their rank in ``position``."""
    sort_columns = [F.desc("cost_per_km"), *_VEHICLE_KEY]
    position = F.row_number().over(Window.orderBy(*sort_columns))
    ranked = (
        costs.orderBy(*sort_columns)
        .limit(top)
        .select(*_VEHICLE_KEY, position.alias("position"), "cost_per_km")
    )
    return ranked.withColumn("charted", F.col("position") <= charted)


def summary(costs: DataFrame, top: int = 100) -> DataFrame:
    """Return the count, mean, exact median and maximum of cost per kilometre, for all and for the ``top`` vehicles."""
    summaries = []
    for scope, scope_costs in _histogram_scopes(costs, top).items():
        median = exact_quantiles(
            scope_costs, [], "cost_per_km", _VEHICLE_KEY, median=0.5
        ).select("median")
        stats = scope_costs.agg(
            F.count("*").alias("vehicles"),
            F.avg("cost_per_km").alias("mean_cost"),
            F.max("cost_per_km").alias("max_cost"),
        )
        summaries.append(
            stats.select(
                F.lit(scope).alias("scope"),
                "vehicles",
                "mean_cost",
                median.scalar().alias("median_cost"),
                "max_cost",
            )
        )
    return union_by_name(summaries)


def cost_histogram(costs: DataFrame, bins: int = 30, top: int = 100) -> DataFrame:
    """Return equal-width bins of cost per kilometre, including empty ones, for all and for the ``top`` vehicles."""
    scoped_costs = union_by_name(
        df.select(F.lit(scope).alias("scope"), "cost_per_km")
        for scope, df in _histogram_scopes(costs, top).items()
    )
    value = F.col("cost_per_km")
    low = F.col("low")
    high = F.col("high")
    ranges = scoped_costs.groupBy("scope").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )

    def bin_edge(index):
        return F.when(index == bins, high).otherwise(low + (high - low) * index / bins)

    # Check the estimate against the reported edges so that rounding cannot put a value outside its bin.
    estimated_bin = F.least(
        F.floor(F.try_divide((value - low) * bins, high - low)), F.lit(bins - 1)
    )
    bin_number = (
        estimated_bin
        + (value >= bin_edge(estimated_bin)).cast("int")
        + (value >= bin_edge(estimated_bin + 1)).cast("int")
    )
    counts = (
        scoped_costs.join(F.broadcast(ranges), "scope")
        .groupBy("scope", F.least(bin_number, F.lit(bins)).cast("int").alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return lookup(all_bins, counts, ["scope", "bin"]).select(
        "scope",
        "bin",
        bin_edge(F.col("bin") - 1).alias("lower_edge"),
        bin_edge(F.col("bin")).alias("upper_edge"),
        F.zeroifnull("count").alias("vehicles"),
    )


def vehicle_costs(assets: DataFrame, ledger: DataFrame, *columns: str) -> DataFrame:
    """Return every fleet vehicle with the given asset columns and its total maintenance ``cost`` (0 if none)."""
    cost_by_raw_plate = ledger.groupBy("vehicle_plate").agg(
        F.sum("final_price").alias("cost")
    )
    cost_by_plate_key = cost_by_raw_plate.groupBy(
        plate_key("vehicle_plate").alias("plate_key")
    ).agg(sum_money("cost").alias("cost"))
    return (
        deduplicate_vehicles(assets, *columns)
        .join(cost_by_plate_key, "plate_key", "left")
        .withColumn("cost", F.zeroifnull("cost"))
    )


def fleet_by_status(assets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the vehicle count, fleet share and mean cost per status, plus a grand total row with a null status."""
    per_status = (
        vehicle_costs(assets, ledger, "status")
        .groupBy(F.ifnull("status", F.lit("Unknown")).alias("status"))
        .agg(F.count("*").alias("vehicles"), sum_money("cost").alias("cost"))
    )
    fleet_total = per_status.agg(
        F.zeroifnull(F.sum("vehicles")).alias("vehicles"),
        sum_money("cost").alias("cost"),
    )
    return union_by_name([per_status, fleet_total]).select(
        "status",
        "vehicles",
        # The unpartitioned window has only one row per status, and its maximum is the fleet total.
        F.try_divide("vehicles", F.max("vehicles").over(Window.partitionBy())).alias(
            "share"
        ),
        F.try_divide(F.col("cost").cast("double"), "vehicles").alias("mean_cost"),
    )


def cost_by_model(assets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the exact five-number summary of cost per vehicle for each bike model."""
    model = F.ifnull(F.upper("bike_type"), F.lit(UNKNOWN))
    costs = materialize(
        vehicle_costs(assets, ledger, "bike_type").withColumn("bike_type", model)
    )
    quantiles = {
        "min_cost": 0,
        "q1_cost": 0.25,
        "median_cost": 0.5,
        "q3_cost": 0.75,
        "max_cost": 1,
    }
    return exact_quantiles(
        costs, ["bike_type"], "cost", ["plate_key"], **quantiles
    ).withColumnRenamed("count", "vehicles")


def monthly_by_workshop(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate volume and spend by month and workshop category, with each category's share of monthly spend."""
    category = location_category("service_location_name", settings.sites)
    monthly_stats = (
        ledger.filter(F.isnotnull("created_at"))
        .groupBy(
            truncate_to_month("created_at").alias("month"),
            category.alias("location_category"),
        )
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct("vehicle_plate").alias("vehicles"),
            sum_money("final_price").alias("charged"),
        )
    )
    monthly_total = F.sum("charged").over(Window.partitionBy("month"))
    return monthly_stats.withColumn(
        "share",
        F.try_divide(F.col("charged").cast("double"), monthly_total.cast("double")),
    )


def _histogram_scopes(costs: DataFrame, top: int) -> dict[str, DataFrame]:
    all_costs = materialize(costs.select(*_VEHICLE_KEY, "cost_per_km"))
    return {
        "all": all_costs,
        f"top{top}": all_costs.orderBy(F.desc("cost_per_km"), *_VEHICLE_KEY).limit(top),
    }
