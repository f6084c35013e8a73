"""Fleet-level queries for costs, availability, registrations and roadside calls."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.plans import assets, costs, roadside
from fleetspark.plans.history import UNFILTERED, HistoryFilter
from fleetspark.queries.inputs import (
    DataSource,
    read_filtered_units,
    read_table,
    read_tables,
)


def cost_per_km(
    spark: SparkSession,
    data: DataSource,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each vehicle's parts cost per kilometre. Use ``criteria`` to filter by period or plate."""
    return costs.cost_per_km(read_filtered_units(spark, data, criteria, settings))


def top_cost_vehicles(
    spark: SparkSession,
    data: DataSource,
    top: int = 100,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the vehicles with the highest parts cost per kilometre."""
    return costs.top_by_cost_per_km(cost_per_km(spark, data, criteria, settings), top)


def cost_per_km_summary(
    spark: SparkSession,
    data: DataSource,
    top: int = 100,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute mean, median and maximum cost per kilometre for the fleet and for its highest-cost vehicles."""
    return costs.summary(cost_per_km(spark, data, criteria, settings), top)


def cost_per_km_histogram(
    spark: SparkSession,
    data: DataSource,
    bins: int = 30,
    top: int = 100,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute histograms of cost per kilometre for the fleet and for its highest-cost vehicles."""
    return costs.cost_histogram(cost_per_km(spark, data, criteria, settings), bins, top)


def fleet_kpis(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute fleet size, the share of vehicles in each status and their mean maintenance cost."""
    return costs.fleet_by_status(*read_tables(spark, data, "assets", "part_logs"))


def fleet_cost_distribution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute box plot statistics of maintenance cost per vehicle, grouped by model."""
    return costs.cost_by_model(*read_tables(spark, data, "assets", "part_logs"))


def workshop_monthly_cost(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate monthly volume and spend for in-house, partner-hub and external workshops."""
    return costs.monthly_by_workshop(read_table(spark, data, "part_logs"), settings)


def vehicle_identity_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Group registrations linked by shared plates, VINs or engine numbers."""
    return assets.build_identity_groups(read_table(spark, data, "assets"))


def roadside_kpis(
    spark: SparkSession, data: DataSource, target_minutes: int = roadside.TARGET_MINUTES
) -> DataFrame:
    """Report daily roadside incidents, response time against the target, and rating."""
    return roadside.daily_report(
        read_table(spark, data, "roadside_calls"), target_minutes
    )
