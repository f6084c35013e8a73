"""Streaming counts of part replacements against yearly service package quotas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.labels import PACKAGE_SERVICE
from fleetspark.operators.keyed import lookup, union_by_name
from fleetspark.plans.catalog import with_warranty_terms
from fleetspark.plans.warranty import VEHICLE_SKU_KEY, is_countable, with_age
from fleetspark.sources.layouts import by_hash
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

QUOTA_USAGE = "quota_usage"


def accumulate_quota_usage(
    units_df: DataFrame,
    existing_df: DataFrame | None,
    assets_df: DataFrame,
    catalog_df: DataFrame,
) -> DataFrame:
    """Add new units to existing quota usage, returning all years for each affected vehicle and service package SKU."""
    has_quota = (F.upper("warranty_type") == PACKAGE_SERVICE) & (
        F.col("limit_per_year") > 0
    )
    new_usage_df = with_age(
        with_warranty_terms(units_df, catalog_df).filter(has_quota & is_countable()),
        assets_df,
    ).select(
        *VEHICLE_SKU_KEY,
        "year_cycle",
        "limit_per_year",
        F.lit(1).alias("yearly_units"),
        F.col("created_at").alias("last_fitted_at"),
    )
    affected_keys_df = units_df.select(*VEHICLE_SKU_KEY).distinct()
    matched_dfs = (
        []
        if existing_df is None
        else [
            lookup(
                existing_df.select(new_usage_df.columns),
                affected_keys_df,
                VEHICLE_SKU_KEY,
                "left_semi",
            )
        ]
    )
    yearly_usage_df = (
        union_by_name([new_usage_df, *matched_dfs])
        .groupBy(*VEHICLE_SKU_KEY, "year_cycle")
        .agg(
            F.sum("yearly_units").alias("yearly_units"),
            F.max("limit_per_year").alias("limit_per_year"),
            F.max("last_fitted_at").alias("last_fitted_at"),
        )
    )
    return yearly_usage_df.select(
        *VEHICLE_SKU_KEY,
        "year_cycle",
        "yearly_units",
        # Each window partition has only one row per year of the vehicle's life.
        F.sum("yearly_units")
        .over(Window.partitionBy(*VEHICLE_SKU_KEY))
        .alias("total_units"),
        "limit_per_year",
        (F.col("limit_per_year") - F.col("yearly_units")).alias("remaining"),
        "last_fitted_at",
    )


def start_quota_usage(warehouse: Warehouse, landing: LandingZone) -> StreamingQuery:
    """Add each batch of ledger units to the quota table, reading and rewriting only the affected partitions."""
    table = warehouse.table(QUOTA_USAGE, by_hash(*VEHICLE_SKU_KEY))
    assets_df = warehouse.read("assets")
    catalog_df = warehouse.read("part_catalog")
    units_df = landing.stream(warehouse.spark, "part_logs").select(
        *VEHICLE_SKU_KEY, "created_at", "delivery_date"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(table):
            table.upsert(
                accumulate_quota_usage(
                    batch_df, table.read_around(batch_df), assets_df, catalog_df
                ),
                VEHICLE_SKU_KEY,
                batch,
            )

    return start(warehouse, QUOTA_USAGE, landing, units_df, write_batch)
