"""Daily mileage per customer type and bike model, estimated from consecutive odometer readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import UNKNOWN
from fleetspark.functions.times import (
    MICROS_PER_DAY,
    km_driven,
    km_remainder,
    micros_between,
)
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import previous_row
from fleetspark.plans.odometer import vin_history_order

SEGMENT_COLUMNS = ("customer_type", "bike_type")


def build_reading_intervals(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ``days`` and ``km`` between consecutive odometer readings.

    Intervals shorter than a day or outside the configured daily mileage range are dropped.
    """
    mileage = settings.mileage
    readings = visits.filter(
        F.isnotnull("vehicle_vin") & F.isnotnull("created_at") & (F.col("odometer") > 0)
    )
    pairs = vin_history_order(readings).scan(
        readings, before=previous_row("created_at", "odometer")
    )
    km = F.col("odometer") - F.col("before.odometer")
    micros = F.col("micros")
    min_km = km_driven(mileage.lowest, micros) + (
        km_remainder(mileage.lowest, micros) > 0
    ).cast("int")
    return (
        pairs.withColumn("micros", micros_between("before.created_at", "created_at"))
        .filter(
            (micros >= MICROS_PER_DAY)
            & km.between(min_km, km_driven(mileage.highest, micros))
        )
        .select(
            *(
                F.ifnull(F.upper(name), F.lit(UNKNOWN)).alias(name)
                for name in SEGMENT_COLUMNS
            ),
            (micros / MICROS_PER_DAY).alias("days"),
            km.alias("km"),
        )
    )


def fit_rates(visits: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit a least-squares ``km_per_day`` per segment and report the MAE of the fitted and default rates."""
    intervals = materialize(build_reading_intervals(visits, settings))
    km = F.col("km")
    days = F.col("days")
    rates = materialize(
        intervals.groupBy(*SEGMENT_COLUMNS).agg(
            (F.sum(km * days) / F.sum(days * days)).alias("km_per_day")
        )
    )
    rate_by_metric = {
        "mae_km": F.col("km_per_day"),
        "default_mae_km": F.lit(settings.mileage.assumed),
    }
    return (
        lookup(intervals, rates, SEGMENT_COLUMNS)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("pairs"),
            F.max("km_per_day").alias("km_per_day"),
            *(
                F.round(F.avg(F.abs(km - rate * days)), 3).alias(name)
                for name, rate in rate_by_metric.items()
            ),
        )
    )
