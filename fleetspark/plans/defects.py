"""Detect delivery batches with unusually high age-adjusted part replacement rates.

Older bikes need more spare parts, so raw rates would be biased against the oldest batches. Each batch is instead
compared with an expected count, based on the rates for all vehicles of the same model and age in months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.labels import UNKNOWN
from fleetspark.functions.plates import plate_key
from fleetspark.functions.text import ColumnOrName
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize_all
from fleetspark.plans.assets import deduplicate_vehicles
from fleetspark.plans.history import Period

BATCH_KEY = ("bike_type", "delivery_quarter")

_PEER_GROUP_KEY = ("bike_type", "age")


def detect_defect_signals(
    ledger: DataFrame,
    assets: DataFrame,
    period: Period,
    min_cases: int = 3,
    deviations: float = 3,
) -> DataFrame:
    """Return observed ``cases``, ``expected`` cases and ``flagged`` per batch and SKU over the period's months.

    A case is a distinct vehicle, month and SKU, so a job booked twice counts once. A batch is flagged if it has
    at least ``min_cases`` cases and exceeds the expected count by more than ``deviations`` Poisson standard deviations.
    Vehicles without a parseable delivery date and parts fitted before the delivery month are excluded.
    """
    if period.first is None or period.last is None:
        raise ValueError("vehicle months are counted over a period with both ends")
    first_month = _month_number(F.lit(period.first))
    last_month = _month_number(F.lit(period.last))
    delivery_month = F.col("delivered")
    month = F.col("month")
    fleet = deduplicate_vehicles(assets, "bike_type", "delivery_date").select(
        "plate_key",
        F.ifnull(F.upper("bike_type"), F.lit(UNKNOWN)).alias("bike_type"),
        F.trunc("delivery_date", "quarter").alias("delivery_quarter"),
        _month_number("delivery_date").alias("delivered"),
    )
    fleet = fleet.filter(delivery_month <= last_month)

    # Keep row counts low: aggregate vehicles before exploding by month, and deduplicate replacements before the join.
    ages = F.explode(
        F.sequence(
            F.greatest(first_month - delivery_month, F.lit(0)),
            last_month - delivery_month,
        )
    ).alias("age")
    cohorts = (
        fleet.groupBy(*BATCH_KEY, "delivered").count().select(*BATCH_KEY, "count", ages)
    )
    replacements = ledger.select(
        plate_key("vehicle_plate").alias("plate_key"),
        _month_number("created_at"),
        "sku",
    )
    replacements = (
        replacements.filter(month.between(first_month, last_month)).dropna().distinct()
    )
    matched = lookup(replacements, fleet, ["plate_key"], "inner").filter(
        month >= delivery_month
    )
    exposure, cases = materialize_all(
        cohorts.groupBy(*BATCH_KEY, "age").agg(F.sum("count").alias("vehicle_months")),
        matched.groupBy(*BATCH_KEY, (month - delivery_month).alias("age"), "sku").agg(
            F.count("*").alias("cases")
        ),
    )

    def sum_last_column(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(df.columns[-1]).alias(df.columns[-1]))

    rate = (F.col("cases") / F.col("vehicle_months")).alias("rate")
    baseline_rates = lookup(
        sum_last_column(cases, *_PEER_GROUP_KEY, "sku"),
        sum_last_column(exposure, *_PEER_GROUP_KEY),
        _PEER_GROUP_KEY,
    ).select(*_PEER_GROUP_KEY, "sku", rate)
    expected_by_age = exposure.join(baseline_rates, list(_PEER_GROUP_KEY)).withColumn(
        "expected", F.col("vehicle_months") * F.col("rate")
    )
    observed_by_batch = lookup(
        sum_last_column(cases, *BATCH_KEY, "sku"),
        sum_last_column(exposure, *BATCH_KEY),
        BATCH_KEY,
    )
    signals = lookup(
        observed_by_batch,
        sum_last_column(expected_by_age, *BATCH_KEY, "sku"),
        [*BATCH_KEY, "sku"],
    )

    observed = F.col("cases")
    expected = F.col("expected")
    is_flagged = (observed >= min_cases) & (
        F.round((observed - expected) / F.sqrt(expected), 6) > deviations
    )
    return signals.select(
        *BATCH_KEY,
        "sku",
        "vehicle_months",
        observed,
        expected,
        (observed / expected).alias("ratio"),
        is_flagged.alias("flagged")
    )


def _month_number(timestamp: ColumnOrName) -> Column:
    return (F.year(timestamp) * 12 + F.month(timestamp)).alias("month")
