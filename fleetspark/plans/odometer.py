"""Validate and repair the odometer readings of work orders.

The input is always visits with a ``row_id``, a ``created_at``, an ``odometer``, and a cleaned
``vehicle_vin`` or ``vehicle_license_plate``. Rows with a null key are not part of any vehicle's history.
Thresholds are compared in whole microseconds and kilometres to avoid floating-point error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, MileageConfig, Settings
from fleetspark.functions.draws import seeded_uniform
from fleetspark.functions.text import extract_group, case_when
from fleetspark.functions.times import (
    MICROS_PER_DAY,
    km_driven,
    km_remainder,
    micros_between,
    elapsed_days,
)
from fleetspark.operators.keyed import lookup
from fleetspark.operators.ordered import (
    KeyedOrder,
    max_before,
    last_known,
    previous_row,
    time_order,
)
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.recurrence import RecurrenceStep, compute_recurrence
from fleetspark.plans.assets import get_delivery_dates, with_asset_columns

# Visits with the same timestamp are treated as a hundredth of a day apart.
SAME_INSTANT_MICROS = MICROS_PER_DAY // 100

# IQR outlier rule: the fence distance in interquartile ranges, and the minimum number of readings per vehicle.
OUTLIER_IQR_MULTIPLIER = 3
OUTLIER_MIN_READINGS = 4

# Maximum number of digits in a reading, by inclusive range of vehicle age in months.
DIGITS_BY_AGE = {(0, 12): 5, (24, 24): 6}


def vin_history_order(visits: DataFrame) -> KeyedOrder:
    return time_order(visits, ["vehicle_vin"], ["row_id"])


def valid_reading() -> Column:
    return F.when(F.col("odometer") >= 0, F.col("odometer"))


def impute_zero_readings(
    visits: DataFrame, history: KeyedOrder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute zero and null readings from the plate's last positive reading, flagging them as ``estimated``."""
    reading = F.ifnull("odometer", F.lit(0))
    anchor = F.col("_anchor")
    with_anchor = history.scan(
        visits,
        _anchor=last_known(F.when(reading > 0, F.struct("odometer", "created_at"))),
    )
    km_since_anchor = (
        elapsed_days(anchor.created_at, "created_at") * settings.mileage.zero_fill
    )
    estimate = F.when(
        history.has_key & (reading == 0), F.try_add(anchor.odometer, km_since_anchor)
    )
    imputed_columns = {
        "odometer": F.coalesce(estimate, reading),
        "estimated": estimate.isNotNull(),
    }
    return with_anchor.withColumns(imputed_columns).drop("_anchor")


def flag_anomalies(
    visits: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    history: KeyedOrder | None = None,
) -> DataFrame:
    """Flag anomalies by comparing each ``reading`` with the vehicle's previous one.

    ``is_anomaly`` flags readings that decrease or increase too fast; ``needs_impute`` also flags missing ones.
    """
    history = history or vin_history_order(visits)
    readings = visits.withColumn("reading", valid_reading())
    reading = F.col("reading")
    previous = F.when(history.has_key, F.col("_before"))
    with_deltas = history.scan(
        readings, _before=previous_row("reading", "created_at")
    ).withColumns(
        {
            "is_first": previous.isNull(),
            "delta_micros": micros_between(previous.created_at, "created_at"),
            "delta_km": reading - previous.reading,
        }
    )
    delta_km = F.col("delta_km")
    delta_days = F.col("delta_micros") / MICROS_PER_DAY
    is_too_fast = delta_km > km_driven(settings.mileage.highest, F.col("delta_micros"))
    is_anomaly = ((delta_km < 0) | is_too_fast).eqNullSafe(True)
    is_missing = reading.isNull() | ((reading == 0) & ~F.col("is_first"))
    return with_deltas.withColumns(
        {
            "delta_days": delta_days,
            "km_per_day": F.try_divide(delta_km, delta_days),
            "is_anomaly": is_anomaly,
            "needs_impute": is_anomaly | is_missing,
        }
    ).drop("_before")


def flag_outliers(visits: DataFrame) -> DataFrame:
    """Add the vehicle's quartiles and ``side``: ``low`` or ``high`` for readings outside the IQR fences, else null."""
    readings = visits.select(
        "row_id", "vehicle_vin", valid_reading().alias("reading")
    ).dropna()
    quartiles = exact_quantiles(
        readings, ["vehicle_vin"], "reading", ["row_id"], q1=0.25, q3=0.75
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    reading = valid_reading()
    usable_quartiles = quartiles.filter(
        (F.col("count") >= OUTLIER_MIN_READINGS) & (q3 > q1)
    ).drop("count")
    margin = (q3 - q1) * OUTLIER_IQR_MULTIPLIER
    side = F.when(q1 - reading > margin, "low").when(reading - q3 > margin, "high")
    return lookup(visits, usable_quartiles, ["vehicle_vin"]).withColumn("side", side)


def build_flagged_history(
    visits: DataFrame, assets: DataFrame, history: KeyedOrder, settings: Settings
) -> DataFrame:
    """Add anomaly flags and ``age_micros``, which is null unless the vehicle's age is known and positive."""
    age = micros_between("delivery_date", "created_at")
    with_age = lookup(visits, get_delivery_dates(assets), ["vehicle_vin"]).withColumn(
        "age_micros", F.when(age > 0, age)
    )
    return flag_anomalies(history.partition(with_age), settings, history)


def repair(
    visits: DataFrame,
    assets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    history: KeyedOrder | None = None,
) -> DataFrame:
    """Add ``odometer_clean`` by validating each reading against the previous repaired value.

    A reading that decreases or increases too fast is accepted only if it is plausible for the vehicle's age and
    closer to the expected mileage at that age than the previous value is. Other such jumps, missing
    readings and flagged readings are replaced with the previous value plus the assumed mileage.
    """
    mileage = settings.mileage
    history = history or vin_history_order(visits)
    reading = F.col("reading")
    age = F.col("age_micros")
    elapsed = F.when(F.col("delta_micros") == 0, SAME_INSTANT_MICROS).otherwise(
        F.col("delta_micros")
    )

    # The reading is closer to the expected mileage when the previous value lies outside the interval between
    # the reading and its reflection about the expected mileage (2 * expected - reading).
    is_plausible = reading > km_driven(mileage.lowest, age)
    reflection_floor = km_driven(2 * mileage.assumed, age) - reading
    reflection_ceil = reflection_floor + (
        km_remainder(2 * mileage.assumed, age) > 0
    ).cast("int")
    min_previous_km = reading - km_driven(mileage.highest, elapsed)

    initial_estimate = F.when(
        F.col("is_first") & (F.ifnull(reading, F.lit(0)) == 0),
        _rounded_km(mileage.assumed, age),
    )
    gain, is_exact_half = estimated_gain(elapsed, mileage, "gain")
    step = RecurrenceStep(
        reading=F.coalesce(initial_estimate, reading),
        gain=gain,
        half=is_exact_half,
        take_below=F.when(is_plausible, F.least(min_previous_km, reflection_ceil)),
        take_from=F.when(
            (reading > 0) & ~F.col("is_anomaly"), F.greatest(min_previous_km, F.lit(0))
        ),
        take_above=F.when(is_plausible, F.greatest(reading, reflection_floor)),
    )
    repaired = compute_recurrence(
        build_flagged_history(visits, assets, history, settings),
        history,
        odometer_clean=step,
    )
    return restrict_repairs_to_history(repaired)


def restrict_repairs_to_history(repaired: DataFrame) -> DataFrame:
    """Restore the original ``reading`` for rows without a VIN or a timestamp, and drop the helper columns."""
    has_vin_and_time = F.isnotnull("vehicle_vin") & F.isnotnull("created_at")
    clean_reading = F.when(has_vin_and_time, F.col("odometer_clean")).otherwise(
        F.col("reading")
    )
    return repaired.withColumn("odometer_clean", clean_reading).drop(
        "is_first", "delta_micros", "age_micros"
    )


def estimated_gain(
    micros: Column, mileage: MileageConfig, salt: str
) -> tuple[Column, Column]:
    """Estimate the kilometres driven in ``micros``, returning the rounded value and an exact-half flag.

    Without jitter, an exact half is rounded down and flagged so that the caller can break the tie.
    """
    if mileage.jitter:
        factor = 1 + (2 * seeded_uniform(salt, "row_id") - 1) * mileage.jitter
        rate = F.least(
            F.greatest(factor * mileage.assumed, F.lit(mileage.lowest)),
            F.lit(mileage.highest),
        )
        return F.bround(micros / MICROS_PER_DAY * rate).cast("long"), F.lit(False)
    twice_remainder = km_remainder(mileage.assumed, micros) * 2
    rounded = km_driven(mileage.assumed, micros) + (
        twice_remainder > MICROS_PER_DAY
    ).cast("int")
    return rounded, twice_remainder == MICROS_PER_DAY


def rescale_by_age(
    visits: DataFrame,
    assets: DataFrame,
    digits_by_age: Mapping[tuple[int, int], int] = DIGITS_BY_AGE,
) -> DataFrame:
    """Round off the extra digits of readings too long for the ``vehicle_age``, flagging them as ``rescaled``.

    Such readings occur when the odometer's tenths digit is entered along with the kilometres.
    """
    age = extract_group("asset_vehicle_age", r"^[0-9]{1,4}\z", 0).cast("int")
    with_age = with_asset_columns(
        visits, assets, "vehicle_license_plate", "vehicle_age"
    ).withColumn("vehicle_age", age)
    max_digits = case_when(
        (F.col("vehicle_age").between(*age_range), digits)
        for age_range, digits in digits_by_age.items()
    )
    odometer_str = F.col("odometer").cast("string")
    rounded = F.left(odometer_str, max_digits).cast("long") + (
        F.substr(odometer_str, max_digits + 1, F.lit(1)) >= "5"
    ).cast("int")
    is_too_long = (
        (F.col("odometer") > 0) & (F.length(odometer_str) > max_digits)
    ).eqNullSafe(True)
    return with_age.withColumns(
        {
            "odometer": F.when(is_too_long, rounded).otherwise(F.col("odometer")),
            "rescaled": is_too_long,
        }
    ).drop("asset_vehicle_age")


def filter_usable_readings(visits: DataFrame) -> DataFrame:
    """Return the visits that have a VIN, a timestamp and a positive reading."""
    return (
        visits.select("row_id", "vehicle_vin", "created_at", "odometer")
        .dropna()
        .filter(F.col("odometer") > 0)
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each vehicle, breaking ties by the highest ``row_id``."""
    return (
        readings.groupBy("vehicle_vin")
        .agg(F.max(_recency_key()).alias("latest"))
        .select("vehicle_vin", "latest.*")
    )


def detect_arrival_alerts(
    arrivals: DataFrame,
    prior_readings: DataFrame | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check each reading, in arrival order, against the vehicle's latest reading so far and return any alerts.

    ``prior_readings`` is the result of ``get_latest_readings`` for everything that arrived before this batch.
    """
    arrival_order = KeyedOrder(arrivals, ["vehicle_vin"], [], ["row_id"])
    with_latest = arrival_order.scan(arrivals, latest=max_before(_recency_key()))
    if prior_readings is not None:
        prior_state = prior_readings.select(
            "vehicle_vin", _recency_key().alias("remembered")
        )
        with_latest = lookup(with_latest, prior_state, ["vehicle_vin"]).withColumn(
            "latest", F.greatest("latest", "remembered")
        )

    latest = F.col("latest")
    delta_km = F.col("odometer") - latest.odometer
    elapsed = micros_between(latest.created_at, "created_at")
    alert = (
        F.when(elapsed < 0, "late")
        .when(delta_km < 0, "backwards")
        .when(delta_km > km_driven(settings.mileage.highest, elapsed), "too_fast")
    )
    return with_latest.select(
        "row_id",
        "vehicle_vin",
        latest.row_id.alias("reference_row_id"),
        delta_km.alias("delta_km"),
        alert.alias("alert"),
    ).dropna(subset=["alert"])


def _recency_key() -> Column:
    return F.struct("created_at", "row_id", "odometer")


def _rounded_km(km_per_day: int, micros: Column) -> Column:
    """Return the kilometres driven at a daily rate, rounded half to even."""
    whole_km = km_driven(km_per_day, micros)
    twice_remainder = km_remainder(km_per_day, micros) * 2
    return whole_km + (twice_remainder + whole_km % 2 > MICROS_PER_DAY).cast("int")
