"""Strict odometer repair that produces strictly increasing readings, capped at the maximum daily mileage.

The default repair allows a decrease when the lower reading is more plausible. Wear and cost models
need a monotonic series, even if that means overriding more readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, MileageConfig, Settings
from fleetspark.functions.times import MICROS_PER_DAY, km_driven, micros_between
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import KeyedOrder, group_first, last_non_null_before
from fleetspark.operators.recurrence import RecurrenceStep, compute_recurrence
from fleetspark.plans.odometer import (
    build_flagged_history,
    estimated_gain,
    flag_outliers,
    restrict_repairs_to_history,
    vin_history_order,
)

# The first reading is treated as a typo if it exceeds this multiple of the median of the next few readings.
FIRST_READING_TOLERANCE = 1.5
REFERENCE_READING_COUNT = 3


def repair_strictly(
    visits: DataFrame, assets: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``odometer_clean`` and ``repair``, which names the last of four steps that changed the reading.

    1. ``opening``: a missing first reading is estimated from the vehicle's age, and one far above the next
       readings is extrapolated backwards from them.
    2. ``imputed``: missing, anomalous and outlier readings are replaced with the previous value plus the
       assumed mileage, unless they are jumps towards the expected mileage.
    3. ``raised``: readings that still do not increase are estimated in the same way.
    4. ``capped``: increases are capped at the maximum daily mileage.

    Every visit with a timestamp therefore reads at least one kilometre more than the previous one. Visits
    with the same timestamp are treated as one day apart.
    """
    mileage = settings.mileage
    history = vin_history_order(visits)
    enriched = lookup(
        flag_outliers(visits).drop("q1", "q3"),
        _get_reference_readings(visits),
        ["vehicle_vin"],
    )
    # Each scan reads a hot key's rows twice, so materialize to avoid re-ranking its readings every time.
    flagged = build_flagged_history(
        materialize(enriched) if history.has_hot_keys else enriched,
        assets,
        history,
        settings,
    )
    with_impute_flag = flagged.withColumn(
        "needs_impute", F.col("needs_impute") | F.isnotnull("side")
    )
    prepared = _with_expected_mileage(
        _with_validated_first_reading(with_impute_flag, mileage), history, mileage
    )

    elapsed = F.when(F.col("delta_micros") > 0, F.col("delta_micros")).otherwise(
        MICROS_PER_DAY
    )
    max_gain = F.greatest(km_driven(mileage.highest, elapsed), F.lit(1))
    reading = F.col("_opened")
    expected_km = F.col("_benchmark")
    is_plausible = reading > expected_km / 2
    reflection = expected_km * 2 - reading
    impute_step = RecurrenceStep(
        reading=reading,
        gain=estimated_gain(elapsed, mileage, "impute")[0],
        take_below=F.when(
            is_plausible, F.least(reading - max_gain, F.ceil(reflection))
        ),
        take_above=F.when(~F.col("needs_impute"), -1).when(
            is_plausible, F.greatest(reading, F.floor(reflection))
        ),
    )
    raise_step = RecurrenceStep(
        reading=F.col("_imputed"),
        gain=F.greatest(estimated_gain(elapsed, mileage, "raise")[0], F.lit(1)),
        take_below=F.col("_imputed"),
    )
    cap_step = RecurrenceStep(
        reading=F.col("_raised"),
        gain=max_gain,
        take_above=F.col("_raised") - max_gain - 1,
    )
    steps = {"_imputed": impute_step, "_raised": raise_step, "odometer_clean": cap_step}
    repaired = restrict_repairs_to_history(
        compute_recurrence(prepared, history, ["delta_micros"], **steps)
    )

    repair_type = (
        F.when(F.equal_null("odometer_clean", "reading"), None)
        .when(F.col("odometer_clean") != F.col("_raised"), "capped")
        .when(F.col("_raised") != F.col("_imputed"), "raised")
        .when(F.col("_opens"), "opening")
        .otherwise("imputed")
    )
    return repaired.withColumn("repair", repair_type).drop(
        "_opens", "_opened", "_benchmark", "_imputed", "_raised"
    )


def _get_reference_readings(visits: DataFrame) -> DataFrame:
    """Return the ``_median`` and the earliest (``_nearest``) of the positive readings just after a vehicle's first.

    Vehicles with fewer than two such readings are omitted. Spark keeps only each task's earliest visits
    per vehicle before the shuffle, so hot keys do not need to be sliced.
    """
    valid_visits = visits.dropna(subset=["vehicle_vin", "created_at"])
    visit_number = F.row_number().over(
        Window.partitionBy("vehicle_vin").orderBy("created_at", "row_id")
    )
    earliest_visits = valid_visits.withColumn("visit", visit_number).filter(
        F.col("visit") <= REFERENCE_READING_COUNT + 1
    )
    by_vehicle = earliest_visits.filter("visit > 1 AND odometer > 0").groupBy(
        "vehicle_vin"
    )
    nearest = F.min_by(F.struct("odometer", "created_at"), "visit").alias("_nearest")
    reference_stats = by_vehicle.agg(
        F.count("*").alias("count"), F.median("odometer").alias("_median"), nearest
    )
    return reference_stats.filter("count >= 2").drop("count")


def _with_validated_first_reading(
    visits: DataFrame, mileage: MileageConfig
) -> DataFrame:
    """Add ``_opened``: the reading, validated and imputed on each vehicle's first visit (flagged by ``_opens``)."""
    reading = F.col("reading")
    is_first = F.col("is_first")
    nearest = F.col("_nearest")
    micros_to_nearest = micros_between("created_at", nearest.created_at)
    extrapolated = F.greatest(
        nearest.odometer - estimated_gain(micros_to_nearest, mileage, "work back")[0],
        F.lit(0),
    )
    age_estimate = estimated_gain(F.col("age_micros"), mileage, "opening")[0]
    initial_estimate = F.when(F.ifnull(reading, F.lit(0)) == 0, age_estimate).when(
        (reading > F.col("_median") * FIRST_READING_TOLERANCE)
        & (micros_to_nearest > 0),
        extrapolated,
    )
    validated_reading = F.coalesce(F.when(is_first, initial_estimate), reading)
    return visits.withColumns({"_opens": is_first, "_opened": validated_reading}).drop(
        "_median", "_nearest"
    )


def _with_expected_mileage(
    visits: DataFrame, history: KeyedOrder, mileage: MileageConfig
) -> DataFrame:
    """Add ``_benchmark``, the expected mileage at each visit.

    It is estimated from the vehicle's age, falling back to its first reading, and then to its observed
    mileage rate between its first and latest unflagged readings.
    """
    point = F.struct(F.col("_opened").alias("km"), "created_at")
    is_positive = F.col("_opened") > 0
    valid_point = F.when(is_positive & ~F.col("needs_impute"), point)
    with_anchors = history.scan(
        visits,
        _origin=group_first(F.when(is_positive & F.col("_opens"), point)),
        _first_sound=group_first(valid_point),
        _last_sound=last_non_null_before(valid_point),
    )

    origin = F.col("_origin")
    first_valid = F.col("_first_sound")
    last_valid = F.col("_last_sound")
    assumed_rate = mileage.assumed / MICROS_PER_DAY
    observed_rate = F.try_divide(
        last_valid.km - first_valid.km,
        micros_between(first_valid.created_at, last_valid.created_at),
    )
    expected_km = F.coalesce(
        F.col("age_micros") * assumed_rate,
        origin.km + micros_between(origin.created_at, "created_at") * assumed_rate,
        last_valid.km
        + micros_between(last_valid.created_at, "created_at") * observed_rate,
    )
    return with_anchors.withColumn("_benchmark", expected_km).drop(
        "_origin", "_first_sound", "_last_sound"
    )
