"""Resolve submissions to vehicles by exact plate match, fuzzy plate match, or the rider's most frequent vehicle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.plates import MAX_PLATE_LENGTH
from fleetspark.operators.keyed import (
    first_per_key,
    lookup,
    most_frequent,
    union_by_name,
)
from fleetspark.operators.lineage import materialize, materialize_all
from fleetspark.operators.ordered import KeyedOrder
from fleetspark.operators.similarity import to_exact_fraction, with_deletion_variants
from fleetspark.plans.assets import get_known_plates

EXACT = "exact"
FUZZY = "fuzzy"
BY_CUSTOMER = "customer"
PRIVATE = "b2c"
MISSING_TIME = "Missing Timestamp"
UNKNOWN_PLATE = "Invalid/Unknown License Plate"

# Shorter plates are too ambiguous for fuzzy matching.
MIN_CORRECTABLE_LENGTH = 4

_PLATE_COLUMN = "vehicle_license_plate"


def is_private_rider() -> Column:
    """Return a predicate for B2C customers, whose bikes are not fleet assets and may have unknown plates."""
    return F.lower("driver_category").contains("b2c").eqNullSafe(True)


def correct_plates(
    plates_df: DataFrame, known_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each distinct unknown ``plate`` to the most similar known plate that meets the threshold.

    Similarity is twice the length of the longest common subsequence divided by the sum of both lengths.
    Both sides are exploded into the subsequences that can meet the threshold, which serve as the join key.
    Known plates with the same subsequence and length score equally, so they are deduplicated before the join.
    """
    threshold = to_exact_fraction(settings.matching.plate)
    max_deletions = MAX_PLATE_LENGTH - math.ceil(
        threshold * (2 * MAX_PLATE_LENGTH - 1) / 2
    )
    variants_df = with_deletion_variants(
        plates_df.filter(F.length("plate") >= MIN_CORRECTABLE_LENGTH),
        "plate",
        max_deletions,
    )
    reference_df = known_df.select(
        "known_plate", "listed_at", F.length("known_plate").alias("known_length")
    )
    reference_df = first_per_key(
        with_deletion_variants(reference_df, "known_plate", max_deletions),
        ["variant", "known_length"],
        ["listed_at"],
    )

    matched_length = 2 * F.length("variant")
    total_length = F.length("plate") + F.col("known_length")
    # Force a sort-merge join: Spark's size estimates ignore the explode, so neither side is safe to broadcast.
    candidates_df = (
        variants_df.join(reference_df.hint("merge"), "variant")
        .filter(F.abs(F.length("plate") - F.col("known_length")) <= 1)
        .filter(
            matched_length * threshold.denominator >= total_length * threshold.numerator
        )
        .select(
            "plate",
            "known_plate",
            "listed_at",
            (matched_length / total_length).alias("similarity"),
        )
    )
    return first_per_key(
        candidates_df, ["plate"], [-F.col("similarity"), "listed_at"]
    ).drop("listed_at")


def suggest_plate_corrections(
    submitted_df: DataFrame, assets_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each unknown submitted ``plate`` with its submission count and best-matching vehicle, if any."""
    counts_df = submitted_df.groupBy("plate").agg(F.count("*").alias("submissions"))
    known_df, plates_df = materialize_all(get_known_plates(assets_df), counts_df)
    unknown_df = _unknown(plates_df, known_df).filter(
        F.length("plate") >= MIN_CORRECTABLE_LENGTH
    )
    matches_df = lookup(
        correct_plates(unknown_df.select("plate"), known_df, settings),
        known_df,
        ["known_plate"],
    )
    return lookup(unknown_df, matches_df, ["plate"]).select(
        "plate",
        "submissions",
        F.col("known_plate").alias("matched_plate"),
        "vehicle_vin",
        "similarity",
    )


def build_rider_profiles(visits_df: DataFrame) -> DataFrame:
    """Return the ``visits`` count and most frequent plate and category per customer. The smallest value wins ties."""
    customer_visits_df = visits_df.filter(F.isnotnull("customer_name"))
    profiles_df = most_frequent(
        customer_visits_df,
        ["customer_name"],
        usual_plate=_PLATE_COLUMN,
        usual_category="driver_category",
    )
    return profiles_df.withColumnRenamed("count", "visits")


def resolve_vehicles(
    submissions_df: DataFrame,
    assets_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the match ``outcome``, an ``accepted`` flag and the vehicle attributes to each submission.

    The input is scanned several times, so it should be materialized. Only the few rows with an unmatched
    plate are shuffled, to look up the plate's other visits and the rider's history. A row matched by rider
    gets that rider's most frequent vehicle and, if its own category is null, their most frequent category.
    """
    known_df = materialize(get_known_plates(assets_df))
    visit_time = F.coalesce("created_at", "completed_at")
    timestamped_df = submissions_df.withColumn("_visit_time", visit_time).filter(
        visit_time.isNotNull()
    )
    missing_time_df = submissions_df.filter(visit_time.isNull()).withColumn(
        "outcome", F.lit(MISSING_TIME)
    )

    unknown_df = _unknown(
        timestamped_df.select(F.col(_PLATE_COLUMN).alias("plate")).distinct(), known_df
    )
    fuzzy_df = lookup(
        correct_plates(unknown_df, known_df, settings).drop("similarity"),
        known_df,
        ["known_plate"],
    )
    exact_df = known_df.withColumns(
        {"plate": F.col("known_plate"), "outcome": F.lit(EXACT)}
    )
    plate_mapping_df = union_by_name(
        [exact_df, materialize(fuzzy_df).withColumn("outcome", F.lit(FUZZY))]
    )
    matched_df = lookup(
        timestamped_df, plate_mapping_df, {"plate": F.col(_PLATE_COLUMN)}, "inner"
    )
    unmatched_df = lookup(
        timestamped_df, plate_mapping_df, {"plate": F.col(_PLATE_COLUMN)}, "left_anti"
    )

    profiles_df = build_rider_profiles(
        matched_df.withColumn(_PLATE_COLUMN, F.col("known_plate"))
    ).drop("visits")
    profiles_df = lookup(
        profiles_df.withColumnRenamed("usual_plate", "known_plate"),
        known_df,
        ["known_plate"],
    )
    outcome = (
        F.when(F.isnotnull("known_plate"), BY_CUSTOMER)
        .when(is_private_rider(), PRIVATE)
        .otherwise(UNKNOWN_PLATE)
    )
    fallback_df = (
        KeyedOrder(unmatched_df, [_PLATE_COLUMN], ["_visit_time"], ["row_id"])
        .fill(
            unmatched_df.withColumn("_own", F.col("driver_category")),
            ["driver_category"],
        )
        .transform(lookup, profiles_df, ["customer_name"])
        .withColumns(
            {
                "outcome": outcome,
                "driver_category": F.coalesce("_own", "usual_category"),
            }
        )
    )
    resolved_columns = {
        _PLATE_COLUMN: F.coalesce("known_plate", _PLATE_COLUMN),
        "accepted": ~F.col("outcome").isin(MISSING_TIME, UNKNOWN_PLATE),
    }
    resolved_df = union_by_name([matched_df, fallback_df, missing_time_df]).withColumns(
        resolved_columns
    )
    return resolved_df.drop(
        "known_plate", "listed_at", "_visit_time", "_own", "usual_category"
    )


def validate_submissions(submissions_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Validate each row independently, for streaming. Add ``event_at``, ``vehicle_vin`` and ``reject_reason``."""
    event_at = F.coalesce("created_at", "completed_at")
    is_unknown_plate = F.isnull("vehicle_vin") & ~is_private_rider()
    reject_reason = F.when(event_at.isNull(), MISSING_TIME).when(
        is_unknown_plate, UNKNOWN_PLATE
    )
    enriched_df = lookup(
        submissions_df,
        known_df.select("known_plate", "vehicle_vin"),
        {"known_plate": F.col(_PLATE_COLUMN)},
    )
    return enriched_df.withColumns(
        {"event_at": event_at, "reject_reason": reject_reason}
    )


def _unknown(plates_df: DataFrame, known_df: DataFrame) -> DataFrame:
    return lookup(
        plates_df,
        known_df.select("known_plate"),
        {"known_plate": F.col("plate")},
        "left_anti",
    )
