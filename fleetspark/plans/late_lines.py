"""Merge late-arriving order lines into a ledger, recomputing only the rows they can affect.

Detail filling, deduplication, counters and coverage are all scoped to a plate, and nearly always propagate
only forward in time. Each vehicle is therefore reopened from the month of its earliest incoming line. Its
closed months contribute only aggregates: the last known details and the unit counts so far.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import any_of
from fleetspark.functions.times import truncate_to_month, timestamp_literal
from fleetspark.operators.keyed import lookup, union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.plans import ledger, lines
from fleetspark.plans.lines import LINE_ID, OWN_DETAIL_COLUMNS

# Recomputed units overwrite the stored units that have the same values in these columns.
VEHICLE_MONTH_KEY = ("vehicle_plate", "month")

_PLATE_KEY = ["vehicle_plate"]


def last_details(received: DataFrame) -> DataFrame:
    """Return the lines that hold the latest value of each detail column per vehicle and month."""
    return lines.get_latest_detail_lines(received, _line_month())


def monthly_counts(units: DataFrame) -> DataFrame:
    """Count ``units`` per vehicle, month, SKU and year cycle."""
    aggregations = F.count("*").alias("units"), F.max("created_at").alias("created_at")
    return units.groupBy(*VEHICLE_MONTH_KEY, "sku", "year_cycle").agg(*aggregations)


def find_reopened_vehicles(incoming_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return each incoming plate with the month to recompute from (``since``) and its last known details before then.

    Details are also backfilled to lines with no earlier value, so a vehicle is fully recomputed if an incoming
    line supplies a detail that its closed months lack. In both cases, ``first_open`` is the first month to
    recompute. ``details_df`` must include the ``last_details`` of these vehicles' earlier lines.
    """
    has_detail_flags = [
        F.bool_or(F.isnotnull(name)).alias(f"offers_{name}")
        for name in OWN_DETAIL_COLUMNS
    ]
    start_months_df = materialize(
        incoming_df.groupBy(_PLATE_KEY).agg(
            F.min(_line_month()).alias("since"), *has_detail_flags
        )
    )
    sort_key = F.struct("created_at", *LINE_ID)
    last_known = [
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in OWN_DETAIL_COLUMNS
    ]
    closed_months = (
        _join_reopened(details_df, start_months_df)
        .filter(~_is_in_reopened_month())
        .groupBy(_PLATE_KEY)
    )
    closed_months = closed_months.agg(
        F.struct(*last_known).alias("known"), F.min(_line_month()).alias("oldest")
    )

    needs_backfill = any_of(
        F.col(f"offers_{name}") & F.isnull(f"known.{name}")
        for name in OWN_DETAIL_COLUMNS
    )
    is_incremental = F.isnotnull("known") & ~needs_backfill
    first_open = F.when(is_incremental, F.col("since")).otherwise(
        F.least("oldest", "since")
    )
    return lookup(start_months_df, closed_months, _PLATE_KEY, nulls_match=True).select(
        *_PLATE_KEY,
        F.when(is_incremental, F.col("since")).alias("since"),
        first_open.alias("first_open"),
        "known.*",
    )


def recompute_units(
    reopened_df: DataFrame,
    received: DataFrame,
    counts_df: DataFrame | None,
    catalog_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the units of the reopened months, with the same result as a full rebuild.

    ``received`` must include the lines of those months, and ``counts_df`` the ``monthly_counts`` of earlier months.
    """
    open_lines_df = _join_reopened(received, reopened_df).filter(
        _is_in_reopened_month() & ~lines.is_test_plate(settings)
    )
    # One synthetic line per vehicle seeds the forward fill with the details known before the reopened months.
    seed_lines_df = reopened_df.filter(F.isnotnull("since")).withColumn(
        "created_at", timestamp_literal(datetime.min)
    )
    history_order = lines.line_history_order(received)
    seeded_df = history_order.partition(union_by_name([open_lines_df, seed_lines_df]))
    filled_df = lines.fill_details(
        seeded_df, history_order, lines.from_older_columns, settings
    ).filter(F.isnotnull("row_id"))

    counted_df = ledger.count_lines(filled_df, history_order, settings)
    if counts_df is not None:
        counted_df = ledger.offset_counters(
            counted_df,
            _join_reopened(counts_df, reopened_df).filter(~_is_in_reopened_month()),
        )
    return ledger.build_units_with_coverage(
        counted_df, catalog_df, settings
    ).withColumn("month", truncate_to_month("created_at"))


def _line_month() -> Column:
    """Return the line's month, or ``date.max`` for a null timestamp so that it sorts last."""
    return F.ifnull(truncate_to_month("created_at"), F.lit(date.max))


def _join_reopened(df: DataFrame, reopened_df: DataFrame) -> DataFrame:
    return lookup(
        df,
        reopened_df.select(*_PLATE_KEY, "since"),
        _PLATE_KEY,
        "inner",
        nulls_match=True,
    )


def _is_in_reopened_month() -> Column:
    return F.isnull("since") | (_line_month() >= F.col("since"))
