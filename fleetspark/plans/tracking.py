"""Track which ledger lines have been manually entered ("primed") in the billing system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions import labels
from fleetspark.functions.times import TIMESTAMP_TYPE, micros_between
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import KeyedOrder, previous_row, row_number
from fleetspark.plans.history import HistoryFilter, Period

LINE_KEY = ("order_number", "sku", "vehicle_plate")
STATUS_COLUMNS = (
    "is_primed",
    "primed_at",
    "primed_by",
    "notes",
    "created_at",
    "changes",
)


def apply_edits(edits: DataFrame) -> DataFrame:
    """Replay the full edit log and return the ``STATUS_COLUMNS`` for every line that has ever changed.

    Edits are applied chronologically, and those that do not change ``is_primed`` are ignored.
    """
    unique_edits = edits.dropDuplicates(["edit_id"]).withColumn(
        "is_primed", F.col("is_primed").eqNullSafe(True)
    )
    ordered_edits = KeyedOrder(edits, LINE_KEY, ["edited_at"], ["edit_id"]).scan(
        unique_edits, before=previous_row("is_primed")
    )
    changes = ordered_edits.filter(
        F.col("is_primed") != F.ifnull("before.is_primed", F.lit(False))
    )
    primed_at = F.when(F.col("is_primed"), F.col("edited_at")).alias("primed_at")
    status_struct = F.struct("is_primed", primed_at, "primed_by", "notes")
    lines = changes.groupBy(*LINE_KEY).agg(
        F.max_by(status_struct, F.struct("edited_at", "edit_id")).alias("last"),
        F.min("edited_at").alias("created_at"),
        F.count("*").alias("changes"),
    )
    return lines.select(*LINE_KEY, "last.*", "created_at", "changes")


def count_tracked_lines(status: DataFrame) -> DataFrame:
    """Count the lines that were ever primed, and how many of them are currently primed or pending."""
    is_primed = F.col("is_primed")
    return status.agg(
        F.count("*").alias("tracked"),
        F.count_if(is_primed).alias("primed"),
        F.count_if(~is_primed).alias("pending"),
    )


def rank_tracked_lines(status: DataFrame, primed_only: bool) -> DataFrame:
    """Add a ``position`` that ranks the most recently primed lines first and pending lines last."""
    sort_key = micros_between("primed_at", F.lit("1970-01-01").cast(TIMESTAMP_TYPE))
    lines = materialize(
        (status.filter("is_primed") if primed_only else status).withColumn(
            "_age", sort_key
        )
    )
    return (
        KeyedOrder(lines, [], ["_age"], LINE_KEY)
        .scan(lines, position=row_number())
        .drop("_age")
    )


def with_primed_flag(units: DataFrame, status: DataFrame) -> DataFrame:
    """Add ``is_primed`` to ledger units, defaulting to false for untracked lines."""
    return lookup(units, status.select(*LINE_KEY, "is_primed"), LINE_KEY).fillna(
        False, ["is_primed"]
    )


def build_manual_entry_queue(
    decided: DataFrame,
    status: DataFrame,
    period: Period = Period(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fleet partner's uncovered units installed at in-house workshops, which need manual billing."""
    billing_filter = HistoryFilter(
        customer_type=settings.customers.partner_type,
        warranty_coverage=labels.NOT_COVERED,
        location_category=labels.OWN_WORKSHOP,
        excluded_skus=settings.spares.unbilled_skus,
        period=period,
    )
    return with_primed_flag(billing_filter.apply(decided, settings), status)
