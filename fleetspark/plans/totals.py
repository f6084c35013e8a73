"""Compact summaries of stored units, holding the state needed to append to a ledger incrementally.

Both summaries can be computed ``within`` any partitioning of the ledger, such as per file, and then unioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetspark.functions.text import is_blank
from fleetspark.functions.times import truncate_to_date, truncate_to_month
from fleetspark.operators.keyed import (
    distinct_keys,
    last_per_key,
    lookup,
    prefilter_with_pushdown,
    union_by_name,
    with_missing_columns,
)
from fleetspark.operators.lineage import materialize
from fleetspark.plans.ledger import order_key
from fleetspark.plans.lines import OWN_DETAIL_COLUMNS, SOURCES, entry_key
from fleetspark.plans.warranty import VEHICLE_SKU_KEY, with_age

# Maps each source sheet to the totals column that holds its high-water mark.
WATERMARK_COLUMNS = {source: f"mark_{source}" for source in SOURCES}


def per_month(units: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``units``, latest details (``donor``), watermarks and ``last_log_id`` by vehicle, SKU and ``month``.

    All units in an output row share the year cycle of its ``created_at``. A month is therefore split at a
    year-cycle boundary, and by day if the delivery date comes from the asset list, which may change.
    """
    created_at = F.col("created_at")
    fallback_day = F.when(F.isnull("delivery_date"), truncate_to_date("created_at"))
    dated_units = with_age(units).withColumns(
        {"month": truncate_to_month("created_at"), "_day": fallback_day}
    )
    has_customer_type = F.col("customer_type") != ""
    watermarks = (
        F.max(
            F.when(has_customer_type & (F.col("source_system") == source), created_at)
        )
        .cast("string")
        .alias(name)
        for source, name in WATERMARK_COLUMNS.items()
    )
    totals = dated_units.groupBy(
        *within, *VEHICLE_SKU_KEY, "month", "delivery_date", "year_cycle", "_day"
    ).agg(
        F.count("*").alias("units"),
        F.max(created_at).alias("created_at"),
        F.max("log_id").alias("last_log_id"),
        F.max(
            F.when(
                ~is_blank("customer_type"),
                F.struct(created_at, "log_id", *OWN_DETAIL_COLUMNS),
            )
        ).alias("donor"),
        *watermarks,
    )
    return totals.drop("year_cycle", "_day")


def get_latest_vehicle_details(totals: DataFrame) -> DataFrame:
    """Return each vehicle's latest unit with a customer type, materialized because every hot-key scan rereads it."""
    candidates = totals.filter(F.isnotnull("donor")).select(
        "vehicle_plate", "delivery_date", "donor.*"
    )
    return materialize(
        last_per_key(candidates, ["vehicle_plate"], ["created_at", "log_id"])
    )


def loaded_keys(units: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return a ``key`` for each stored ``order_number`` and each loaded sheet row (with a null ``order_number``)."""
    units = with_missing_columns(units, StructType().add("row_id", "long"))
    order_struct = F.struct(_order_hash().alias("key"), "order_number")
    entry_struct = F.struct(
        F.when(F.isnotnull("row_id"), entry_key()).alias("key"),
        F.lit(None).alias("order_number"),
    )
    return (
        units.select(*within, F.inline(F.array(order_struct, entry_struct)))
        .dropna(subset=["key"])
        .distinct()
    )


class LoadedKeyLookup:
    """Check the orders and sheet rows of incoming lines against the ``loaded_keys`` from previous runs."""

    def __init__(self, lines: DataFrame, keys: DataFrame, duplicates: DataFrame | None):
        lookup_keys = [
            lines.select(F.explode(F.array(_order_hash(), entry_key())).alias("key"))
        ]
        if duplicates is not None:
            duplicates = prefilter_with_pushdown(
                duplicates, lines.select(entry_key().alias("entry")), "entry"
            )
            lookup_keys.append(duplicates.select(F.col("kept_entry").alias("key")))
        self._keys = prefilter_with_pushdown(keys, union_by_name(lookup_keys), "key")
        self._duplicates = duplicates

    def without_handled(self, lines: DataFrame) -> DataFrame:
        """Drop sheet rows that a previous run loaded or skipped as duplicates of a loaded row.

        Order numbers cannot identify these rows: a line may have none, and its duplicate has a different one.
        A new row is kept even if it duplicates a booking that is already stored.
        """
        processed_entries = (
            self._keys.filter(F.isnull("order_number"))
            .select(F.col("key").alias("entry"))
            .distinct()
        )
        if self._duplicates is not None:
            skipped_duplicates = lookup(
                self._duplicates,
                processed_entries,
                {"entry": F.col("kept_entry")},
                "left_semi",
            )
            processed_entries = union_by_name(
                [processed_entries, skipped_duplicates.select("entry")]
            )
        # Materialize to scan the keys once however often the lines are read, and give Spark an accurate size estimate.
        return lookup(
            lines, materialize(processed_entries), {"entry": entry_key()}, "left_anti"
        )

    def with_order_stored(self, lines: DataFrame) -> DataFrame:
        """Add ``order_stored``, which is true if the ledger already contains a unit from the line's order."""
        stored_orders = distinct_keys(self._keys, {"key": order_key()}).withColumn(
            "order_stored", F.lit(True)
        )
        return lookup(lines, stored_orders, {"key": order_key()}).fillna(
            False, ["order_stored"]
        )


def _order_hash() -> Column:
    return F.when(F.isnotnull("order_number"), F.xxhash64(order_key()))
