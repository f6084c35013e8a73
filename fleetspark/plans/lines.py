"""Standardize, enrich and deduplicate ledger lines from the service items and part usage sheets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.labels import UNKNOWN
from fleetspark.functions.numbers import as_money, number, parse_integer
from fleetspark.functions.text import any_of, clean, clean_columns, is_blank
from fleetspark.functions.times import truncate_to_date, parse_time
from fleetspark.operators.keyed import (
    last_per_key,
    lookup,
    prefilter_by_keys,
    union_by_name,
)
from fleetspark.operators.ordered import KeyedOrder, group_min, group_sum, time_order
from fleetspark.operators.parallel import repartition_if_small
from fleetspark.plans.assets import VEHICLE_DETAILS, with_asset_columns
from fleetspark.plans.catalog import with_landed_price

SERVICE_ITEMS, PART_USAGE = SOURCES = ("service_items", "part_usage")
LINE_ID = ("source_system", "row_id")

# Maximum lengths of the ledger's string columns.
COLUMN_WIDTHS = {
    "order_number": 100,
    "vehicle_plate": 50,
    "sku": 100,
    "item_name": 255,
    "service_location_name": 100,
}

# Vehicle details that can vary between a vehicle's lines; the delivery date always comes from the asset.
OWN_DETAIL_COLUMNS = ("customer_type", "bike_type")

_ASSET_COLUMNS = (*VEHICLE_DETAILS, "alt_customer_type", "alt_bike_type")
# Lines are wide, and a task that fills, deduplicates and counts them buffers each row in four sorts at once.
_LINE_WEIGHT = 2

# Maps a vehicle detail column name to the value to use if it is still null after filling from the vehicle's other lines.
DetailFallback = Callable[[str], Column]


def standardize(
    service_items: DataFrame,
    part_usage: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one typed line per row of either sheet, with strings truncated to the ledger's column widths."""
    return standardize_unioned(union_sheets(service_items, part_usage), settings)


def union_sheets(service_items: DataFrame, part_usage: DataFrame) -> DataFrame:
    """Union the raw rows of both sheets under common column names. Also supports streaming DataFrames."""
    service_rows = service_items.withColumn(
        "source_system", F.lit(SERVICE_ITEMS)
    ).withColumnRenamed("qty", "quantity")
    # The workshop system's customer types are unreliable, so its lines use the asset's customer type instead.
    return union_by_name(
        [service_rows, _prepare_usage_cells(part_usage).drop("customer_type")]
    )


def standardize_unioned(
    raw_lines: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Standardize the output of ``union_sheets`` as ``standardize`` does, also keeping ``passthrough_columns``."""
    prefix = F.when(
        F.col("source_system") == SERVICE_ITEMS, settings.ledger.service_item_prefix
    ).otherwise("")
    typed = _parse_line_cells(
        repartition_if_small(raw_lines), passthrough_columns
    ).withColumn("order_number", F.concat(prefix, "order_number"))
    return typed.withColumns(
        {name: F.substring(name, 1, width) for name, width in COLUMN_WIDTHS.items()}
    )


def with_costs(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace a null or zero ``old_price`` with the catalog's landed price."""
    cost = as_money(F.coalesce(F.nullifzero("old_price"), "landed_price"))
    return (
        with_landed_price(lines, catalog)
        .withColumn("old_price", cost)
        .drop("landed_price")
    )


def parse_usage_lines(part_usage: DataFrame) -> DataFrame:
    """Parse the part usage sheet into typed lines, without truncation or lookups."""
    return _parse_line_cells(_prepare_usage_cells(repartition_if_small(part_usage)))


def is_test_plate(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (
        F.col("vehicle_plate").isin(list(settings.ledger.test_plates)).eqNullSafe(True)
    )


def line_history_order(lines: DataFrame) -> KeyedOrder:
    return time_order(lines, ["vehicle_plate"], LINE_ID, _LINE_WEIGHT)


def with_asset_details(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Fill each line's missing vehicle details from its asset, and keep the asset's legacy fallback columns."""
    coalesced_details = {
        name: F.coalesce(name, f"asset_{name}") for name in OWN_DETAIL_COLUMNS
    }
    return (
        with_asset_columns(lines, assets, "vehicle_plate", *_ASSET_COLUMNS)
        .withColumns(coalesced_details)
        .withColumnRenamed("asset_delivery_date", "delivery_date")
        .drop(*(f"asset_{name}" for name in coalesced_details))
    )


def from_older_columns(name: str) -> Column:
    """Fall back to the asset's legacy column, then to ``UNKNOWN``. The delivery date has no fallback."""
    return (
        F.lit(None)
        if name == "delivery_date"
        else F.coalesce(f"asset_alt_{name}", F.lit(UNKNOWN))
    )


def from_donor(name: str) -> Column:
    """Fall back to the ``donor`` struct added by ``with_ledger_donor``."""
    return F.col(f"donor.{name}")


def fill_details(
    lines: DataFrame,
    history: KeyedOrder,
    fallback: DetailFallback | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fill details still null after the asset lookup from the vehicle's other lines, then from ``fallback``.

    Bikes matching the fleet partner's plate prefix and model are then assigned its customer type.
    ``details_filled`` and ``type_overridden`` flag the lines changed by these steps.
    """
    customers = settings.customers
    filled = history.fill(
        lines.withColumn("_given", F.struct(*VEHICLE_DETAILS)), OWN_DETAIL_COLUMNS
    )
    if fallback is not None:
        filled = filled.withColumns(
            {name: F.coalesce(name, fallback(name)) for name in VEHICLE_DETAILS}
        )
    needs_override = (
        F.col("vehicle_plate").startswith(customers.partner_plate_prefix)
        & (F.upper("bike_type") == customers.partner_model.upper())
        & ~F.col("customer_type").eqNullSafe(customers.partner_type)
    ).eqNullSafe(True)
    return filled.withColumns(
        {
            "details_filled": any_of(
                F.isnull(f"_given.{name}") & F.isnotnull(name)
                for name in VEHICLE_DETAILS
            ),
            "type_overridden": needs_override,
            "customer_type": F.when(needs_override, customers.partner_type).otherwise(
                F.col("customer_type")
            ),
        }
    ).drop("_given", "donor", "asset_alt_customer_type", "asset_alt_bike_type")


def get_latest_detail_lines(lines: DataFrame, period: Column) -> DataFrame:
    """Return the latest line per vehicle, period and null pattern of the detail columns.

    These lines are enough to recover a vehicle's last known details. Only the columns needed for that are kept.
    """
    group_columns = {"_period": period} | {
        f"_has_{name}": F.isnotnull(name) for name in OWN_DETAIL_COLUMNS
    }
    detail_lines = lines.select(
        "vehicle_plate", "created_at", *LINE_ID, *OWN_DETAIL_COLUMNS
    ).withColumns(group_columns)
    return last_per_key(
        detail_lines, ["vehicle_plate", *group_columns], ["created_at", *LINE_ID]
    ).drop(*group_columns)


def with_ledger_donor(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``donor`` struct with the ``log_id`` and details of the plate's latest ledger unit that has a customer type."""
    details = F.struct(
        "log_id", *clean_columns("customer_type", "bike_type"), "delivery_date"
    ).alias("donor")
    candidates = prefilter_by_keys(ledger, lines, ["vehicle_plate"]).filter(
        ~is_blank("customer_type")
    )
    candidates = candidates.select("vehicle_plate", "created_at", details)
    donors = last_per_key(
        candidates, ["vehicle_plate"], ["created_at", "donor.log_id"]
    ).drop("created_at")
    return lookup(lines, donors, ["vehicle_plate"])


def backfill_from_ledger(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fill null vehicle details from the stored ledger, recording the source unit in ``donor_log_id``."""
    is_backfilled = any_of(
        F.isnull(name) & from_donor(name).isNotNull() for name in VEHICLE_DETAILS
    )
    filled_columns = {
        name: F.coalesce(name, from_donor(name)) for name in VEHICLE_DETAILS
    }
    return (
        with_ledger_donor(lines, ledger)
        .withColumns(
            filled_columns
            | {"donor_log_id": F.when(is_backfilled, from_donor("log_id"))}
        )
        .drop("donor")
    )


def booking_key() -> dict[str, Column]:
    """Return the deduplication key of a booking: vehicle, SKU, day and workshop."""
    return {
        "vehicle_plate": F.col("vehicle_plate"),
        "sku": F.col("sku"),
        "_day": truncate_to_date("created_at"),
        "_workshop": F.upper("service_location_name"),
    }


def entry_key() -> Column:
    """Return a content hash of a sheet row, identical for a line and its units.

    The hash is stable when the sheet's rows are renumbered, provided the row has an order number.
    """
    order_key = F.ifnull("order_number", F.concat(F.lit("\n"), "row_id"))
    return F.xxhash64(
        "source_system",
        order_key,
        "created_at",
        "vehicle_plate",
        "sku",
        "service_location_name",
    )


def mark_duplicates(
    lines: DataFrame,
    history: KeyedOrder | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag one line to keep per booking, preferring the workshop system's own orders and then the earliest line.

    Adds ``kept``, ``kept_source``, ``kept_row_id``, ``kept_entry`` and ``group_size``. Lines that are already
    partitioned by ``history`` are not shuffled again.
    """
    keys = booking_key()
    keyed = lines.withColumns(
        {name: key for name, key in keys.items() if name not in lines.columns}
    )
    order = history or KeyedOrder(keyed, list(keys), [], LINE_ID)
    is_preferred = (
        F.upper("order_number")
        .startswith(settings.ledger.preferred_order_prefix.upper())
        .eqNullSafe(True)
    )
    tiebreakers = (F.isnull("created_at").alias("undated"), "created_at", *LINE_ID)
    rank = F.struct(
        (~is_preferred).alias("second_choice"), *tiebreakers, entry_key().alias("entry")
    )
    subgroup_keys = [name for name in keys if name not in order.keys]
    grouped = order.scan(
        keyed, subgroup_keys, _best=group_min(rank), group_size=group_sum(F.lit(1))
    )
    kept_source = F.col("_best.source_system")
    kept_row_id = F.col("_best.row_id")
    is_kept = (kept_source == F.col("source_system")) & (kept_row_id == F.col("row_id"))
    dedup_columns = {
        "kept": is_kept,
        "kept_source": kept_source,
        "kept_row_id": kept_row_id,
        "kept_entry": F.col("_best.entry"),
    }
    return grouped.withColumns(dedup_columns).drop("_best", "_day", "_workshop")


def _prepare_usage_cells(part_usage: DataFrame) -> DataFrame:
    return part_usage.withColumns(
        {
            "source_system": F.lit(PART_USAGE),
            "quantity": F.when(is_blank("final_quantity"), F.col("quantity")).otherwise(
                F.col("final_quantity")
            ),
            "completed_by": F.col("price_finalized_by_name"),
            "old_price": F.lit(None).cast("string"),
        }
    )


def _parse_line_cells(
    raw_lines: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    lines = raw_lines.select(
        *passthrough_columns,
        *LINE_ID,
        parse_time("created_at").alias("created_at"),
        F.upper(clean("vehicle_license_plate")).alias("vehicle_plate"),
        *(F.upper(clean(name)).alias(name) for name in ("sku", "service_type")),
        *clean_columns(
            "order_number",
            "item_name",
            "erp_product_id",
            "item_type",
            "service_location_name",
        ),
        *clean_columns("completed_by", "status", "customer_type", "bike_type"),
        clean("warranty").alias("warranty_status"),
        number("base_price").alias("unit_price"),
        *(
            number(name).alias(name)
            for name in ("quantity", "final_price", "subtotal_price", "old_price")
        ),
        parse_integer("odometer").alias("odometer"),
    )
    quantity = F.col("quantity")
    price = F.col("final_price")
    subtotal = F.col("subtotal_price")
    is_unbilled = (
        (F.col("source_system") == PART_USAGE)
        & (subtotal == 0)
        & (quantity > 0)
        & (price > 0)
    )
    return lines.withColumn(
        "subtotal_price",
        F.when(is_unbilled, as_money(quantity * price)).otherwise(subtotal),
    )
