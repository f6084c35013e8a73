"""Transform order lines into the ledger, which has one row per installed unit.

The units of a line differ only in their sequence numbers. The expensive steps therefore run at line grain,
using running sums of quantities as counters, and lines are exploded into units only at the end.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.numbers import int_div, sum_money
from fleetspark.functions.text import translate, trim
from fleetspark.functions.times import TIMESTAMP_TYPE, elapsed_days
from fleetspark.operators.keyed import distinct_keys, lookup, union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import (
    SLICE_COLUMN,
    KeyedOrder,
    last_known,
    previous_row,
    row_number,
    running_sum,
    time_order,
)
from fleetspark.plans import lines as line_plans
from fleetspark.plans.lines import LINE_ID
from fleetspark.plans.warranty import (
    BOOKED_ODOMETER,
    DECISION_COLUMNS,
    VEHICLE_SKU_KEY,
    is_countable,
    with_age,
    with_coverage,
)

UNIT_ID = (*LINE_ID, "unit_no")
LEDGER_ORDER = ("created_at", "vehicle_plate", "total_no")
UNIT_COLUMNS = (
    *UNIT_ID,
    "created_at",
    "order_number",
    "vehicle_plate",
    "sku",
    "item_name",
    "erp_product_id",
    "item_type",
    "service_type",
    "service_location_name",
    "completed_by",
    "customer_type",
    "quantity",
    "unit_price",
    "final_price",
    "subtotal_price",
    "old_price",
    "warranty_status",
    "status",
    "odometer",
    BOOKED_ODOMETER,
    "bike_type",
    *DECISION_COLUMNS,
)

# Lines are exploded in blocks so that a mistyped quantity cannot create a huge array or skew a single task.
_UNITS_PER_BLOCK = 10_000
_COUNTER_KEYS = {"total_no": [], "yearly_no": ["year_cycle"]}


def prepare_lines(
    lines_df: DataFrame, assets_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Enrich standardized lines with costs and asset details. Materialize the result before counting."""
    return line_plans.with_asset_details(
        line_plans.with_costs(lines_df, catalog_df), assets_df
    )


def deduplicate_and_count(
    prepared_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing details, deduplicate and count the lines of full vehicle histories in one shuffle by plate."""
    lines_df = prepared_df.filter(~line_plans.is_test_plate(settings))
    history_order = line_plans.line_history_order(lines_df)
    filled_df = line_plans.fill_details(
        history_order.partition(lines_df),
        history_order,
        line_plans.from_older_columns,
        settings,
    )
    return count_lines(filled_df, history_order, settings)


def count_lines(
    filled_df: DataFrame,
    history_order: KeyedOrder,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add each line's ``units`` and prior counter values. Only one line per duplicate group is flagged ``kept``."""
    flagged_df = with_age(
        line_plans.mark_duplicates(
            history_order.partition(filled_df), history_order, settings
        )
    )
    unit_count = F.when(
        F.col("kept"), F.greatest(F.col("quantity").cast("long"), F.lit(1))
    ).otherwise(0)
    counted_df = flagged_df.withColumn("units", unit_count).drop(
        "kept_source", "kept_row_id", "group_size"
    )
    for counter, period_keys in _COUNTER_KEYS.items():
        counted_df = history_order.scan(
            counted_df, ["sku", *period_keys], _reached=running_sum("units")
        )
        counted_df = counted_df.withColumn(
            f"{counter}_before",
            F.when(is_countable(), F.col("_reached") - F.col("units")),
        )
    return counted_df.drop("_reached", SLICE_COLUMN)


def offset_counters(counted_df: DataFrame, prior_counts_df: DataFrame) -> DataFrame:
    """Offset the line counters by prior totals. Each ``prior_counts_df`` row holds ``units`` for one ``year_cycle``."""
    yearly_counts_df = prior_counts_df.groupBy(*VEHICLE_SKU_KEY, "year_cycle").agg(
        F.sum("units").alias("count")
    )
    # A vehicle has few year cycles, so collect them into one map per vehicle and SKU.
    totals_df = yearly_counts_df.groupBy(*VEHICLE_SKU_KEY).agg(
        F.sum("count").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("year_cycle", "count"))).alias(
            "_yearly"
        ),
    )
    offsets = {
        "total_no_before": F.col("_total"),
        "yearly_no_before": F.try_element_at("_yearly", "year_cycle"),
    }
    return (
        lookup(counted_df, totals_df, VEHICLE_SKU_KEY)
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(offset)
                for name, offset in offsets.items()
            }
        )
        .drop("_total", "_yearly")
    )


def explode_units(counted_df: DataFrame, repartition: bool = True) -> DataFrame:
    """Explode ``kept`` lines into one row per unit, with ``unit_no``, both counters, quantity 1 and price as subtotal.

    If ``repartition`` is set, blocks are first distributed across all tasks. This is unnecessary when every
    line fits in one block.
    """
    unit_count = F.col("units")
    block_start = F.col("_block") * _UNITS_PER_BLOCK + 1
    block_index = F.explode(
        F.sequence(F.lit(0), int_div(unit_count - 1, _UNITS_PER_BLOCK))
    )
    blocks_df = counted_df.filter("kept").withColumn("_block", block_index)
    if repartition:
        num_partitions = int(
            counted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocks_df = blocks_df.repartition(num_partitions, *LINE_ID, "_block")
    unit_numbers = F.sequence(
        block_start, F.least(block_start + _UNITS_PER_BLOCK - 1, unit_count)
    ).cast("array<int>")
    counters = {
        name: F.ifnull(F.col(f"{name}_before") + F.col("unit_no"), F.lit(1))
        for name in _COUNTER_KEYS
    }
    per_unit_columns = {
        "quantity": F.lit(1).cast("decimal(10,2)"),
        "subtotal_price": F.col("final_price"),
    }
    return (
        blocks_df.withColumn("unit_no", F.explode(unit_numbers))
        .withColumns(counters | per_unit_columns)
        .drop("_block")
    )


def build_units_with_coverage(
    counted_df: DataFrame, catalog_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build ledger units with warranty coverage, leaving odometer readings as recorded."""
    units_df = explode_units(counted_df.withColumn(BOOKED_ODOMETER, F.col("odometer")))
    return with_coverage(units_df, catalog_df, settings).select(*UNIT_COLUMNS)


def build_ledger_units(
    counted_df: DataFrame,
    catalog_df: DataFrame,
    last_log_id: int = 0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the final units, assigning sequential ``log_id`` values in ledger order after ``last_log_id``.

    Coverage uses the recorded odometer reading, which is retained, so an imputed value never voids a warranty.
    ``counted_df`` is scanned several times and should be materialized.
    """
    counted_df = counted_df.filter("kept")
    total_units, max_line_units = counted_df.agg(
        F.zeroifnull(F.sum("units")), F.zeroifnull(F.max("units"))
    ).first()
    needs_repartition = max_line_units > _UNITS_PER_BLOCK
    odometer_columns = {
        BOOKED_ODOMETER: F.col("odometer"),
        "odometer": F.col("normalized_odometer"),
    }
    imputed_df = with_normalized_odometer(counted_df, LINE_ID, settings).withColumns(
        odometer_columns
    )
    units_df = with_coverage(
        explode_units(imputed_df, needs_repartition), catalog_df, settings
    ).select(*UNIT_COLUMNS)
    sort_keys_df = explode_units(counted_df, needs_repartition).select(
        *LEDGER_ORDER, *UNIT_ID
    )
    numbered_df = KeyedOrder(sort_keys_df, [], LEDGER_ORDER, UNIT_ID, total_units).scan(
        units_df, outline=sort_keys_df, log_id=row_number()
    )
    return numbered_df.select(
        (F.col("log_id") + last_log_id).alias("log_id"), *UNIT_COLUMNS
    )


def with_normalized_odometer(
    df: DataFrame, id_columns: Sequence[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``normalized_odometer``: one reading per order, with missing values imputed from the plate's history.

    Each estimate depends on the previous one, but the recurrence reduces to the last actual reading plus a
    running sum of daily mileage. Estimates are computed on a narrow projection, and only orders whose readings
    change are joined back. These updates are materialized first, because Spark would otherwise shuffle the
    full-width rows before discovering that the updates are small enough to broadcast.
    """
    visit_key = F.struct(
        "order_number",
        *(
            F.when(F.isnull("order_number"), F.col(name)).alias(name)
            for name in id_columns
        ),
    )
    recorded_km = F.greatest("odometer", F.lit(0))
    narrow_df = df.select(
        *id_columns,
        "order_number",
        "vehicle_plate",
        "created_at",
        "delivery_date",
        "odometer",
    )

    def get_odometer_updates(
        readings_df: DataFrame, key: Column, value: Column
    ) -> DataFrame:
        min_max_df = readings_df.groupBy(key).agg(
            F.max(value).alias("_raised"), F.min(recorded_km).alias("lowest")
        )
        return materialize(
            min_max_df.filter(F.col("_raised") > F.col("lowest")).drop("lowest")
        )

    order_readings_df = lookup(
        narrow_df,
        get_odometer_updates(narrow_df, F.col("order_number"), recorded_km),
        ["order_number"],
    )
    km_per_day = settings.mileage.zero_fill
    km = F.coalesce("_raised", recorded_km)
    cumulative_km = F.col("driven")
    history_order = time_order(narrow_df, ["vehicle_plate"], id_columns)
    timeline_df = history_order.scan(
        history_order.partition(order_readings_df),
        outline=narrow_df,
        before=previous_row("created_at"),
    )
    timeline_df = history_order.scan(
        timeline_df,
        driven=running_sum(
            F.zeroifnull(elapsed_days("before.created_at", "created_at")) * km_per_day
        ),
    )
    km_since_delivery = elapsed_days("delivery_date", "created_at") * km_per_day
    initial_km = F.when(
        F.isnull("before") & km_since_delivery.isNotNull(),
        F.greatest(km_since_delivery, F.lit(0)),
    )
    timeline_df = history_order.scan(
        timeline_df,
        start=last_known(F.when(km > 0, km).otherwise(initial_km) - cumulative_km),
    )

    estimated_km = F.coalesce(
        F.when(history_order.has_key, F.try_add("start", cumulative_km)), km
    )
    updated_df = lookup(
        df,
        get_odometer_updates(timeline_df, visit_key.alias("visit"), estimated_km),
        {"visit": visit_key},
    )
    return updated_df.withColumn("normalized_odometer", km).drop("_raised")


class LoadCheckpoint(NamedTuple):
    """Each source's high-water mark (its latest stored unit with a customer type) and the maximum ``log_id``."""

    marks: dict[str, str]
    last_log_id: int


def get_load_checkpoint(stored_df: DataFrame) -> LoadCheckpoint:
    known_source = F.when(
        F.col("source_system").isin(*line_plans.SOURCES), F.col("source_system")
    )
    latest_timestamp = F.max(
        F.when(F.col("customer_type") != "", F.col("created_at"))
    ).cast("string")
    source_stats = (
        stored_df.groupBy(known_source).agg(latest_timestamp, F.max("log_id")).collect()
    )
    log_ids = [log_id for _, _, log_id in source_stats if log_id is not None]
    return LoadCheckpoint(
        {
            source: watermark
            for source, watermark, _ in source_stats
            if source and watermark
        },
        max(log_ids, default=0),
    )


def flag_new_lines(lines_df: DataFrame, watermarks: Mapping[str, str]) -> DataFrame:
    """Add each line's high-water ``mark``, and set ``is_new`` if the line is strictly later or its source has none."""
    with_mark_df = lines_df.withColumn(
        "mark", translate(F.col("source_system"), watermarks).cast(TIMESTAMP_TYPE)
    )
    return with_mark_df.withColumn(
        "is_new",
        F.isnull("mark") | (F.col("created_at") > F.col("mark")).eqNullSafe(True),
    )


def summarize_backlog(flagged_df: DataFrame) -> DataFrame:
    """Return each source's high-water mark and its counts of new lines and undated lines, which never pass a mark."""
    return flagged_df.groupBy("source_system", "mark").agg(
        F.count("*").alias("lines"),
        F.count_if("is_new").alias("new_lines"),
        F.count_if(F.isnull("created_at")).alias("undated_lines"),
        F.max("created_at").alias("latest_at"),
    )


def select_new_with_history(
    new_df: DataFrame, flagged_df: DataFrame, watermarks: Mapping[str, str]
) -> DataFrame:
    """Return the new lines plus the older lines from ``flagged_df`` that are needed to fill missing details.

    Lines up to the earliest high-water mark precede all new lines, so among them only the latest line
    per vehicle and detail column is needed.
    """
    min_watermark = F.lit(
        min(watermarks.values())
        if watermarks.keys() >= set(line_plans.SOURCES)
        else None
    ).cast(TIMESTAMP_TYPE)
    precedes_new_lines = (F.col("created_at") <= min_watermark).eqNullSafe(True)
    older_df = flagged_df.filter(~F.col("is_new") & F.isnotnull("vehicle_plate"))
    detail_lines_df = line_plans.get_latest_detail_lines(
        older_df, F.when(~precedes_new_lines, F.struct(*LINE_ID))
    )
    return union_by_name([new_df, detail_lines_df.withColumn("is_new", F.lit(False))])


def order_key() -> Column:
    return F.upper(trim("order_number"))


def count_rows_per_order(lines_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count ``sheet_lines`` and ``stored_rows`` per ``order_key``."""
    order_keys_df = union_by_name(
        df.select(order_key().alias("order_key"), F.lit(is_stored).alias("is_stored"))
        for df, is_stored in ((lines_df, False), (stored_df, True))
    )
    counts = [
        F.count_if(~F.col("is_stored")).alias("sheet_lines"),
        F.count_if("is_stored").alias("stored_rows"),
    ]
    return order_keys_df.dropna().groupBy("order_key").agg(*counts)


def filter_to_missing_orders(
    lines_df: DataFrame, order_counts_df: DataFrame
) -> DataFrame:
    """Return the lines of orders that have no stored units."""
    missing_orders_df = order_counts_df.filter(F.col("stored_rows") == 0).select(
        "order_key"
    )
    return lookup(lines_df, missing_orders_df, {"order_key": order_key()}, "left_semi")


def missing_order_totals(lines_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each order missing from the ledger, with its ``lines`` count, earliest timestamp and total ``amount``."""
    orders_df = (
        lines_df.filter(F.isnotnull("order_number"))
        .groupBy(order_key().alias("order_key"))
        .agg(
            F.count("*").alias("lines"),
            F.min("created_at").alias("created_at"),
            sum_money("subtotal_price").alias("amount"),
        )
    )
    return orders_df.join(
        distinct_keys(stored_df, {"order_key": order_key()}), "order_key", "left_anti"
    )


def get_duplicate_entries(counted_df: DataFrame) -> DataFrame:
    """Return the ``entry`` key of each duplicate line and the ``kept_entry`` key of the line retained in its place."""
    return counted_df.filter(~F.col("kept")).select(
        line_plans.entry_key().alias("entry"), "kept_entry"
    )


def count_stored_units(stored_df: DataFrame) -> DataFrame:
    """Return the stored ``units`` count, latest timestamp and maximum ``log_id`` per vehicle and SKU.

    For a database-backed ledger, aggregate in Spark instead of pushing this down to SQL: collations that
    ignore case or trailing spaces would merge distinct keys.
    """
    return (
        stored_df.filter(is_countable())
        .groupBy(*VEHICLE_SKU_KEY)
        .agg(
            F.count("*").alias("units"),
            F.max("created_at").alias("latest_at"),
            F.max("log_id").alias("last_log_id"),
        )
    )
