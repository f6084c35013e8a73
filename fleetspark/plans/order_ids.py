"""Generate unique, deterministic work-order IDs that sort by time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.numbers import int_div
from fleetspark.functions.text import any_of, extract_group
from fleetspark.functions.times import micros_between, timestamp_literal
from fleetspark.operators.keyed import distinct_keys, lookup
from fleetspark.operators.ordered import KeyedOrder, row_number

# Snowflake-style ID layout: milliseconds since the epoch in the upper bits, then a fixed node number, then a
# sequence number in the lowest 12 bits.
ORDER_ID_PREFIX = "WO-"
EPOCH = datetime(2024, 1, 1)
MILLISECOND_MULTIPLIER = 4_194_304
NODE_OFFSET = 135_168
SEQUENCES_PER_MILLISECOND = 4096

_ID_NUMBER_TYPE = "decimal(30,0)"
_ORDER_ID_PATTERN = (
    rf"(?U)^\s*+{ORDER_ID_PREFIX}([1-9][0-9]{{0,29}})(?:-([1-9][0-9]{{0,28}}))?\s*+\z"
)


def assign_order_ids(
    visits: DataFrame, existing_orders: DataFrame | None = None
) -> DataFrame:
    """Assign each timestamped visit a unique ``order_id`` that is not already in ``existing_orders``.

    Visits in the same millisecond get its unused ``sequence`` numbers in ``vehicle_vin`` order. Once all
    4096 are used, ``sequence`` is null and the ID is the millisecond's first ID with an overflow counter appended.
    """
    millisecond = F.greatest(
        int_div(micros_between(timestamp_literal(EPOCH), "created_at"), 1000), F.lit(0)
    )
    with_base_id = visits.withColumn(
        "_first_id",
        (millisecond.cast("decimal(19,0)") * MILLISECOND_MULTIPLIER + NODE_OFFSET).cast(
            _ID_NUMBER_TYPE
        ),
    )
    ranked = KeyedOrder(with_base_id, ["_first_id"], ["vehicle_vin"], ["row_id"]).scan(
        with_base_id, _turn=row_number()
    )
    if existing_orders is None:
        ranked = ranked.withColumns(
            {"_used": F.lit(None).cast("array<int>"), "_extras": F.lit(0)}
        )
    else:
        ranked = lookup(
            ranked, _get_used_ids(existing_orders, with_base_id), ["_first_id"]
        )

    rank = F.col("_turn").cast("int")
    candidate_sequences = F.sequence(
        F.lit(0), F.least(rank + F.size("_used"), F.lit(SEQUENCES_PER_MILLISECOND)) - 1
    )
    free_sequence = F.when(F.isnull("_used"), rank - 1).otherwise(
        F.get(F.array_except(candidate_sequences, "_used"), rank - 1)
    )
    sequence = F.when(F.col("_turn") <= SEQUENCES_PER_MILLISECOND, free_sequence)
    regular_id = (F.col("_first_id") + F.col("sequence")).cast("string")
    overflow_id = F.concat_ws(
        "-", "_first_id", F.ifnull("_extras", F.lit(0)) + F.col("_turn")
    )
    return (
        ranked.withColumn("sequence", sequence)
        .withColumn(
            "order_id",
            F.concat(F.lit(ORDER_ID_PREFIX), F.coalesce(regular_id, overflow_id)),
        )
        .drop("_first_id", "_turn", "_used", "_extras")
    )


def may_be_in_id_range(min_id: int, max_id: int) -> Column:
    """Return a predicate matching every ``order_id`` whose number is in this range, with few false positives.

    It uses only string comparisons, so predicate pushdown skips other days' row groups in a table sorted by time.
    String order matches numeric order only for numbers of equal length, so each length gets its own range.
    IDs with leading whitespace always match.
    """
    order_id = F.col("order_id")
    lengths = range(len(str(min_id)), len(str(max_id)) + 1)
    ranges = (
        (max(min_id, 10 ** (length - 1)), min(max_id, 10**length - 1))
        for length in lengths
    )
    in_range = any_of(
        order_id.between(f"{ORDER_ID_PREFIX}{first}", f"{ORDER_ID_PREFIX}{last}\uffff")
        for first, last in ranges
    )
    return in_range | ~order_id.startswith(ORDER_ID_PREFIX)


def _get_used_ids(existing_orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Return the used sequence numbers (at most 4096) and highest overflow counter for each millisecond in ``visits``."""
    min_base_id, max_base_id = visits.agg(
        F.min("_first_id"), F.max("_first_id")
    ).first()
    ids = existing_orders.filter(
        may_be_in_id_range(
            int(min_base_id or NODE_OFFSET),
            int(max_base_id or NODE_OFFSET) + SEQUENCES_PER_MILLISECOND - 1,
        )
    ).select(
        extract_group("order_id", _ORDER_ID_PATTERN, 1)
        .cast(_ID_NUMBER_TYPE)
        .alias("number"),
        extract_group("order_id", _ORDER_ID_PATTERN, 2)
        .cast(_ID_NUMBER_TYPE)
        .alias("counter"),
    )
    sequence = (F.col("number") % SEQUENCES_PER_MILLISECOND).cast("int")
    ids = ids.withColumn(
        "_first_id", (F.col("number") - sequence).cast(_ID_NUMBER_TYPE)
    )
    return (
        lookup(ids, distinct_keys(visits, ["_first_id"]), ["_first_id"], "left_semi")
        .groupBy("_first_id")
        .agg(
            F.collect_set(F.when(F.isnull("counter"), sequence)).alias("_used"),
            F.max("counter").alias("_extras"),
        )
    )
