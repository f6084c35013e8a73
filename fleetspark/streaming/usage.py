"""Streaming deduplication of order lines from overlapping usage exports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.numbers import number
from fleetspark.functions.text import clean, normalize_key
from fleetspark.functions.times import parse_time
from fleetspark.jobs.sheets import ORDER_LINE_KEY
from fleetspark.sources.loading import append_new_keys
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

DISTINCT_USAGE = "distinct_usage"


def parse_usage_exports(exports_df: DataFrame) -> DataFrame:
    """Add normalized keys, clean the plate, and parse the timestamp and price. Other columns are unchanged."""
    return exports_df.withColumns(
        {
            "order_key": normalize_key("order_number"),
            "sku_key": normalize_key("sku"),
            "vehicle_license_plate": clean("vehicle_license_plate"),
            "created_at": parse_time("created_at"),
            "final_price": number("final_price"),
        }
    )


def start_usage_dedup(
    warehouse: Warehouse, landing: LandingZone, target: str = DISTINCT_USAGE
) -> StreamingQuery:
    """Deduplicate order lines across all batches, keeping the first row for each.

    The target table tracks which keys have been seen. A state store would need a second copy of every
    key, and its deduplication keeps an arbitrary row from a batch rather than the first.
    """
    table = warehouse.table(target)

    def write_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        append_new_keys(table, batch_df, ORDER_LINE_KEY, ["row_id"])

    return start(
        warehouse,
        target,
        landing,
        parse_usage_exports(landing.stream(warehouse.spark, "part_usage")),
        write_batch,
    )
