"""Streaming alerts for odometer readings in incoming work orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean
from fleetspark.operators.keyed import lookup, union_by_name
from fleetspark.plans import odometer
from fleetspark.sources.layouts import by_hash
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

ALERTS = "odometer_alerts"
LATEST_READINGS = "odometer_latest"


def start_odometer_alerts(
    warehouse: Warehouse, landing: LandingZone, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Append an alert for each reading that arrives late, decreases or increases too fast.

    Each vehicle's latest reading is stored in a table, because keyed streaming state would send all
    of a batch's rows for a skewed vehicle key to a single task, unsorted.
    """
    alerts_table = warehouse.table(ALERTS)
    latest_table = warehouse.table(LATEST_READINGS, by_hash("vehicle_vin"))
    orders_df = landing.stream(warehouse.spark, "work_orders").withColumn(
        "vehicle_vin", clean("vehicle_vin")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Write alerts first so that a batch replayed after a restart is never compared with its own readings.
        previous_df = latest_table.read_around(batch_df)
        if not batch.is_in(alerts_table):
            alerts_table.append(
                odometer.detect_arrival_alerts(batch_df, previous_df, settings), batch
            )
        if not batch.is_in(latest_table):
            vehicles_df = batch_df.select("vehicle_vin").distinct()
            matched_dfs = (
                []
                if previous_df is None
                else [lookup(previous_df, vehicles_df, ["vehicle_vin"], "left_semi")]
            )
            latest_table.upsert(
                odometer.get_latest_readings(union_by_name([batch_df, *matched_dfs])),
                ["vehicle_vin"],
                batch,
            )

    return start(
        warehouse,
        ALERTS,
        landing,
        odometer.filter_usable_readings(orders_df),
        write_batch,
    )
