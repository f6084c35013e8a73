"""Rolling roadside SLA metrics, updated as calls arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetspark.plans import roadside
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

ROADSIDE_SLA = "roadside_sla"


def start_roadside_sla(
    warehouse: Warehouse, landing: LandingZone, days: int = 30
) -> StreamingQuery:
    """Overwrite the rolling SLA metrics after each batch.

    The state store holds the call IDs seen and one row of totals per day. Windows are aggregated from
    these daily totals, so each call is counted once rather than once per overlapping window.
    """
    table = warehouse.table(ROADSIDE_SLA)
    daily_totals_df = roadside.daily_totals(
        landing.stream(warehouse.spark, "roadside_calls")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Rewrite a replayed batch, because the state store is only updated when the batch is consumed.
        if batch.last_in(table) <= batch.number:
            table.replace(roadside.rolling_report(batch_df, days), batch)

    return start(
        warehouse,
        ROADSIDE_SLA,
        landing,
        daily_totals_df,
        write_batch,
        output_mode="complete",
    )
