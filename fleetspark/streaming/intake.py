"""Streaming validation of form submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import identity, intake
from fleetspark.plans.assets import get_known_plates
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.landing import MicroBatch, LandingZone, start

ACCEPTED = "intake_accepted"
QUARANTINE = "intake_quarantine"


def start_intake_screening(
    warehouse: Warehouse, landing: LandingZone, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Accept submissions with a timestamp and a known vehicle; quarantine the rest with their raw values.

    The assets table is read once, when the stream starts.
    """
    known_plates_df = materialize(get_known_plates(warehouse.read("assets")))
    month_first = intake.declared_month_first(settings)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def append_once(table_name: str, df: DataFrame) -> None:
            table = warehouse.table(table_name)
            if not batch.is_in(table):
                table.append(df, batch)

        submissions_df = intake.parse_times(
            intake.harmonize(batch_df, settings), month_first
        )
        validated_df = materialize(
            identity.validate_submissions(submissions_df, known_plates_df)
        )
        is_valid = F.isnull("reject_reason")
        run_concurrently(
            warehouse.spark,
            lambda: append_once(
                ACCEPTED, validated_df.filter(is_valid).drop("reject_reason")
            ),
            lambda: append_once(
                QUARANTINE, batch_df.join(validated_df.filter(~is_valid), "row_id")
            ),
        )

    return start(
        warehouse,
        QUARANTINE,
        landing,
        landing.stream(warehouse.spark, "intake_forms"),
        write_batch,
    )
