"""Job that saves edits to the table tracking which ledger lines were entered manually."""

from pyspark.sql import DataFrame

from fleetspark.jobs.report import JobReport, log_report
from fleetspark.operators.keyed import distinct_keys, lookup, union_by_name
from fleetspark.operators.lineage import temporary_steps
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans import tracking
from fleetspark.plans.tracking import LINE_KEY
from fleetspark.sources.layouts import by_hash
from fleetspark.sources.warehouse import Warehouse

TRACKING_TABLE = "tracking_status"
SAVED_EDITS_TABLE = "tracking_saved_edits"


@temporary_steps()
def save_edits(warehouse: Warehouse, edits: DataFrame) -> JobReport:
    """Append the batch's new edits to the edit log, and replay the full edit history of the affected lines.

    Late-arriving edits are applied in event-time order, so the result does not depend on batch boundaries. The job
    is idempotent, and retrying an interrupted batch completes it. Both tables are hash-partitioned with a partition
    count that scales with their size, and a batch reads and rewrites only the partitions containing its lines.
    """
    edit_log, status_table = (
        warehouse.table(name, by_hash(*LINE_KEY))
        for name in (SAVED_EDITS_TABLE, TRACKING_TABLE)
    )
    prior_edits_df, existing_df = run_concurrently(
        warehouse.spark,
        lambda: edit_log.read_around(edits),
        lambda: status_table.read_around(edits),
    )
    history_df, new_edits_df = edits, edits.dropDuplicates(["edit_id"])
    if prior_edits_df is not None:
        history_df = union_by_name(
            [
                edits,
                lookup(
                    prior_edits_df,
                    distinct_keys(edits, LINE_KEY),
                    LINE_KEY,
                    "left_semi",
                    nulls_match=True,
                ),
            ]
        )
        new_edits_df = new_edits_df.join(prior_edits_df, "edit_id", "left_anti")

    status_df = tracking.apply_edits(history_df)
    changed_df = (
        status_df
        if existing_df is None
        else lookup(
            status_df, existing_df, status_df.columns, "left_anti", nulls_match=True
        )
    )
    _, written_df = run_concurrently(
        warehouse.spark,
        lambda: edit_log.append(new_edits_df),
        lambda: status_table.upsert(changed_df, LINE_KEY),
    )
    return log_report(TRACKING_TABLE, lines_written=written_df.count())


def tracking_status(warehouse: Warehouse) -> DataFrame:
    """Read the tracking table, or derive it from the input edits if it does not exist yet."""
    existing_df = warehouse.table(TRACKING_TABLE).read_if_exists()
    return (
        tracking.apply_edits(warehouse.read_declared("tracking_edits"))
        if existing_df is None
        else existing_df
    )
