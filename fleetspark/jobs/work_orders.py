"""Jobs that load intake forms into the work-order table and remap stored order locations for review."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean
from fleetspark.jobs.report import SKIPPED, JobReport, compute_metrics, log_report
from fleetspark.jobs.submissions import ParsedSubmissions
from fleetspark.operators.lineage import materialize, temporary_steps
from fleetspark.operators.parallel import run_concurrently, repartition_if_small
from fleetspark.plans import intake, visits, work_orders
from fleetspark.plans.history import Period
from fleetspark.plans.work_orders import FORM_ROW_ID, MasterTables
from fleetspark.sources.warehouse import Warehouse

FULL, INCREMENTAL = MODES = ("full", "incremental")
DEFAULT_LOOKBACK = timedelta(days=2)

WORK_ORDERS_TABLE = "work_orders"
LOCATION_REVIEW_TABLE = "work_orders_location_review"

# New submissions have the highest row ids, so a nightly run rewrites only the last partition.
_AUDIT_PARTITION_EXPR = f"{FORM_ROW_ID} div 10000000"


@temporary_steps()
def load_work_orders(
    warehouse: Warehouse,
    mode: str = FULL,
    as_of: datetime | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    backfill: Period = Period(),
    target: str = WORK_ORDERS_TABLE,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobReport:
    """Clean and load form submissions into ``target``, also writing ``<target>_audit`` and ``<target>_rejects``.

    A full run overwrites the table. An incremental run loads the ``lookback`` window ending at ``as_of``
    (default: now). A ``backfill`` loads its date range regardless of the mode. Incremental and backfill runs
    append only submissions that are not yet stored, so they are idempotent and their windows may overlap.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    as_of = as_of or datetime.now()
    master_tables = MasterTables(
        warehouse.require("assets"),
        *map(warehouse.read, ("mechanics", "workshops", "complaint_phrases")),
    )

    is_append = mode == INCREMENTAL or backfill != Period()
    if is_append:
        window = (
            (as_of - lookback, as_of)
            if backfill == Period()
            else (backfill.start, backfill.end)
        )
        parsed = ParsedSubmissions(warehouse, settings)
        submissions_df = materialize(parsed.due_between(*window))
        if submissions_df.isEmpty():
            return log_report(target, SKIPPED, "no submission in the window")
        parsed.save()
    else:
        forms_df = repartition_if_small(warehouse.read("intake_forms"))
        submissions_df = materialize(
            intake.read_submissions(forms_df, settings), wide=True
        )
    input_count = submissions_df.count()

    table = warehouse.table(target)
    existing_df = table.read_if_exists() if is_append else None
    resolved_df, spelling_lookups = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            work_orders.resolve_submissions(
                submissions_df, master_tables.assets, settings
            ),
            wide=True,
        ),
        lambda: work_orders.build_spelling_lookups(
            submissions_df, master_tables, settings
        ),
    )
    orders_df = materialize(
        work_orders.clean_orders(
            resolved_df, spelling_lookups, master_tables.assets, existing_df, settings
        ),
        wide=True,
    )

    def write_audit() -> None:
        audit_table = warehouse.table(f"{target}_audit", _AUDIT_PARTITION_EXPR)
        audit_df = work_orders.to_audit_rows(orders_df)
        if is_append:
            audit_table.upsert(audit_df, [FORM_ROW_ID])
        else:
            audit_table.replace(audit_df)

    def write_rejects() -> int:
        return (
            warehouse.table(f"{target}_rejects")
            .replace(work_orders.get_rejected_submissions(submissions_df, resolved_df))
            .count()
        )

    def build_output() -> DataFrame:
        df = work_orders.to_business_rows(
            orders_df.orderBy("created_at", FORM_ROW_ID), settings
        )
        df = df.withColumn(
            "row_id",
            F.col(FORM_ROW_ID) + _compute_row_id_offset(orders_df, existing_df),
        )
        return df.withColumn("run_date", F.lit(as_of.date())) if is_append else df

    # Write the work orders last: if the run fails earlier, a retry reprocesses everything and overwrites its audit rows.
    _, rejected_count, output_df = run_concurrently(
        warehouse.spark, write_audit, write_rejects, build_output
    )
    written_count = (
        table.append(output_df) if is_append else table.replace(output_df)
    ).count()
    return log_report(
        target,
        submissions=input_count,
        written=written_count,
        rejected=rejected_count,
        already_stored=input_count - rejected_count - written_count,
    )


@temporary_steps()
def remap_locations(
    warehouse: Warehouse,
    source: str = WORK_ORDERS_TABLE,
    target: str = LOCATION_REVIEW_TABLE,
) -> JobReport:
    """Write a copy of the stored work orders with locations resolved against the current workshop master table."""
    orders_df = warehouse.read(source).withColumn(
        "service_location_name", clean("service_location_name")
    )
    remapped_df = visits.with_locations(
        orders_df, visits.match_location_names(orders_df, warehouse.read("workshops"))
    )
    written_df = warehouse.table(target).replace(remapped_df)
    is_unresolved = F.col("location_unresolved")
    return log_report(
        target,
        **compute_metrics(
            written_df,
            mapped=F.count_if(~is_unresolved),
            unresolved=F.count_if(is_unresolved),
        ),
    )


def _compute_row_id_offset(orders_df: DataFrame, existing_df: DataFrame | None) -> int:
    """Return the offset to add to form row ids so that appended ids exceed all existing ones."""
    if existing_df is None:
        return 0
    return orders_df.agg(
        F.greatest(
            existing_df.agg(F.max("row_id")).scalar() - F.min(FORM_ROW_ID) + 1, F.lit(0)
        )
    ).first()[0]
