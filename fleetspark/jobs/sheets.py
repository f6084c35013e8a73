"""Jobs that load and backfill the ledger's source sheets."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
    VarcharType,
)

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.jobs.report import WARNING, JobReport, compute_metrics, log_report
from fleetspark.operators.keyed import union_by_name, with_missing_columns
from fleetspark.operators.lineage import temporary_steps
from fleetspark.operators.parallel import run_concurrently, repartition_if_small
from fleetspark.plans import sheets
from fleetspark.plans.assets import VEHICLE_DETAILS
from fleetspark.plans.lines import PART_USAGE, SOURCES
from fleetspark.sources.csv import select_by_headers, read_exports, cast_to_schema
from fleetspark.sources.derived import get_column_maxima
from fleetspark.sources.layouts import Layout, by_range
from fleetspark.sources.loading import (
    LOAD_ID,
    append_load,
    append_new_keys,
    prepare_load,
    split_valid_and_rejected,
)
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse

ORDER_LINE_KEY = ("order_number", "sku")

USAGE_PATCHES_TABLE = "part_usage_patches"
TYPED_USAGE_TABLE = "typed_usage"

TYPED_USAGE_COLUMNS = {
    "created_at": TimestampNTZType(),
    "order_number": VarcharType(100),
    "vehicle_license_plate": VarcharType(50),
    "sku": VarcharType(100),
    "item_name": VarcharType(255),
    "quantity": DecimalType(10, 2),
    "final_price": DecimalType(15, 2),
    "odometer": IntegerType(),
}

_SHEET_LAYOUT = Layout(by_range("row_id"), sort_by=["row_id"])


@temporary_steps()
def load_usage(
    warehouse: Warehouse, upload: DataFrame, target: str = PART_USAGE
) -> JobReport:
    """Enrich an upload with vehicle details and append its new order lines in chronological order.

    The upload's ``row_id`` values must not collide with those of other rows in the target.
    """
    enriched_df = sheets.enrich_upload(
        with_missing_columns(repartition_if_small(upload), SCHEMAS[PART_USAGE]),
        warehouse.read("assets"),
    )
    time_order = [F.isnull("created_at"), "created_at", "row_id"]
    appended_count, input_count = run_concurrently(
        warehouse.spark,
        lambda: append_new_keys(
            warehouse.table(target), enriched_df, ORDER_LINE_KEY, time_order
        ).count(),
        upload.count,
    )
    return log_report(
        "usage_load", appended=appended_count, skipped=input_count - appended_count
    )


@temporary_steps()
def load_exports(
    warehouse: Warehouse,
    folder: str,
    target: str = PART_USAGE,
    settings: Settings = DEFAULT_SETTINGS,
) -> JobReport:
    """Load a folder of CSV exports as one upload, assigning row ids after the current maximum.

    Unreadable files are skipped and listed in the report, whose status is then a warning.
    """
    table = warehouse.table(target)
    max_row_id = (
        (get_column_maxima(table, "row_id")["row_id"] or 0) if table.exists() else 0
    )
    schema = SCHEMAS[PART_USAGE]
    exports = read_exports(warehouse.spark, folder, "row_id")
    upload = cast_to_schema(
        select_by_headers(
            exports.rows, schema.names, settings.headings.get(PART_USAGE, {})
        ),
        schema,
    )
    upload = upload.withColumns(
        {
            "row_id": F.col("row_id") + max_row_id,
            "export_date": F.coalesce("export_date", F.current_date()),
        }
    )
    report = load_usage(warehouse, upload, target)
    if not exports.skipped:
        return report
    skip_reasons = "; ".join(
        f"{file} is {reason}" for file, reason in exports.skipped.items()
    )
    return log_report(
        report.job,
        WARNING,
        skip_reasons,
        **report.figures,
        skipped_files=len(exports.skipped),
    )


@temporary_steps()
def backfill_usage(warehouse: Warehouse) -> JobReport:
    """Backfill blank and placeholder vehicle details in the usage sheet, and save the patches to a table."""
    sheet = warehouse.read_declared(PART_USAGE)
    computed_patches_df = sheets.build_missing_cell_patches(
        repartition_if_small(sheet), warehouse.read("assets")
    )
    patches_df = warehouse.table(USAGE_PATCHES_TABLE).replace(
        computed_patches_df, remarks=["changes"]
    )
    column_aggs = {
        name: F.count_if(F.col("column_name") == name) for name in VEHICLE_DETAILS
    }
    checked_count, patch_metrics, rewritten_count = run_concurrently(
        warehouse.spark,
        sheet.count,
        lambda: compute_metrics(
            patches_df, **column_aggs, cells_changed=F.count_if("changes")
        ),
        lambda: patch_cells(warehouse, PART_USAGE, patches_df.filter("changes")),
    )
    return log_report(
        "usage_backfill",
        rows_checked=checked_count,
        **patch_metrics,
        rows_rewritten=rewritten_count,
    )


def patch_cells(
    warehouse: Warehouse,
    sheet_name: str,
    patches_df: DataFrame,
    columns: Sequence[str] = VEHICLE_DETAILS,
) -> int:
    """Set each cell identified by ``row_id`` and ``column_name`` to ``new_value``; return the rewritten row count.

    The sheet is range-partitioned on ``row_id``, and only patched partitions are rewritten. Input sheets are
    read-only, so the first patch copies the sheet into the warehouse. Nothing is written if there are no patches.
    """
    if patches_df.isEmpty():
        return 0

    def patch_partitions(df: DataFrame) -> DataFrame:
        return sheets.apply_patches(
            with_missing_columns(df, SCHEMAS[sheet_name]), patches_df, columns
        )

    rewritten_df, _ = warehouse.table(sheet_name, _SHEET_LAYOUT).rewrite_around(
        patches_df.select("row_id"), patch_partitions
    )
    return rewritten_df.count()


def reenrich(
    warehouse: Warehouse, sheet_names: Sequence[str] = SOURCES, dry_run: bool = False
) -> DataFrame:
    """Fill the sheets' blank vehicle details from the assets table. A dry run writes nothing.

    Returns the missing-value counts before and after enrichment, per sheet and column.
    """
    if not sheet_names or set(sheet_names) - set(SOURCES):
        raise ValueError(f"choose sheets among {SOURCES}")

    def enrich_and_profile(name: str) -> DataFrame:
        original_df = warehouse.read(name)
        enriched_df = sheets.fill_blanks_from_assets(
            repartition_if_small(original_df), warehouse.read("assets")
        )
        if not dry_run:
            enriched_df = warehouse.table(name).replace(enriched_df)
        return union_by_name(
            sheets.profile_missing_values(df)
            .withColumnRenamed("missing", column)
            .withColumn("sheet", F.lit(name))
            for column, df in (
                ("missing_before", original_df),
                ("missing_after", enriched_df),
            )
        )

    profiles = run_concurrently(
        warehouse.spark,
        *(partial(enrich_and_profile, name) for name in dict.fromkeys(sheet_names)),
    )
    aggs = [
        F.max(name).alias(name)
        for name in ("total_rows", "missing_before", "missing_after")
    ]
    return union_by_name(profiles).groupBy("sheet", "column_name").agg(*aggs)


@temporary_steps()
def append_typed(
    warehouse: Warehouse,
    sheet: DataFrame,
    target: str = TYPED_USAGE_TABLE,
    types: Mapping[str, DataType] = TYPED_USAGE_COLUMNS,
    load: str | None = None,
) -> JobReport:
    """Append rows that conform to ``types`` to ``target``, and the rest, uncast, to ``<target>_rejects``.

    Each row is tagged with the ``load`` id, by default a hash of the whole sheet. A row is skipped only if the same
    load already wrote it with the same position and values. Loads are therefore idempotent: a rerun adds nothing,
    a retry completes a load that failed between the two writes, and a different sheet loads in full. Use a fixed
    id for a growing sheet to append only its new and edited rows. The reported counts sum to the sheet's row count.
    """
    prepared_df, load, input_count = prepare_load(repartition_if_small(sheet), load)
    valid_df, rejected_df = split_valid_and_rejected(prepared_df, types)
    inserted_count, rejected_count = run_concurrently(
        warehouse.spark,
        partial(append_load, warehouse.table(target), valid_df, load),
        partial(append_load, warehouse.table(f"{target}_rejects"), rejected_df, load),
    )
    skipped_count = input_count - inserted_count - rejected_count
    return log_report(
        target,
        message=f"load {load}",
        inserted=inserted_count,
        rejected=rejected_count,
        skipped=skipped_count,
    )


def count_lines_by_load(
    warehouse: Warehouse, target: str = TYPED_USAGE_TABLE
) -> DataFrame:
    """Count accepted and rejected ``lines`` per load, with rejects broken down by ``reject_column``."""
    combined_df = union_by_name(
        [warehouse.read(target).select(LOAD_ID), warehouse.read(f"{target}_rejects")]
    )
    return combined_df.groupBy(LOAD_ID, "reject_column").agg(
        F.count("*").alias("lines")
    )
