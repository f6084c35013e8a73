"""Ingest spreadsheet exports and database tables into the warehouse.

Each import overwrites its target table, so an unreadable file fails the import: skipping the file would
publish a table with missing rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.jobs.report import JobReport, log_report
from fleetspark.operators.keyed import conform
from fleetspark.operators.lineage import temporary_steps
from fleetspark.operators.parallel import run_concurrently
from fleetspark.plans.intake import union_forms
from fleetspark.sources.csv import select_by_headers, read_exports, cast_to_schema
from fleetspark.sources.database import Database
from fleetspark.sources.schemas import FORM_SCHEMAS, SCHEMAS
from fleetspark.sources.warehouse import Warehouse

INTAKE_FORMS_TABLE = "intake_forms"


@temporary_steps()
def import_sheet(
    warehouse: Warehouse, name: str, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Overwrite an input table, such as the assets or the catalog, with the CSV exports in ``folder``."""
    df = _read_sheet(warehouse, folder, SCHEMAS[name], settings.headings.get(name, {}))
    return log_report(name, rows=warehouse.table(name).replace(df).count())


@temporary_steps()
def import_forms(
    warehouse: Warehouse, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> JobReport:
    """Overwrite the intake forms table with CSV exports read from one subfolder per form, such as ``S1``."""
    schema = SCHEMAS[INTAKE_FORMS_TABLE]
    header_aliases = settings.headings.get(INTAKE_FORMS_TABLE, {})

    def read_form(source: str) -> DataFrame:
        form_schema = StructType([schema["row_id"], *FORM_SCHEMAS[source.lower()]])
        return _read_sheet(warehouse, f"{folder}/{source}", form_schema, header_aliases)

    form_dfs = run_concurrently(
        warehouse.spark, *(partial(read_form, source) for source in settings.forms)
    )
    intake_df = conform(
        union_forms(dict(zip(settings.forms, form_dfs)), settings), schema
    )
    return log_report(
        INTAKE_FORMS_TABLE,
        forms=len(form_dfs),
        rows=warehouse.table(INTAKE_FORMS_TABLE).replace(intake_df).count(),
    )


def import_query(
    warehouse: Warehouse,
    name: str,
    database: Database,
    sql: str,
    partition_column: str | None = None,
) -> JobReport:
    """Overwrite a table with a query result, read in parallel on the integer ``partition_column`` if given."""
    return log_report(
        name,
        rows=warehouse.table(name)
        .replace(database.query(warehouse.spark, sql, partition_column))
        .count(),
    )


def _read_sheet(
    warehouse: Warehouse, folder: str, schema: StructType, header_aliases: dict
) -> DataFrame:
    """Read CSV exports and cast them to ``schema``. Any ``row_id`` numbers rows by file name, then file position."""
    exports = read_exports(
        warehouse.spark, folder, "row_id" if "row_id" in schema.names else None
    )
    if exports.skipped:
        raise OSError(f"cannot read {', '.join(exports.skipped)}")
    mapped_df = select_by_headers(exports.rows, schema.names, header_aliases)
    if not set(mapped_df.columns) - {"row_id"}:
        raise ValueError(f"no heading in {folder} names a column of the table")
    return cast_to_schema(mapped_df, schema)
