"""Pipelines that run jobs sequentially, each reading the previous job's output."""

from collections.abc import Sequence

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.files import HadoopFiles
from fleetspark.jobs import ledger, service_items, sheets, work_orders
from fleetspark.jobs.report import FAILED, SKIPPED, WARNING, JobReport, log_report
from fleetspark.sources.warehouse import Warehouse


def refresh_ledger(
    warehouse: Warehouse,
    unit_id: Sequence[str] = ("log_id",),
    settings: Settings = DEFAULT_SETTINGS,
) -> list[JobReport]:
    """Backfill the usage sheet, rebuild the ledger and publish the partner extract.

    A failed rebuild raises before any extract is published. A failed extract only logs a warning, since
    the rebuilt ledger is valid without it.
    """
    reports = [sheets.backfill_usage(warehouse)]
    try:
        reports.append(ledger.rebuild(warehouse, settings))
    except Exception as error:
        log_report("ledger_rebuild", FAILED, str(error))
        raise
    try:
        reports.append(ledger.publish_partner_extract(warehouse, unit_id, settings))
    except Exception as error:
        reports.append(log_report(ledger.PARTNER_EXTRACT_TABLE, WARNING, str(error)))
    return reports


def run_forms_to_ledger(
    warehouse: Warehouse, run_id: str, settings: Settings = DEFAULT_SETTINGS
) -> list[JobReport]:
    """Rebuild work orders from the intake forms, then service items, then the ledger.

    Each completed job writes a marker file under ``run_id`` (for example, the date of a nightly run).
    Rerunning with the same ``run_id`` skips jobs that already have a marker.
    """
    jobs = {
        "work_orders": lambda: work_orders.load_work_orders(
            warehouse, settings=settings
        ),
        "service_items": lambda: service_items.build_service_items(warehouse, settings),
        "ledger_rebuild": lambda: ledger.rebuild(warehouse, settings),
    }
    files, reports = HadoopFiles(warehouse.spark), []
    for name, job in jobs.items():
        marker_path = f"{warehouse.root}/_runs/{run_id}/{name}.txt"
        if files.exists(marker_path):
            reports.append(
                log_report(name, SKIPPED, f"already finished in run {run_id}")
            )
        else:
            reports.append(job())
            files.publish_text(marker_path, str(reports[-1]))
    return reports
