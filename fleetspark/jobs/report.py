"""Status and metrics reporting for job runs."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

log = logging.getLogger("fleetspark.jobs")

DONE = "done"
SKIPPED = "skipped"
WARNING = "warning"
FAILED = "failed"


@dataclass(frozen=True)
class JobReport:
    job: str
    status: str = DONE
    figures: dict[str, float | None] = field(default_factory=dict)
    message: str | None = None

    def __getitem__(self, metric: str):
        return self.figures[metric]

    def __str__(self) -> str:
        details = [f"{name}={value}" for name, value in self.figures.items()] + [
            self.message
        ]
        return " ".join(filter(None, [f"{self.job}: {self.status}", *details]))


def log_report(
    job: str, status: str = DONE, message: str | None = None, **metrics: float | None
) -> JobReport:
    """Build, log and return a job report."""
    report = JobReport(job, status, metrics, message)
    log.log(
        {WARNING: logging.WARNING, FAILED: logging.ERROR}.get(status, logging.INFO),
        "%s",
        report,
    )
    return report


def compute_metrics(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute the named aggregates in a single pass and return them as a dict."""
    return (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
