"""A serving copy of the ledger, including warranty decisions, for lookups by vehicle, order or part.

The table is range-partitioned on ``log_id``, so a nightly load rewrites only the last partitions. Bloom filters
prune row groups for plate and order lookups. A given part appears in nearly every row group, so rows are
sorted by SKU to allow page-level skipping instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.text import ColumnOrName
from fleetspark.jobs.report import DONE, WARNING, JobReport, compute_metrics, log_report
from fleetspark.operators.keyed import conform, last_per_key, lookup, union_by_name
from fleetspark.operators.lineage import materialize, temporary_steps
from fleetspark.operators.parallel import is_broadcastable
from fleetspark.plans import history
from fleetspark.plans.history import LOOKUP_KEYS, Period
from fleetspark.sources.layouts import Layout, by_range
from fleetspark.sources.warehouse import Warehouse

SERVED_LEDGER_TABLE = "served_ledger"

_LAYOUT = Layout(
    by_range("log_id"), sort_by=["sku", "vehicle_plate"], searched=LOOKUP_KEYS
)


@temporary_steps()
def load_units(warehouse: Warehouse, units: DataFrame) -> JobReport:
    """Upsert units into the serving table on ``log_id`` in a single write.

    Unchanged units are skipped, so repeating a load modifies no files. Duplicate ids resolve to the most recently
    ingested row. Rows with a null id cannot be upserted, so they are dropped and the report status is a warning.
    """
    table = warehouse.table(SERVED_LEDGER_TABLE, _LAYOUT)
    dedup_order = ["ingested_at", F.xxhash64(*units.columns)]
    units = materialize(units.select("log_id", *units.drop("log_id").columns))
    metrics = compute_metrics(
        units, received=F.count("*"), without_id=F.count_if(F.isnull("log_id"))
    )
    incoming_df = _deduplicate_by_log_id(
        units.dropna(subset=["log_id"]) if metrics["without_id"] else units, dedup_order
    )
    if (existing_df := table.read_around(units)) is not None:
        existing_structs_df = conform(existing_df, incoming_df.schema).select(
            "log_id", F.struct("*").alias("_held")
        )
        joined_df = lookup(incoming_df, existing_structs_df, ["log_id"])
        incoming_df = joined_df.filter(
            ~F.equal_null("_held", F.struct(incoming_df.columns))
        ).drop("_held")
    written_count = table.upsert(incoming_df, ["log_id"]).count()
    return log_report(
        SERVED_LEDGER_TABLE,
        WARNING if metrics["without_id"] else DONE,
        **metrics,
        written=written_count,
    )


def lookup_units(
    warehouse: Warehouse, column: str, values: Sequence[str], period: Period = Period()
) -> DataFrame:
    """Return the period's units whose ``column`` is in ``values``, ranked and counted by ``rank_newest_first``."""
    if column not in LOOKUP_KEYS:
        raise ValueError(f"units are looked up by one of {LOOKUP_KEYS}, not {column!r}")
    matched_df = warehouse.read(SERVED_LEDGER_TABLE).filter(
        F.col(column).isin(list(values)) & period.holds()
    )
    return history.rank_newest_first(materialize(matched_df))


def _deduplicate_by_log_id(
    units: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the last row per ``log_id``. If the duplicate ids can be broadcast, only their rows are shuffled."""
    key = ["log_id"]
    duplicate_ids_df = materialize(
        units.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_ids_df.isEmpty():
        return units
    if not is_broadcastable(duplicate_ids_df):
        return last_per_key(units, key, order)
    unique_df, duplicates_df = (
        lookup(units, duplicate_ids_df, key, how) for how in ("left_anti", "left_semi")
    )
    return union_by_name([unique_df, last_per_key(duplicates_df, key, order)])
