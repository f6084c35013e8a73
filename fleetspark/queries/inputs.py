"""Read report input tables from a directory or a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions.text import clean_string_columns
from fleetspark.jobs.ledger import (
    LEDGER_TABLE,
    read_ledger_with_decisions,
    get_ledger_table,
)
from fleetspark.operators.keyed import conform
from fleetspark.operators.parallel import repartition_if_small
from fleetspark.plans.history import HistoryFilter
from fleetspark.sources.layouts import month_partition_filter
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse

DataSource = str | Warehouse


def as_warehouse(spark: SparkSession, data: DataSource) -> Warehouse:
    return data if isinstance(data, Warehouse) else Warehouse(spark, data)


def read_table(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return as_warehouse(spark, data).read_declared(name)


def read_tables(spark: SparkSession, data: DataSource, *names: str) -> list[DataFrame]:
    return [read_table(spark, data, name) for name in names]


def read_work_orders(spark: SparkSession, data: DataSource, *columns: str) -> DataFrame:
    """Read ``row_id`` and the given columns from the work orders table, cleaning string values."""
    return clean_string_columns(
        read_table(spark, data, "work_orders"), "row_id", *columns
    )


def read_order_texts(spark: SparkSession, data: DataSource, *columns: str) -> DataFrame:
    """Like ``read_work_orders``, but repartition a small table so that free-text processing uses all cores."""
    return clean_string_columns(
        repartition_if_small(read_table(spark, data, "work_orders")), "row_id", *columns
    )


def read_decided_units(
    spark: SparkSession, data: DataSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the full ledger with each unit's age, counters and coverage, computing them if they are not stored."""
    return read_ledger_with_decisions(as_warehouse(spark, data), settings)


def read_pruned_decided_units(
    spark: SparkSession, data: DataSource, criteria: HistoryFilter, settings: Settings
) -> DataFrame:
    """Read the month partitions needed by ``criteria``, or the full ledger if a matching unit's coverage is not yet computed."""
    pruned = _read_ledger_partitions(spark, data, criteria)
    if "warranty_coverage" in pruned.columns:
        candidates = replace(criteria, warranty_coverage=None).apply(pruned, settings)
        if candidates.filter(F.isnull("warranty_coverage")).isEmpty():
            return pruned
    return read_decided_units(spark, data, settings)


def read_pruned_ledger(
    spark: SparkSession, data: DataSource, criteria: HistoryFilter, settings: Settings
) -> DataFrame:
    """Read the ledger with partition and column pruning. Coverage is computed only if ``criteria`` filters on it."""
    if criteria.by_coverage:
        return read_pruned_decided_units(spark, data, criteria, settings)
    return conform(
        _read_ledger_partitions(spark, data, criteria), SCHEMAS[LEDGER_TABLE]
    )


def read_filtered_units(
    spark: SparkSession, data: DataSource, criteria: HistoryFilter, settings: Settings
) -> DataFrame:
    """Read the ledger units that match ``criteria``."""
    return criteria.apply(read_pruned_ledger(spark, data, criteria, settings), settings)


def _read_ledger_partitions(
    spark: SparkSession, data: DataSource, criteria: HistoryFilter
) -> DataFrame:
    return get_ledger_table(as_warehouse(spark, data)).read(
        month_partition_filter(criteria.period.first, criteria.period.last)
    )
