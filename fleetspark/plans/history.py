"""Filtering, pagination and pivot queries over the service history in the ledger."""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.config import DEFAULT_SETTINGS, Settings
from fleetspark.functions import labels
from fleetspark.functions.text import all_of
from fleetspark.functions.times import truncate_to_month, timestamp_literal
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import KeyedOrder, group_sum, row_number, time_order
from fleetspark.operators.patterns import contains_pattern
from fleetspark.plans.warranty import (
    with_counters,
    with_coverage,
    fill_missing_decisions,
)

# Sentinel value that dashboards send for a disabled filter.
ALL = "All"

FACET_COLUMNS = (
    "vehicle_plate",
    "item_name",
    "customer_type",
    "warranty_status",
    "sku",
    "service_location_name",
)

# Columns that support lookups on a stored ledger without a full table scan.
LOOKUP_KEYS = ("vehicle_plate", "order_number", "sku")

# Pages that end within this many rows use a top-k query; deeper pages use distributed row numbering.
TOP_K_ROWS = 100_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. Either bound is optional."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def parse(cls, first: str | None, last: str | None) -> "Period":
        """Build a period from ``yyyy-MM-dd`` strings. Raise ``ValueError`` if either is invalid."""
        return cls(*(date.fromisoformat(day) if day else None for day in (first, last)))

    @classmethod
    def day(cls, day: date) -> "Period":
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def start(self) -> datetime | None:
        return self.first and datetime.combine(self.first, time.min)

    @property
    def end(self) -> datetime | None:
        return self.last and datetime.combine(self.last, time.max)

    def holds(self, column: str = "created_at") -> Column:
        """Return a range predicate on ``column``, using plain comparisons to allow predicate pushdown."""
        lower_bound = (
            [F.col(column) >= timestamp_literal(self.start)] if self.start else []
        )
        upper_bound = [F.col(column) <= timestamp_literal(self.end)] if self.end else []
        return all_of(lower_bound + upper_bound)


@dataclass(frozen=True)
class HistoryFilter:
    """Ledger filters, combined with AND. A filter set to ``None`` or ``"All"`` is ignored."""

    vehicle_plate: str | None = None
    item_name: str | None = None
    customer_type: str | None = None
    warranty_status: str | None = None
    warranty_coverage: str | None = None
    sku: str | None = None
    service_location_name: str | None = None
    location_category: str | None = None
    order_number: str | None = None
    order_pattern: str | None = None
    excluded_skus: Sequence[str] = ()
    period: Period = Period()

    @property
    def by_coverage(self) -> bool:
        return self.warranty_coverage not in (None, ALL)

    def apply(
        self, ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        active_filters = {
            name: value
            for name, value in vars(self).items()
            if value is not None and value != ALL
        }
        equality_columns = (*FACET_COLUMNS, "warranty_coverage", "order_number")
        predicates = [
            F.col(name) == active_filters[name]
            for name in equality_columns
            if name in active_filters
        ]
        predicates.append(self.period.holds())
        if self.excluded_skus:
            predicates.append(
                F.isnull("sku") | ~F.col("sku").isin(list(self.excluded_skus))
            )
        if "location_category" in active_filters:
            predicates.append(
                labels.location_category("service_location_name", settings.sites)
                == self.location_category
            )
        if "order_pattern" in active_filters:
            predicates.append(contains_pattern(self.order_pattern, "order_number"))
        return ledger.filter(all_of(predicates))


UNFILTERED = HistoryFilter()


def page(
    units: DataFrame,
    number: int = 1,
    size: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one page of units, newest first, with ``position``, ``total_count`` and ``location_category``."""
    if number < 1 or size < 1:
        raise ValueError("page numbers and sizes start at 1")
    end = number * size
    if end <= TOP_K_ROWS:
        sort_order = [F.desc_nulls_last("created_at"), F.asc_nulls_last("log_id")]
        position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
        ranked_df = (
            units.orderBy(*sort_order).limit(end).withColumn("position", position)
        )
    else:
        ranked_df = rank_newest_first(units).drop("hits")
    return ranked_df.filter(F.col("position").between(end - size + 1, end)).withColumns(
        {
            "total_count": units.agg(F.count("*")).scalar(),
            "location_category": labels.location_category(
                "service_location_name", settings.sites
            ),
        }
    )


def rank_newest_first(units: DataFrame) -> DataFrame:
    """Add each unit's ``position`` (newest first, null timestamps last) and the total row count as ``hits``."""
    with_age_df = units.withColumn(
        "_age", timestamp_literal(datetime(1970, 1, 1)) - F.col("created_at")
    )
    order = KeyedOrder(with_age_df, [], ["_age"], ["log_id"])
    return order.scan(
        with_age_df, position=row_number(), hits=group_sum(F.lit(1))
    ).drop("_age")


def get_facet_values(
    ledger: DataFrame, columns: Sequence[str] = FACET_COLUMNS
) -> DataFrame:
    """Return the sorted distinct values of each facet column, computed in a single scan."""
    values_df = materialize(
        ledger.unpivot([], list(columns), "facet", "value").dropna().distinct()
    )
    return KeyedOrder(values_df, ["facet"], [], ["value"]).scan(
        values_df, position=row_number()
    )


def cohort_timeline(
    decided: DataFrame, criteria: HistoryFilter, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the units that match ``criteria`` and have a plate, with their installation ``month``."""
    filtered_df = criteria.apply(decided, settings).filter(F.isnotnull("vehicle_plate"))
    return filtered_df.withColumn("month", truncate_to_month("created_at"))


def most_active_vehicle(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows of the plate with the most units, with that count in ``units``."""
    counts_df = (
        ledger.filter(F.isnotnull("vehicle_plate"))
        .groupBy("vehicle_plate")
        .agg(F.count("*").alias("units"))
    )
    return ledger.join(
        F.broadcast(counts_df.orderBy(F.desc("units"), "vehicle_plate").limit(1)),
        "vehicle_plate",
    )


def replacement_matrix(
    ledger: DataFrame,
    assets: DataFrame,
    catalog: DataFrame,
    criteria: HistoryFilter = UNFILTERED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build each vehicle's matrix of spare parts by replacement number, with one row per non-empty cell.

    A cell holds the odometer reading and is highlighted for a package unit or the first unit of a new
    year cycle. These flags are computed on the full ledger, while ``column_no`` counts only filtered units.
    """
    history_order = time_order(ledger, ["vehicle_plate"], ["log_id"])
    if "warranty_coverage" in ledger.columns:
        ledger = fill_missing_decisions(ledger, assets, catalog, settings)
    else:
        ledger = with_coverage(
            with_counters(ledger, assets, history_order), catalog, settings
        )
    filtered_df = criteria.apply(ledger, settings).filter(
        F.isnotnull("vehicle_plate") & F.isnotnull("item_name")
    )
    is_package = F.col("warranty_coverage") == labels.PACKAGE_SERVICE
    is_reset = (F.col("total_no") > 1) & (F.col("yearly_no") == 1)
    return history_order.scan(
        filtered_df, ["item_name"], column_no=row_number()
    ).select(
        "vehicle_plate",
        "item_name",
        "column_no",
        "log_id",
        F.ifnull(F.format_number("odometer", 0), F.lit("-")).alias("cell"),
        is_package.alias("is_package"),
        is_reset.alias("is_reset"),
        (is_package | is_reset).alias("highlighted"),
    )


def pivot_to_grid(matrix_df: DataFrame, width: int = 12) -> DataFrame:
    """Pivot the matrix to a wide spreadsheet layout, marking highlighted cells with an asterisk.

    A spare part with more than ``width`` replacements wraps onto additional rows. The ``after`` column
    holds the number of replacements that precede each row.
    """
    column_index = (F.col("column_no") - 1) % width
    cells_df = matrix_df.select(
        "vehicle_plate",
        "item_name",
        (F.col("column_no") - 1 - column_index).alias("after"),
        F.concat(F.lit("no_"), column_index + 1).alias("heading"),
        F.concat("cell", F.when(F.col("highlighted"), "*").otherwise("")).alias("cell"),
    )
    pivot_values = [f"no_{number}" for number in range(1, width + 1)]
    return (
        cells_df.groupBy("vehicle_plate", "item_name", "after")
        .pivot("heading", pivot_values)
        .agg(F.max("cell"))
    )
