"""Skew-resistant window functions.

A standard window sends all rows of a key to one task, and the pool bike alone can account for a third
of the ledger. ``KeyedOrder`` splits such hot keys into slices of consecutive rows. The window is
evaluated within each slice, and one summary row per slice carries state to the other slices, such as
the preceding row count or the last non-null value. Other keys form a single slice, and a table without
hot keys uses a standard window.

Chained windows buffer a task's rows once per sort. Large tables are therefore partitioned explicitly
rather than by Spark's default, which is based on compressed size: each hot slice gets its own task, and
the task count for the remaining keys scales with their row count.

The slice boundaries and the task count are estimated from a small, bounded sample. They only affect
load balancing: the result is the same for any boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetspark.functions.draws import seeded_uniform
from fleetspark.functions.text import ColumnOrName, all_of, as_column
from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import estimated_bytes, is_small

SLICE_ROWS_CONF = "spark.fleetspark.sliceRows"
MAX_SLICES_CONF = "spark.fleetspark.maxSlices"
TASK_ROWS_CONF = "spark.fleetspark.taskRows"

# Slice id. Hot keys use ids from 1, increasing in sort order. Any other key has one id <= 0, which selects its task.
SLICE_COLUMN = "_slice"

_DEFAULT_SLICE_ROWS = 200_000
_DEFAULT_MAX_SLICES = 16_384
_DEFAULT_TASK_ROWS = 200_000
_SAMPLES_PER_SLICE = 8
# Number of tasks that downsample a large table's sampled rows before a single task selects the final sample.
_DOWNSAMPLING_TASKS = 16
# Assumed compressed row size, used to detect tables that are too small to have a hot key.
_BYTES_PER_ROW = 20
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """Row frame bounds for a window aggregate."""

    BEFORE = (Window.unboundedPreceding, -1)
    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate function ``fold``, applied to ``value`` over the window frame ``span``.

    ``join`` merges the result within a slice with the value carried over from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    span: WindowFrame
    join: Callable[[Column, Column], Column]
    # For first/last aggregates: the equivalent that selects a row by sort key, which avoids sorting the slice.
    pick: Callable[[Column, Column], Column] | None = None
    backwards: bool = False

    def summary(self, sort_key: Column) -> Column:
        if self.pick is None:
            return self.fold(self.value)
        return self.pick(self.value, F.when(self.value.isNotNull(), sort_key))


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return WindowAggregate(
        as_column(value),
        F.sum,
        WindowFrame.SO_FAR,
        lambda own, carried: own + F.ifnull(carried, F.lit(0)),
    )


def row_number() -> WindowAggregate:
    """Return the 1-based row number as a 64-bit integer."""
    return running_sum(F.lit(1))


def previous_row(*columns: ColumnOrName) -> WindowAggregate:
    """Return a struct of ``columns`` from the previous row, or null for the first row of a key."""
    return WindowAggregate(
        F.struct(*columns), _last_non_null, WindowFrame.BEFORE, F.coalesce, F.max_by
    )


def last_known(value: ColumnOrName) -> WindowAggregate:
    """Forward fill: return the current value or, if null, the nearest preceding non-null value."""
    return WindowAggregate(
        as_column(value), _last_non_null, WindowFrame.SO_FAR, F.coalesce, F.max_by
    )


def last_non_null_before(value: ColumnOrName) -> WindowAggregate:
    """Return the nearest preceding non-null value, excluding the current row."""
    return WindowAggregate(
        as_column(value), _last_non_null, WindowFrame.BEFORE, F.coalesce, F.max_by
    )


def next_known(value: ColumnOrName) -> WindowAggregate:
    """Backward fill: return the current value or, if null, the nearest following non-null value."""
    return WindowAggregate(
        as_column(value),
        _last_non_null,
        WindowFrame.SO_FAR,
        F.coalesce,
        F.min_by,
        backwards=True,
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(value), F.max, WindowFrame.BEFORE, F.greatest)


def group_first(value: ColumnOrName) -> WindowAggregate:
    """Return the first non-null value across all rows of the key."""
    return WindowAggregate(
        as_column(value), _first_non_null, WindowFrame.ALL, _prefer_carried, F.min_by
    )


def group_last(value: ColumnOrName) -> WindowAggregate:
    """Return the last non-null value across all rows of the key."""
    return WindowAggregate(
        as_column(value), _last_non_null, WindowFrame.ALL, _prefer_carried, F.max_by
    )


def group_min(value: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(value), F.min, WindowFrame.ALL, _prefer_carried)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    return WindowAggregate(as_column(value), F.sum, WindowFrame.ALL, _prefer_carried)


class KeyedOrder:
    """A window partitioned by ``keys`` and sorted by ``order_by`` (nulls last), with unique ``ids`` as tiebreakers.

    Null keys form a regular group. Without keys, the ordering is global. Unless ``sample`` is small, the
    constructor runs one job over a few of its columns. ``sample`` can be any DataFrame with roughly the same
    key distribution as those scanned later, typically a cheaper upstream step. Spark's size estimate ignores
    rows added by an explode, so pass the actual row ``count`` after one. For rows that need several times the
    usual memory (wide or repeatedly sorted rows), ``weight`` divides the target slice and task sizes.
    """

    def __init__(
        self,
        sample: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ids: Sequence[str],
        count: int | None = None,
        weight: int = 1,
    ):
        self.keys, self.ids = list(keys), list(ids)
        self.columns = [*order_by, *ids]
        self._key_hash = f"xxhash64(0{''.join(f', `{key}`' for key in keys)})"
        fields = [self._key_hash]
        for column in self.columns:
            fields += [f"isnull(`{column}`)", f"`{column}`"]
        self.position = F.expr(
            f"struct({', '.join(f'{field} AS f{i}' for i, field in enumerate(fields))})"
        )
        spark = sample.sparkSession
        slice_rows = math.ceil(
            int(spark.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS))) / weight
        )
        task_rows = math.ceil(
            int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS))) / weight
        )
        if count is None and is_small(sample):
            count = estimated_bytes(sample) // _BYTES_PER_ROW
        self.fits_one_slice = count is not None and count < slice_rows
        samples_by_key = (
            [] if self.fits_one_slice else self._draw_positions(sample, slice_rows)
        )
        self._cuts = [
            boundary
            for key_samples in samples_by_key
            for boundary in key_samples[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        ]
        self._tasks = (
            _unsliced_partition_count(
                spark, list(map(len, samples_by_key)), slice_rows, task_rows
            )
            if keys
            else None
        )

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._cuts)

    @property
    def is_hot(self) -> Column:
        """True for rows whose key is split into slices."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in dict(self._cuts))
        return F.expr(f"{self._key_hash} IN ({hashes})" if hashes else "false")

    @property
    def has_key(self) -> Column:
        """True for rows where all key columns are non-null."""
        return all_of(F.isnotnull(key) for key in self.keys)

    @property
    def slice_keys(self) -> list[str]:
        """The shuffle keys used by ``partition``. Within each group, rows are ordered by ``position``."""
        return [*self.keys, SLICE_COLUMN] if self.has_hot_keys else self.keys

    def partition(self, rows: DataFrame) -> DataFrame:
        """Repartition once for multiple ``scan`` calls. Adds ``SLICE_COLUMN``; drop it after the last scan."""
        return (
            rows
            if SLICE_COLUMN in rows.columns
            else self._shuffle(self._with_slice(rows))
        )

    def scan(
        self,
        rows: DataFrame,
        within: Sequence[str] = (),
        outline: DataFrame | None = None,
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Add a column for each window aggregate, partitioned by the keys and the ``within`` columns.

        Hot keys are read twice. If ``rows`` is expensive to compute, pass ``outline`` for the first pass:
        the same rows projected to only the columns needed by the ordering and the aggregates.
        """
        window = Window.partitionBy(*self.slice_keys, *within)
        window_exprs = {
            name: agg.fold(agg.value).over(
                self._frame(window, self.columns, agg, agg.span)
            )
            for name, agg in aggregates.items()
        }
        if not self.has_hot_keys:
            return rows.withColumns(window_exprs)

        is_partitioned = SLICE_COLUMN in rows.columns
        sliced_df = rows if is_partitioned else self._with_slice(rows)
        carry_columns = {name: f"_carried_{name}" for name in aggregates}
        summary_input_df = sliced_df if outline is None else self._with_slice(outline)
        carry_df = self._carries(
            summary_input_df,
            within,
            {carry_columns[name]: aggregates[name] for name in aggregates},
        )
        joined_df = lookup(
            sliced_df, carry_df, [*self.slice_keys, *within], nulls_match=True
        )
        merged_exprs = {
            name: aggregates[name].join(window_exprs[name], F.col(carry_columns[name]))
            for name in aggregates
        }
        if is_partitioned:
            return joined_df.withColumns(merged_exprs).drop(*carry_columns.values())
        return (
            self._shuffle(joined_df)
            .withColumns(merged_exprs)
            .drop(SLICE_COLUMN, *carry_columns.values())
        )

    def fill(
        self, rows: DataFrame, columns: Sequence[str], prefer_later: bool = False
    ) -> DataFrame:
        """Forward fill, then backward fill nulls within each key; ``prefer_later`` reverses the precedence.

        Rows with a null key are neither filled nor used to fill other rows.
        """
        primary, fallback = (
            (next_known, group_last) if prefer_later else (last_known, group_first)
        )
        aggregates = {f"_near_{name}": primary(name) for name in columns}
        aggregates |= {f"_far_{name}": fallback(name) for name in columns}
        has_key = self.has_key
        fill_exprs = {
            name: F.when(
                has_key, F.coalesce(f"_near_{name}", f"_far_{name}")
            ).otherwise(F.col(name))
            for name in columns
        }
        return self.scan(rows, **aggregates).withColumns(fill_exprs).drop(*aggregates)

    def _draw_positions(
        self, sample: DataFrame, slice_rows: int
    ) -> list[list[tuple[int, str]]]:
        """Return each key's sampled rows in sort order, as ``(key hash, position JSON)`` pairs.

        Every ``_SAMPLES_PER_SLICE``-th sample becomes a slice boundary. Once the sample size limit is
        reached, slices and tasks grow in size rather than in number.
        """
        max_slices = int(
            sample.sparkSession.conf.get(MAX_SLICES_CONF, str(_DEFAULT_MAX_SLICES))
        )
        random_value = seeded_uniform("cut", *self.ids)
        sampled_df = sample.filter(random_value < _SAMPLES_PER_SLICE / slice_rows)
        sampled_df = sampled_df.select(
            random_value.alias("draw"), self.position.alias("position")
        )
        if not is_small(sample):
            sampled_df = sampled_df.repartition(_DOWNSAMPLING_TASKS, "draw")
        sampled_df = (
            sampled_df.orderBy("draw")
            .limit(_SAMPLES_PER_SLICE * max_slices)
            .orderBy("position")
        )
        positions = sampled_df.select(
            "position.f0", F.to_json("position", _JSON_OPTIONS)
        ).collect()
        return [
            list(map(tuple, key_samples))
            for _, key_samples in groupby(positions, key=lambda row: row[0])
        ]

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice id, using a binary search over the boundaries for hot keys (one projection per step)."""
        if not self.has_hot_keys:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        is_hot = self.is_hot
        boundaries = [position for _, position in self._cuts]
        rows = rows.withColumns(
            {
                "_position": F.when(is_hot, self.position),
                SLICE_COLUMN: F.when(is_hot, 0),
            }
        )
        array_type = ArrayType(rows.schema["_position"].dataType)
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = F.from_json(
                F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 * 2**bit])}]"),
                array_type,
                _JSON_OPTIONS,
            )
            in_upper_half = (
                F.get(midpoints, SLICE_COLUMN) <= F.col("_position")
            ).eqNullSafe(True)
            rows = rows.withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + in_upper_half.cast("int")
            )
        hash_bucket = (
            F.expr(f"-int(pmod({self._key_hash}, {self._tasks}))")
            if self._tasks
            else F.lit(0)
        )
        return rows.withColumn(
            SLICE_COLUMN, F.ifnull(F.col(SLICE_COLUMN) + 1, hash_bucket)
        ).drop("_position")

    def _shuffle(self, sliced_df: DataFrame) -> DataFrame:
        if self._tasks and self.has_hot_keys:
            # Negative slice ids wrap around to the partitions after those of the hot slices.
            return sliced_df.repartitionById(
                len(self._cuts) + 1 + self._tasks, F.col(SLICE_COLUMN)
            )
        if self._tasks:
            return sliced_df.repartition(self._tasks, *self.keys)
        if self.keys:
            return sliced_df.repartition(*self.slice_keys)
        # Use one partition per slice, in order, so that a globally numbered table is also globally sorted.
        return sliced_df.repartitionById(len(self._cuts) + 2, F.col(SLICE_COLUMN))

    def _carries(
        self,
        sliced_df: DataFrame,
        within: Sequence[str],
        aggregates: dict[str, WindowAggregate],
    ) -> DataFrame:
        """Compute the aggregate values that each slice of a hot key carries over from the key's other slices.

        Groups contained in a single slice need no carry-over and are excluded. Otherwise small groups, such as one
        day's bookings, would make this table too large to broadcast, and the join would shuffle all rows again.
        """
        slice_summaries = (
            sliced_df.filter(self.is_hot)
            .groupBy(*self.slice_keys, *within)
            .agg(
                *(
                    agg.summary(self.position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys, *within)
        carry_exprs = {}
        for name, agg in aggregates.items():
            frame = (
                WindowFrame.ALL if agg.span is WindowFrame.ALL else WindowFrame.BEFORE
            )
            carry_exprs[name] = agg.fold(F.col(name)).over(
                self._frame(window, [SLICE_COLUMN], agg, frame)
            )
        multi_slice_df = slice_summaries.withColumns(
            carry_exprs | {"_slices": F.count("*").over(window)}
        ).filter(F.col("_slices") > 1)
        return materialize(multi_slice_df.drop("_slices"))

    def _frame(
        self,
        window: WindowSpec,
        columns: Sequence[str],
        agg: WindowAggregate,
        frame: WindowFrame,
    ) -> WindowSpec:
        return self._sorted(window, columns, agg.backwards).rowsBetween(*frame.value)

    @staticmethod
    def _sorted(
        window: WindowSpec, columns: Sequence[str], descending: bool = False
    ) -> WindowSpec:
        return window.orderBy(
            *map(F.desc_nulls_first if descending else F.asc_nulls_last, columns)
        )


def time_order(
    sample: DataFrame, keys: Sequence[str], ids: Sequence[str], weight: int = 1
) -> KeyedOrder:
    """Return a ``KeyedOrder`` that sorts each key's rows by ``created_at``, nulls last."""
    return KeyedOrder(sample, keys, ["created_at"], ids, weight=weight)


def required_sort_partitions(spark: SparkSession, count: int) -> int | None:
    """Return the partition count needed to sort ``count`` rows, or None if the session's shuffle partitions suffice."""
    num_partitions = math.ceil(
        count / int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
    )
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def sort_with_scaled_partitions(
    rows: DataFrame, count: int, *order_by: Column
) -> DataFrame:
    """Sort like ``orderBy``, scaling the number of partitions with the row ``count`` to limit their size."""
    num_partitions = required_sort_partitions(rows.sparkSession, count)
    return (
        rows.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
        if num_partitions
        else rows.orderBy(*order_by)
    )


def _unsliced_partition_count(
    spark: SparkSession, sample_counts: Sequence[int], slice_rows: int, task_rows: int
) -> int | None:
    """Return the partition count needed for unsliced keys, or None if the whole table fits in one task."""
    samples_per_task = task_rows * _SAMPLES_PER_SLICE / slice_rows
    if sum(sample_counts) <= samples_per_task:
        return None
    unsliced_samples = sum(
        count for count in sample_counts if count <= _SAMPLES_PER_SLICE
    )
    return max(
        math.ceil(unsliced_samples / samples_per_task),
        spark.sparkContext.defaultParallelism,
    )


def _first_non_null(value: Column) -> Column:
    return F.first(value, ignorenulls=True)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _prefer_carried(own: Column, carried: Column) -> Column:
    return F.coalesce(carried, own)
