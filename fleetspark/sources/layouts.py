"""Partitioning and file layouts that limit the files touched by small writes and lookups."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.keyed import union_by_name

# Config key for the minimum target partition size of tables with size-based partitioning.
PARTITION_BYTES_KEY = "spark.fleetspark.partitionBytes"
PARTITION_COLUMN = "_partition"

# Builds a SQL partition expression from a partition count and the DataFrames that will make up the table.
Partitioner = Callable[[int, Sequence[DataFrame]], str]

_DEFAULT_PARTITION_BYTES = 512 * 1024
_PARTITION_SCALING_THRESHOLD = 256
_UNDATED_PARTITION = 999_999


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and Bloom filter settings for a table.

    ``partition_by`` is an integer-valued SQL expression, or a ``Partitioner`` that builds one from the table size.
    Rows are sorted within files by ``sort_by``, so Parquet page statistics can prune on its first column.
    The ``searched`` columns get Bloom filters, which let lookups skip row groups without the requested values.
    """

    partition_by: str | Partitioner | None = None
    sort_by: Sequence[str] = ()
    searched: Sequence[str] = ()


def by_month(column: str) -> str:
    """Return a ``yyyyMM`` partition expression, with a final partition for null dates."""
    return f"ifnull(year({column}) * 100 + month({column}), {_UNDATED_PARTITION})"


def month_partition_filter(start_date: date | None, end_date: date | None) -> Column:
    """Return a filter for the ``by_month`` partitions covering an inclusive date range. Either bound may be None."""
    partition_col = F.col(PARTITION_COLUMN)
    start_filter = (
        partition_col >= start_date.year * 100 + start_date.month
        if start_date
        else F.lit(True)
    )
    return (
        start_filter & (partition_col <= end_date.year * 100 + end_date.month)
        if end_date
        else start_filter
    )


def by_hash(*keys: str) -> Partitioner:
    """Partition evenly by hash, for keys that are updated in no particular order."""
    return (
        lambda num_partitions, _: f"pmod(xxhash64({', '.join(keys)}), {num_partitions})"
    )


def by_month_and_hash(column: str, *keys: str) -> Partitioner:
    """Partition by month, splitting months into hash buckets on the keys as they grow.

    Writing current rows does not touch earlier months, and a late row touches only one bucket of its month.
    """

    def build_partition_expr(num_partitions: int, dfs: Sequence[DataFrame]) -> str:
        month_expr = by_month(column)
        num_months = (
            union_by_name(df.selectExpr(f"{month_expr} AS month") for df in dfs)
            .distinct()
            .count()
            if num_partitions > 1
            else 1
        )
        num_buckets = math.ceil(num_partitions / max(num_months, 1))
        return (
            f"{month_expr} * {num_buckets}L + {by_hash(*keys)(num_buckets, dfs)}"
            if num_buckets > 1
            else month_expr
        )

    return build_partition_expr


def by_range(column: str) -> Partitioner:
    """Partition a sequential ID into equal-width ranges to co-locate recent rows, which change most often.

    Higher IDs create new partitions. Far beyond the current range they wrap around, which caps the partition count.
    """

    def build_partition_expr(num_partitions: int, dfs: Sequence[DataFrame]) -> str:
        bound_exprs = (F.zeroifnull(agg_fn(column)) for agg_fn in (F.min, F.max))
        min_value, max_value = (
            union_by_name(df.select(column) for df in dfs).agg(*bound_exprs).first()
        )
        width = min((max_value - min_value) // num_partitions + 1, 2**62)
        return f"ifnull(pmod({column} div {width}, {8 * num_partitions}), 0)"

    return build_partition_expr


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the target partition count for a table of the given size.

    Beyond a few hundred partitions, count and size grow at the same rate: 1 TB gets 23,000 partitions of about 45 MB.
    """
    linear_count = size_bytes // int(
        spark.conf.get(PARTITION_BYTES_KEY, str(_DEFAULT_PARTITION_BYTES))
    )
    return max(
        1, min(linear_count, math.isqrt(linear_count * _PARTITION_SCALING_THRESHOLD))
    )


def get_bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet write options for Bloom filters that stay selective when looking up a few thousand values."""
    if not columns:
        return {}
    column_options = {"enabled": "true", "fpp": "0.00001", "candidates.number": "10"}
    return {
        # This many distinct values fill a maximum-size (1 MB) filter. Row groups with fewer get a smaller one.
        "parquet.block.row.count.limit": "250000",
        "parquet.page.row.count.limit": "5000",
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{
            f"parquet.bloom.filter.{key}#{column}": value
            for column in columns
            for key, value in column_options.items()
        },
    }
