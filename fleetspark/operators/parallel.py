"""Table size estimation and parallelism helpers for compute-heavy work on small data."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Below this compressed size, a table is cheap to shuffle and may have too few row groups to read in parallel.
SMALL_TABLE_BYTES_CONF = "spark.fleetspark.smallTableBytes"

_DEFAULT_SMALL_TABLE_BYTES = 128 * 1024 * 1024
_BYTES_PER_TASK = 256 * 1024


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. No data is read."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is below ``SMALL_TABLE_BYTES_CONF``. Affects query plans, never results."""
    return estimated_bytes(rows) < int(
        rows.sparkSession.conf.get(
            SMALL_TABLE_BYTES_CONF, str(_DEFAULT_SMALL_TABLE_BYTES)
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_values(values_df: DataFrame) -> DataFrame:
    """Repartition distinct values across all cores; Spark would otherwise coalesce such small data into one task."""
    return values_df.repartition(values_df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table by its first column to parallelize expensive parsing.

    A sheet exported as one row group would otherwise be parsed by a single task. Larger tables are returned unchanged.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // _BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 1 and is_small(df)
        else df
    )
