"""Truncate lineage by materializing intermediate results to storage that survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakSet

from pyspark.sql import DataFrame

from fleetspark.files import TemporaryFolder
from fleetspark.operators.parallel import run_concurrently
from fleetspark.session import get_shared_dir

# Temporary files are only read a few times before deletion, so skip the _SUCCESS marker.
_TEMP_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Dictionary encoding and statistics roughly double the write cost. Zstandard keeps the files small without them.
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_active_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("open_steps")
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def materialize(rows: DataFrame, wide: bool = False) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and return a DataFrame that reads them back.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives Spark an accurate size
    for broadcast decisions. Set ``wide`` for tables with dozens of columns: it disables dictionary
    encoding and statistics, which speeds up the write but prevents data skipping on read.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, get_shared_dir(spark), "fleetspark-step")
    _active_temp_folders.get([]).append(folder)
    rows.write.options(
        **_TEMP_WRITE_OPTIONS, **(_PLAIN_PARQUET_OPTIONS if wide else {})
    ).mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.location)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def materialize_once(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless it is already the direct result of ``materialize``."""
    return rows if rows in _materialized_dfs else materialize(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote within this context.

    Without it, the files remain until the application ends. It can decorate a job or a micro-batch
    handler, provided that the function does not return a DataFrame that depends on those files.
    """
    folders = []
    token = _active_temp_folders.set(folders)
    try:
        yield
    finally:
        _active_temp_folders.reset(token)
        for folder in folders:
            folder.remove()
