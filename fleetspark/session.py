"""Spark session setup and the shared directory for intermediate tables."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from fleetspark.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use RocksDB to keep non-expiring streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which wide cleaning projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job has a few hundred stages whose generated code is reused across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("fleetspark").config(
        map={**_RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary subdirectory of the shared directory. It is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_dir(spark), f"fleetspark-{label}").location
