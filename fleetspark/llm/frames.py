"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.operators.lineage import materialize, temporary_steps

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLICE_BITS = 10


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.col("text").cast("string").alias("text")


def row_key() -> Column:
    """Return a 64-bit hash key for a document that does not rely on ``doc_id`` being non-null or unique."""
    return F.xxhash64(doc_id(), text()).alias("row_key")


def wrap_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each document in a ``row`` struct so its column names cannot collide with the added ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the struct from ``wrap_rows`` and append ``results``, replacing any columns of the same name."""
    cols = [
        F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(*cols, *(result.alias(name) for name, result in results.items()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage, truncating their lineage, and clean up upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables stored in this context on exit. Yields a ``store`` function for tables that must outlive it."""
    outer_context = copy_context()
    with temporary_steps():
        yield partial(outer_context.run, store)


def stores_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete the intermediate tables it stored."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_steps() as store_result:
            return store_result(build(*args, **kwargs))

    return wrapper


def broadcast_cached(spark: SparkSession, build: Callable, *data) -> Callable:
    """Broadcast plain ``data`` of bounded size and return a getter for ``build(*data)``, cached per process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


def compute_slice_offsets(rows: DataFrame, key: str, amount: Column) -> DataFrame:
    """Compute the offsets for a running total per ``key``, ordered by the random 64-bit ``draw`` column.

    The leading bits of ``draw`` split each key into 1,024 slices, so no single task processes a whole key. Returns
    ``key``, ``slice``, ``total`` (the sum for the slice) and ``earlier`` (the sum for the key's preceding slices).
    """
    slices = rows.groupBy(key, _slice_id(key)).agg(
        F.min("draw").alias("draw"), F.sum(amount).alias("total")
    )
    offset = F.sum("total").over(Window.partitionBy(key).orderBy("draw")) - F.col(
        "total"
    )
    return slices.select(key, "slice", "total", offset.alias("earlier"))


def with_running_total(
    rows: DataFrame,
    offsets: DataFrame,
    key: str,
    amount: Column,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``amount`` per ``key``, and any extra columns of ``offsets``.

    ``offsets`` comes from ``compute_slice_offsets``.
    """
    window = (
        Window.partitionBy("slice")
        .orderBy("draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.withColumn("slice", _slice_id(key)).join(
        offsets.drop(key, "total"), "slice"
    )
    return joined.withColumn(
        "before", F.col("earlier") + F.sum(amount).over(window) - amount
    ).drop("slice", "earlier")


def _slice_id(key: str) -> Column:
    return F.xxhash64(F.isnull(key), key, F.shiftright("draw", 64 - _SLICE_BITS)).alias(
        "slice"
    )
