"""Pack tokenized document chunks into fixed-length training sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.frames import compute_slice_offsets, store, with_running_total
from fleetspark.llm.packing_plan import Allocation, plan_sequences


def pack(
    chunks: DataFrame, seq_len: int, max_depth: int = 3, max_padding: float = 1.0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``. Both are zero-based and contiguous.

    Some length distributions pack poorly, such as chunks that are all just over half of ``seq_len``. If the padding
    ratio would exceed ``max_padding``, chunks are split into several rows, each with its own ``start``, ``length``
    and ``ids``. By default, no chunks are split.

    Only the length histogram is collected to the driver, and the broadcast plan describes ranges of equal-length
    chunks. Each chunk is then assigned by its rank among chunks of the same length, in a deterministic
    pseudorandom order. Duplicate chunks are all packed, and empty input returns no rows.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding is a share from 0 to 1")
    spark = chunks.sparkSession
    chunks = store(
        chunks.drop("sequence_id", "offset").withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    histogram = np.zeros(seq_len + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        if not 0 < length <= seq_len:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {seq_len}"
            )
        histogram[length] = count
    allocations = plan_sequences(histogram, max_depth, max_padding=max_padding)
    plan = np.array(allocations, np.int64).reshape(-1, len(Allocation._fields))
    plan = F.broadcast(
        spark.createDataFrame(pa.table(list(plan.T.copy()), Allocation._fields))
    )

    chunk_keys = store(
        chunks.select(
            "_serial",
            "length",
            F.xxhash64(*chunks.drop("_serial").columns).alias("draw"),
        )
    )
    ranked = with_running_total(
        chunk_keys,
        compute_slice_offsets(chunk_keys, "length", F.lit(1)),
        "length",
        F.lit(1),
        ["_serial"],
    )
    relative_rank = F.col("before") - F.col("first")
    allocated = ranked.join(plan, "length").filter(
        (relative_rank >= 0) & (relative_rank < F.col("count"))
    )
    assignments = allocated.withColumn(
        "sequence_id",
        F.col("first_sequence") + F.call_function("div", relative_rank, F.col("each")),
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(
        F.desc("take"), "length", "before", "skip"
    )
    offset = F.sum("take").over(longest_first) - F.col("take")
    assignments = assignments.select(
        "_serial",
        F.struct("skip", "take").alias("_part"),
        "sequence_id",
        offset.alias("offset"),
    )

    skip = F.col("_part.skip")
    take = F.col("_part.take")
    bytes_per_id = _bytes_per_token_id()
    ids = F.substring(
        "ids", (bytes_per_id * skip + 1).cast("int"), (bytes_per_id * take).cast("int")
    )
    parts = chunks.join(store(assignments), "_serial")
    return parts.withColumns(
        {"start": F.col("start") + skip, "length": take, "ids": ids}
    ).drop("_serial", "_part")


def assemble_sequences(packed: DataFrame, seq_len: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.max(_bytes_per_token_id()).alias("width")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    ids = F.rpad(
        concatenated,
        F.col("width") * seq_len,
        F.substring(F.lit(pad_id.to_bytes(8, "little")), 1, F.col("width")),
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _bytes_per_token_id() -> Column:
    return (F.length("ids") / F.col("length")).cast("int")
