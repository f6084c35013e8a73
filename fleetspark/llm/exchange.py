"""Shuffle several values per corpus word in packed blocks, avoiding the overhead of one row per value.

Each task partitions its values by shard and emits one row, a shuffle block, per shard. A block contains entries:
a fixed-size header, such as a document key, with any number of fixed-size items. Spark shuffles the rows,
and one task processes each shard. Every entry identifies its owner, so a retried task may emit its entries in
a different order or grouping without changing the result.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    argsort_labels,
    find_runs,
)
from fleetspark.llm.frames import get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "shard int, heads binary, sizes binary, items binary"

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ShuffleBlockCodec:
    """Encode and decode shuffle blocks with the given header and item dtypes."""

    head: np.dtype
    item: np.dtype

    def pack(
        self,
        shard_ids: np.ndarray,
        headers: np.ndarray,
        sizes: np.ndarray,
        items: np.ndarray,
    ) -> pa.RecordBatch:
        """Serialize whole entries into one block per shard. The entries must be sorted by shard ID."""
        run_starts, counts = find_runs(shard_ids)
        offsets = sizes_to_offsets(counts)
        columns = {
            "shard": shard_ids[run_starts].astype(np.int32),
            "heads": to_binary_array(headers.astype(self.head, copy=False), offsets),
            "sizes": to_binary_array(sizes.astype(np.int32), offsets),
            "items": to_binary_array(
                items.astype(self.item, copy=False), sizes_to_offsets(sizes)[offsets]
            ),
        }
        return pa.record_batch(columns)

    def deal(
        self,
        shard_ids: np.ndarray,
        owners: np.ndarray,
        headers: np.ndarray,
        items: np.ndarray,
    ) -> pa.RecordBatch:
        """Partition items by shard and pack them into blocks. ``owners`` holds each item's index into ``headers``."""
        order = argsort_labels(shard_ids)
        shard_ids = shard_ids[order]
        owners = owners[order]
        run_starts, sizes = find_runs(shard_ids, owners)
        return self.pack(
            shard_ids[run_starts],
            headers.take(owners[run_starts]),
            sizes,
            items.take(order),
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Entries:
        """Deserialize blocks into concatenated arrays of headers, item counts per header, and items."""
        dtypes = {"heads": self.head, "sizes": np.int32, "items": self.item}
        buffers = {name: bytearray() for name in dtypes}
        for batch in batches:
            for name in dtypes:
                buffers[name] += flatten_binary_array(batch[name])[0].data
        return tuple(
            np.frombuffer(buffers[name], dtype) for name, dtype in dtypes.items()
        )

    def bulk(
        self, items_per_header: float, num_shards: int, item_bytes: float = 0
    ) -> float:
        """Estimate the ratio of total block size to item payload size. ``item_bytes`` is the compressed item size.

        A header is copied to every shard that receives one of its items, so with very many shards there is one
        header per item.
        """
        num_shards = max(num_shards, 1)
        num_items = max(items_per_header, 1)
        expected_entries = num_shards * (1 - (1 - 1 / num_shards) ** num_items)
        entry_bytes = self.head.itemsize + np.dtype(np.int32).itemsize
        return 1 + expected_entries * entry_bytes / (
            num_items * (item_bytes or self.item.itemsize)
        )


def repartition_by_shard(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Repartition into one partition per shard, using the shard ID as the partition ID."""
    return blocks.repartitionById(num_shards, "shard")


def compute_num_shards(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return enough shards for each to fit in memory, and at least ``spark.sql.shuffle.partitions``."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / shard_size))
