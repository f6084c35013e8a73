"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

The estimator and its error bound are from Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with
a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024). Each vector's residual from its cell
centroid is rotated and quantized to its sign bits. The dot product of the signs with the rotated query, times a
stored scale, gives an unbiased estimate of the inner product. A vector is rescored exactly only if the upper
bound of its estimate reaches the lower bound on the k-th best score.

The index is partitioned into ``coarse_cells``, and large cells are split into shards. Each task loads one shard
and streams the queries that probe its cell through it in batches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    concat_ranges,
    find_runs,
)
from fleetspark.llm.coarse_cells import Cells, fit_cells, estimate_probe_depths, visits
from fleetspark.llm.exchange import repartition_by_shard
from fleetspark.llm.frames import broadcast_cached, store
from fleetspark.llm.vectors import (
    as_matrix,
    group_by_dimension,
    is_valid_vector,
    random_rotation,
)
from fleetspark.operators.keyed import lookup

_QUERY_BATCH_SIZE = 256
_CODE_BATCH_SIZE = 4096
_COMPONENTS_PER_BATCH = 1 << 20
_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(("length", "cell", "first", "shards"), pa.int32())
)


@dataclass(frozen=True)
class VectorIndex:
    """A quantized vector index.

    The stored ``rows`` have ``vec_id``, ``embedding``, ``cell``, the bit-packed ``code``, ``shift``, ``scale`` and
    ``spread``. The ``cells`` and their row counts, ``sizes``, are keyed by vector dimension.
    """

    rows: DataFrame
    cells: dict[int, Cells]
    sizes: dict[int, np.ndarray]
    spaces: Callable[[], dict[int, "_Space"]]


def build_index(
    vectors: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    cell_components: int = 1_000_000,
    sample_components: int = 16_000_000,
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding``, using one bit per component and at least ``min_bits`` per vector.

    Each cell holds about ``cell_components`` vector components in total. Cells are fitted on a sample capped at
    about ``sample_components`` components. The default is enough for 80 million 64-dimensional vectors; beyond
    that, cells get larger.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or have a null or non-finite
    component. Vectors of each dimension are indexed and searched separately. Other columns are ignored, and empty
    input produces an index that returns no results.
    """
    vectors = _filter_valid_vectors(vectors)
    cells = fit_cells(vectors, cell_components, sample_components, seed)
    spaces = broadcast_cached(
        vectors.sparkSession, _build_spaces, cells, min_bits, seed
    )
    schema = f"{vectors.schema.toDDL()}, cell int, code binary, shift double, scale double, spread double"
    rows = store(vectors.mapInArrow(partial(_encode, spaces), schema))
    sizes = {
        dim: np.zeros(len(dim_cells), np.int64) for dim, dim_cells in cells.items()
    }
    for dim, cell, count in rows.groupBy(F.size("embedding"), "cell").count().collect():
        sizes[dim][cell] = count
    return VectorIndex(rows, cells, sizes, spaces)


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 20,
    confidence: float = 2.5,
    shard_components: int = 4_000_000,
    recall: float = 0.98,
    num_trials: int = 512,
) -> DataFrame:
    """Find each query's nearest neighbours, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` have ``vec_id`` and ``embedding``, and are filtered like the indexed rows. The score is the exact
    inner product in double precision; ties are broken by the smaller id. Error bounds are ``confidence`` standard
    deviations wide. Each task holds at most about ``shard_components`` vector components.

    The number of cells to probe is calibrated so that ``num_trials`` sample queries reach the target ``recall``;
    a recall of 1 probes all cells. Queries with identical vectors are searched only once.

    Duplicate ids, among both queries and results, count once with their best score.
    """
    queries = (
        _filter_valid_vectors(queries)
        .withColumnsRenamed({"vec_id": "query_id"})
        .withColumn("key", F.xxhash64("embedding"))
    )
    distinct_queries = store(
        queries.groupBy("key").agg(F.first("embedding").alias("embedding"))
    )
    # Fetch one extra neighbour, since the results may include the query row itself.
    k = neighbours + 1
    depths = estimate_probe_depths(
        index.rows,
        index.cells,
        distinct_queries.orderBy("key").limit(num_trials),
        k,
        recall,
    )
    sharded = _partition_by_cell_shard(
        index,
        visits(distinct_queries, index.cells, index.sizes, depths, k),
        shard_components,
    )
    scan = partial(_search_shard, index.spaces, k, confidence)
    matches = _best(
        sharded.mapInArrow(scan, "key long, vec_id long, score double"), "key", k
    )
    matches = matches.groupBy("key").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("found")
    )
    results = lookup(queries.drop("embedding"), matches, ["key"], "inner").select(
        "query_id", F.inline("found")
    )
    return _best(
        results.filter(F.col("vec_id") != F.col("query_id")).distinct(),
        "query_id",
        neighbours,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.filter(F.isnotnull("vec_id") & is_valid_vector("embedding"))


def _partition_by_cell_shard(
    index: VectorIndex, probes: DataFrame, shard_components: int
) -> DataFrame:
    """Create one partition per cell shard, holding the shard's index rows followed by all queries for that cell."""
    spark = probes.sparkSession
    total_components = sum(dim * int(sizes.sum()) for dim, sizes in index.sizes.items())
    components_per_shard = min(
        shard_components,
        math.ceil(total_components / spark.sparkContext.defaultParallelism),
    )
    layout, total_shards = [], 0
    for dim, sizes in index.sizes.items():
        for cell in np.flatnonzero(sizes).tolist():
            num_shards = math.ceil(dim * sizes[cell] / components_per_shard)
            layout.append(
                {
                    "length": dim,
                    "cell": cell,
                    "first": total_shards,
                    "shards": num_shards,
                }
            )
            total_shards += num_shards
    layout = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(layout, _SHARD_SCHEMA))
    )
    index_rows, query_rows = (
        rows.withColumn("length", F.size("embedding")).join(layout, ["length", "cell"])
        for rows in (index.rows, probes)
    )
    index_rows = index_rows.withColumn(
        "shard", F.col("first") + F.pmod(F.hash("vec_id", "embedding"), "shards")
    )
    query_rows = query_rows.withColumn(
        "shard", F.explode(F.sequence("first", F.col("first") + F.col("shards") - 1))
    )
    combined = index_rows.unionByName(query_rows, allowMissingColumns=True).drop(
        "length", "first", "shards"
    )
    return repartition_by_shard(combined, max(total_shards, 1)).sortWithinPartitions(
        F.isnull("code")
    )


def _best(matches: DataFrame, query_column: str, count: int) -> DataFrame:
    """Rank each query's distinct ids by their best score and keep the top ``count``."""
    matches = (
        matches.repartition(query_column)
        .groupBy(query_column, "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy(query_column).orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(query_column, rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


@dataclass(frozen=True)
class _Space:
    cells: Cells
    rotation: np.ndarray


def _build_spaces(
    cells: dict[int, Cells], min_bits: int, seed: int
) -> dict[int, _Space]:
    return {
        dim: _Space(
            dim_cells, random_rotation(dim, 8 * math.ceil(max(dim, min_bits) / 8), seed)
        )
        for dim, dim_cells in cells.items()
    }


def _encode(
    spaces: Callable[[], dict[int, _Space]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in group_by_dimension(batch, "embedding"):
            space = spaces()[matrix.shape[1]]
            cell_ids = space.cells.homes(matrix)
            centroids = space.cells.centroids[cell_ids]
            rotated = (matrix - centroids) @ space.rotation
            num_bits = rotated.shape[1]
            squared_norms = (rotated * rotated).sum(axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scale = np.divide(
                squared_norms, l1_norms, out=np.zeros(len(rows)), where=l1_norms > 0
            )
            index_columns = {
                "cell": cell_ids,
                "code": to_binary_array(
                    np.packbits(rotated > 0).ravel(),
                    np.arange(len(rows) + 1) * (num_bits // 8),
                ),
                "shift": ((matrix - centroids) * centroids).sum(axis=1),
                "scale": scale,
                # The standard deviation of the estimate for a query at unit distance from the centroid.
                "spread": np.sqrt(
                    (num_bits * scale * scale - squared_norms).clip(0) / (num_bits - 1)
                ),
            }
            yield pa.record_batch(
                {"vec_id": rows["vec_id"], "embedding": rows["embedding"]}
                | index_columns
            )


class _IndexShard:
    """One task's in-memory shard of a cell's indexed vectors, sorted by id."""

    def __init__(self, spaces: dict[int, _Space], rows: pa.RecordBatch):
        rows = rows.sort_by("vec_id")
        self._vectors = as_matrix(rows["embedding"])
        space = spaces[self._vectors.shape[1]]
        self._centre = space.cells.centroids[rows["cell"][0].as_py()]
        self._rotation = space.rotation
        self._codes = flatten_binary_array(rows["code"])[0].reshape(len(rows), -1)
        self._ids, self._shift, self._scale, self._spread = (
            rows[name].to_numpy() for name in ("vec_id", "shift", "scale", "spread")
        )

    def nearest(
        self, keys: np.ndarray, queries: np.ndarray, neighbours: int, confidence: float
    ) -> pa.RecordBatch:
        rotated = (queries - self._centre) @ self._rotation
        distances = np.sqrt((rotated * rotated).sum(axis=1, keepdims=True))
        directions = np.divide(
            rotated, distances, out=np.zeros_like(rotated), where=distances > 0
        ).astype(np.float32)
        centroid_scores = (queries @ self._centre)[:, None]
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        thresholds = np.full(len(queries), -np.inf)
        for offset in range(0, len(self._ids), _CODE_BATCH_SIZE):
            block = slice(offset, offset + _CODE_BATCH_SIZE)
            ids = self._ids[block]
            signs = np.unpackbits(self._codes[block], axis=1).astype(np.float32) * 2 - 1
            estimates = (
                (directions @ signs.T) * self._scale[block] * distances
                + self._shift[block]
                + centroid_scores
            )
            # The small terms cover floating-point rounding error when the estimate has zero variance.
            errors = distances * (
                confidence * self._spread[block] + 1e-4 * self._scale[block]
            ) + 1e-9 * np.abs(estimates)
            if len(ids) >= neighbours:
                is_first = np.append(True, ids[1:] != ids[:-1])
                kth_lower_bounds = np.partition(
                    np.where(is_first, estimates - errors, -np.inf), -neighbours
                )[:, -neighbours]
                thresholds = np.maximum(thresholds, kth_lower_bounds)
            query_indices, vector_indices = np.nonzero(
                estimates + errors >= thresholds[:, None]
            )
            candidates = (
                query_indices,
                ids[vector_indices],
                self._exact(queries, query_indices, vector_indices + offset),
            )
            top_k = _top_k_per_query(
                *map(np.concatenate, zip(top_k, candidates)), neighbours
            )
            starts, sizes = find_runs(top_k[0])
            kth_indices = starts[sizes == neighbours] + neighbours - 1
            thresholds[top_k[0][kth_indices]] = top_k[2][kth_indices]
        return pa.record_batch(
            {"key": keys[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _exact(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(query_indices))
        block_size = max(1, _COMPONENTS_PER_BATCH // queries.shape[1])
        for offset in range(0, len(query_indices), block_size):
            block = slice(offset, offset + block_size)
            scores[block] = (
                queries[query_indices[block]] * self._vectors[vector_indices[block]]
            ).sum(axis=1)
        return scores


def _top_k_per_query(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``count`` distinct ids for each query, by descending score."""
    order = np.lexsort((ids, query_indices))
    pair_starts, _ = find_runs(query_indices[order], ids[order])
    query_indices = query_indices[order[pair_starts]]
    ids = ids[order[pair_starts]]
    scores = np.maximum.reduceat(scores[order], pair_starts)
    starts, sizes = find_runs(query_indices)
    order = np.lexsort((-scores, query_indices))[
        concat_ranges(starts, sizes.clip(max=count))
    ]
    return query_indices[order], ids[order], scores[order]


def _search_shard(
    spaces: Callable[[], dict[int, _Space]],
    neighbours: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load the shard's index rows, which come first in the partition, then search it for each batch of queries."""
    index_batches, shard = [], None
    for batch in batches:
        num_index_rows = len(batch) - batch["code"].null_count
        if num_index_rows:
            index_batches.append(batch.slice(0, num_index_rows))
        for offset in range(num_index_rows, len(batch), _QUERY_BATCH_SIZE):
            if index_batches:
                shard = _IndexShard(spaces(), pa.concat_batches(index_batches))
                index_batches = []
            queries = batch.slice(offset, _QUERY_BATCH_SIZE)
            yield shard.nearest(
                queries["key"].to_numpy(),
                as_matrix(queries["embedding"]),
                neighbours,
                confidence,
            )
