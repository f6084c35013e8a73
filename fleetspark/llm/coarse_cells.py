"""Coarse quantizer for an inverted file (IVF) index, which selects the cells that each query should probe.

Cells are k-means clusters fitted on a bounded sample, and every index row is assigned to one cell. The number of
cells to probe depends on how clustered the vectors are, so it is calibrated: a sample of trial queries is searched
by brute force to measure how deep in each query's cell ranking its true neighbours are.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.arrays import to_list_array
from fleetspark.llm.frames import broadcast_cached
from fleetspark.llm.vectors import group_by_dimension

_SAMPLES_PER_CELL = 48
_FIT_ITERATIONS = 8
_VECTOR_BATCH_SIZE = 1024
# A cell's best rows score about this many standard deviations above its centroid.
_OPTIMISM_FACTOR = 3.0
_SAMPLING_RESOLUTION = 1 << 40
_QUOTA_SCHEMA = pa.schema({"length": pa.int32(), "quota": pa.int64()})


@dataclass(frozen=True)
class Cells:
    """K-means cells for one vector dimension: ``centroids`` and per-component standard deviations (``spreads``)."""

    centroids: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> "Cells":
        """Run Lloyd's algorithm, initialized from the first rows of a shuffled sample. Empty cells are dropped."""
        cells = cls(sample[:num_cells], np.zeros(0))
        for _ in range(_FIT_ITERATIONS):
            _, cell_ids, sizes = np.unique(
                cells.homes(sample), return_inverse=True, return_counts=True
            )
            centroids = (
                np.column_stack([np.bincount(cell_ids, column) for column in sample.T])
                / sizes[:, None]
            )
            variances = (
                np.bincount(
                    cell_ids, ((sample - centroids[cell_ids]) ** 2).mean(axis=1)
                )
                / sizes
            )
            cells = cls(centroids, np.sqrt(variances))
        return cells

    def __len__(self) -> int:
        return len(self.centroids)

    def homes(self, matrix: np.ndarray) -> np.ndarray:
        """Assign each row to the cell with the nearest centroid."""
        half_squared_norms = (self.centroids * self.centroids).sum(axis=1) / 2
        blocks = np.split(
            matrix, range(_VECTOR_BATCH_SIZE, len(matrix), _VECTOR_BATCH_SIZE)
        )
        return np.concatenate(
            [
                (block @ self.centroids.T - half_squared_norms).argmax(axis=1)
                for block in blocks
            ]
        ).astype(np.int32)

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """Rank all cells for each query by the estimated maximum inner product of their rows, highest first."""
        margins = (
            _OPTIMISM_FACTOR
            * np.linalg.norm(queries, axis=1, keepdims=True)
            * self.spreads
        )
        return np.argsort(
            -(queries @ self.centroids.T + margins), kind="stable"
        ).astype(np.int32)


def fit_cells(
    vectors: DataFrame, cell_components: int, sample_components: int, seed: int
) -> dict[int, Cells]:
    """Fit cells for each ``embedding`` dimension, each holding about ``cell_components`` vector components.

    A sample of distinct vectors, capped at about ``sample_components`` components, is collected to the driver. If
    that is too small for the target number of cells, fewer and larger cells are fitted.
    """
    row_counts = dict(vectors.groupBy(F.size("embedding")).count().collect())
    target_cell_counts = {
        dim: math.ceil(count * dim / cell_components)
        for dim, count in row_counts.items()
    }
    required_components = _SAMPLES_PER_CELL * sum(
        dim * num_cells for dim, num_cells in target_cell_counts.items()
    )
    cell_counts = {
        dim: math.ceil(num_cells * min(1, sample_components / required_components))
        for dim, num_cells in target_cell_counts.items()
    }
    quotas = [
        min(
            _SAMPLING_RESOLUTION,
            _SAMPLING_RESOLUTION * _SAMPLES_PER_CELL * cell_counts[dim] // count,
        )
        for dim, count in row_counts.items()
    ]
    quotas = vectors.sparkSession.createDataFrame(
        pa.table([list(row_counts), quotas], schema=_QUOTA_SCHEMA)
    )

    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), "embedding"), F.lit(_SAMPLING_RESOLUTION)
    )
    sampled = vectors.join(
        F.broadcast(quotas), F.size("embedding") == F.col("length")
    ).filter(sample_hash < F.col("quota"))
    samples = _collect_matrices(
        sampled.select(sample_hash.alias("draw"), "embedding")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return {
        dim: Cells.fit(samples.get(dim, np.zeros((1, dim))), num_cells)
        for dim, num_cells in cell_counts.items()
    }


def estimate_probe_depths(
    rows: DataFrame,
    cells: dict[int, Cells],
    trial_queries: DataFrame,
    neighbours: int,
    recall: float,
) -> dict[int, int]:
    """Estimate, for each dimension, how many cells must be probed for ``trial_queries`` to reach ``recall``.

    ``rows`` have an ``embedding`` and its ``cell``, and are scanned without a shuffle. ``trial_queries`` must be a
    bounded set of embeddings. Dimensions with no trial query default to probing all cells.
    """
    depths = {dim: len(dim_cells) for dim, dim_cells in cells.items()}
    multi_cell_dims = [dim for dim, depth in depths.items() if depth > 1]
    if not multi_cell_dims or recall >= 1:
        return depths
    trials_by_dim = {
        dim: (cells[dim], matrix)
        for dim, matrix in _collect_matrices(trial_queries.toArrow()).items()
        if dim in multi_cell_dims
    }
    scan = partial(
        _find_exact_neighbours,
        broadcast_cached(rows.sparkSession, dict, trials_by_dim),
        neighbours,
    )
    candidates = rows.select("embedding", "cell").mapInArrow(
        scan, "length long, trial long, score double, depth long"
    )
    rank = F.row_number().over(
        Window.partitionBy("length", "trial").orderBy(F.desc("score"), "depth")
    )
    nearest = candidates.withColumn("rank", rank).filter(F.col("rank") <= neighbours)
    return depths | dict(
        nearest.groupBy("length").agg(F.ceil(F.percentile("depth", recall))).collect()
    )


def visits(
    queries: DataFrame,
    cells: dict[int, Cells],
    sizes: dict[int, np.ndarray],
    depths: dict[int, int],
    least_rows: int,
) -> DataFrame:
    """Return one row per query and probed ``cell``, going past the probe depth if needed to cover ``least_rows``."""
    routes = {dim: (cells[dim], sizes[dim], depths[dim]) for dim in cells}
    route = partial(
        _route_queries, broadcast_cached(queries.sparkSession, dict, routes), least_rows
    )
    routed = queries.mapInArrow(route, f"{queries.schema.toDDL()}, cell array<int>")
    return routed.withColumn("cell", F.explode("cell"))


def _collect_matrices(vectors: pa.Table) -> dict[int, np.ndarray]:
    batches = vectors.combine_chunks().to_batches()
    return {
        matrix.shape[1]: matrix
        for batch in batches
        for _, matrix in group_by_dimension(batch, "embedding")
    }


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], dims: dict
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield ``(dimension, rows, matrix)`` in small blocks, skipping vectors whose dimension is not in ``dims``."""
    for batch in batches:
        for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
            for rows, matrix in group_by_dimension(
                batch.slice(offset, _VECTOR_BATCH_SIZE), "embedding"
            ):
                if matrix.shape[1] in dims:
                    yield matrix.shape[1], rows, matrix


def _find_exact_neighbours(
    tried: Callable[[], dict[int, tuple]],
    neighbours: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each trial query's top scores within a partition, with the probe depth needed to reach each match."""
    top_k = {}
    for dim, rows, matrix in _iter_vector_blocks(batches, tried()):
        scores = tried()[dim][1] @ matrix.T
        cell_ids = np.broadcast_to(rows["cell"].to_numpy(), scores.shape)
        if dim in top_k:
            scores, cell_ids = map(np.hstack, zip(top_k[dim], (scores, cell_ids)))
        top_indices = np.argpartition(-scores, min(neighbours, scores.shape[1]) - 1)[
            :, :neighbours
        ]
        top_k[dim] = np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
            cell_ids, top_indices, 1
        )
    for dim, (scores, cell_ids) in top_k.items():
        cells, trial_queries = tried()[dim]
        depths = (
            np.take_along_axis(np.argsort(cells.by_promise(trial_queries)), cell_ids, 1)
            + 1
        )
        columns = np.broadcast_arrays(
            dim, np.arange(len(trial_queries))[:, None], scores, depths
        )
        yield pa.record_batch(
            [column.ravel() for column in columns],
            ["length", "trial", "score", "depth"],
        )


def _route_queries(
    routes: Callable[[], dict[int, tuple]],
    least_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for dim, rows, matrix in _iter_vector_blocks(batches, routes()):
        cells, sizes, depth = routes()[dim]
        order = cells.by_promise(matrix)
        is_probed = (np.arange(len(cells)) < depth) | (
            sizes[order].cumsum(axis=1) - sizes[order] < least_rows
        )
        yield rows.append_column(
            "cell", to_list_array(order[is_probed], is_probed.sum(axis=1))
        )
