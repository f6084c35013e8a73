"""Near-duplicate embedding detection using multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table applies a random projection and shift to the unit vectors, then quantizes every eight coordinates
to the nearest lattice point (Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers
and Codes", 1982). Together, these points identify the vector's cell. E8 cells are rounder than cubes, so they
separate fewer close vectors. Each vector also probes the neighbouring cells with the nearest boundaries.

With a fixed cell size, random collisions grow quadratically with the row count, and become significant early when
vectors share a direction. Dense inputs therefore get finer cells, and more hash tables to maintain recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.arrays import splitmix64
from fleetspark.llm.frames import get_shuffle_partitions, store, stores_result
from fleetspark.llm.linking import filter_candidate_postings, assign_components
from fleetspark.llm.vectors import (
    as_matrix,
    group_by_dimension,
    is_valid_vector,
    random_rotation,
    unit_rows,
)
from fleetspark.operators.keyed import union_by_name

_VECTOR_BATCH_SIZE = 1024
# Verifying one false-positive pair shuffles about as much data as this many cell postings.
_CELLS_PER_PAIR = 10
# The simulation of a table's collision probability stops after this many collisions.
_SIMULATED_COLLISIONS = 2000
_SIMULATED_POINTS = 4000


@dataclass(frozen=True)
class LatticeSettings:
    """Lattice LSH settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    A hash table concatenates ``lattices`` copies of E8, scaled to ``width`` times the distance between two unit
    vectors at the threshold. Each vector probes ``probes`` cells in addition to its own. More lattices reduce false
    positives; more tables and probes improve recall. The defaults give 99% recall for pairs exactly at the
    threshold, and more for closer pairs. Candidates are verified in blocks of about ``block_vectors``.

    A vector's postings take more space than the vector itself. Each of the ``passes`` processes a subset of the
    tables and retains only shared cells, which reduces peak disk usage without changing the result.

    If a sample of ``sample_vectors`` predicts a lower cost, ``lattices`` is raised, up to ``max_lattices``, and
    ``tables`` and ``passes`` are increased to maintain the same recall and peak disk usage.
    """

    threshold: float = 0.95
    tables: int = 16
    lattices: int = 4
    width: float = 8.5
    probes: int = 3
    block_vectors: int = 512
    passes: int = 4
    seed: int = 0
    max_lattices: int = 12
    sample_vectors: int = 2048

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        if min(self.tables, self.passes) < 1:
            raise ValueError("expected at least one table and one pass")


@stores_result
def near_duplicate_vectors(
    vectors: DataFrame, settings: LatticeSettings = LatticeSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Every link's cosine similarity is verified in double precision, and identical vectors are always linked.
    ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Rows with a null id are linked as usual; a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    node = F.when(is_valid_vector("embedding"), F.xxhash64("embedding")).alias("node")
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"), node, "embedding"
    )
    nodes = (
        vectors.dropna(subset=["node"])
        .groupBy("node")
        .agg(F.first("embedding").alias("embedding"))
    )
    nodes = store(nodes.withColumn("weight", F.lit(1)))
    settings = _fitted(settings, nodes)
    tables = range(settings.tables)
    pass_ids = tables[: settings.passes]
    postings = union_by_name(
        _build_candidate_postings(nodes, settings, tables[pass_id :: settings.passes])
        for pass_id in pass_ids
    )
    compare = partial(_meets_cosine_threshold, settings.threshold)
    components = assign_components(
        store(vectors.drop("embedding")),
        nodes,
        postings,
        compare,
        settings.block_vectors,
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id"))
    return components.select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def tune_lattice_settings(
    settings: LatticeSettings, sample: np.ndarray, num_vectors: int
) -> LatticeSettings:
    """Return the cheapest settings that maintain recall for ``num_vectors`` vectors like the unit-norm ``sample``."""
    collision_probs, pair_fractions = _estimate_random_collisions(settings, sample)

    def count_cells(candidate: LatticeSettings) -> int:
        return candidate.tables * (1 + candidate.probes)

    def estimate_cost(candidate: LatticeSettings) -> float:
        """Estimate the cost per vector, in cells. Probed cells have about as many random collisions as the home cell."""
        return count_cells(candidate) * (
            1
            + _CELLS_PER_PAIR
            * num_vectors
            / 2
            * (pair_fractions @ collision_probs**candidate.lattices)
        )

    # An extra lattice needs about 50% more tables, so it cannot pay off below that overhead.
    if estimate_cost(settings) < 1.5 * count_cells(settings):
        return settings
    dim = max(sample.shape[1], 2)
    best = settings
    log_miss_prob = settings.tables * math.log1p(
        -_estimate_collision_probability(settings, dim)
    )
    while best.lattices < settings.max_lattices:
        finer = replace(best, lattices=best.lattices + 1)
        tables = math.ceil(
            log_miss_prob / math.log1p(-_estimate_collision_probability(finer, dim))
        )
        finer = replace(
            finer,
            tables=tables,
            passes=math.ceil(settings.passes * tables / settings.tables),
        )
        if estimate_cost(finer) >= estimate_cost(best):
            break
        best = finer
    return best


def minimal_vectors() -> np.ndarray:
    """Return the 240 minimal vectors of E8: the offsets from a lattice point to its nearest neighbours."""
    integer_offsets = [
        offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6
    ]
    half_integer_offsets = [
        offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0
    ]
    return np.array(integer_offsets + half_integer_offsets)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. Its coordinates are all integers or all half-integers, with an even sum."""
    integer_points = _nearest_even_sum(points)
    half_integer_points = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integer_points, half_integer_points)


class LatticeHashTable:
    """A single LSH table for vectors of a fixed dimension."""

    def __init__(
        self,
        settings: LatticeSettings,
        neighbour_offsets: np.ndarray,
        length: int,
        number: int,
    ):
        projected_dim = 8 * settings.lattices
        rng = np.random.default_rng([settings.seed, length, number])
        scale = (
            np.sqrt(max(length, projected_dim) / (2 - 2 * settings.threshold))
            / settings.width
        )
        self._projection = (
            random_rotation(length, projected_dim, settings.seed, number) * scale
        )
        self._shift = rng.uniform(0, 2, projected_dim)
        self._steps = neighbour_offsets.T.astype(np.float32)
        self._probes = settings.probes
        # A cell's hash is linear in its doubled coordinates, so moving to a neighbour just adds a constant.
        self._factors = rng.integers(-(2**63), 2**63, projected_dim)
        self._step_names = (
            self._factors.reshape(-1, 8) @ (2 * neighbour_offsets.T).astype(np.int64)
        ).ravel()
        self._salt = rng.integers(2**63)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash of each unit vector's home cell, followed by the hashes of its probed cells."""
        points = (unit_vectors @ self._projection + self._shift).reshape(-1, 8)
        centres = nearest_lattice_points(points)
        hashes = [
            (2 * centres).astype(np.int64).reshape(len(unit_vectors), -1)
            @ self._factors
            + self._salt
        ]
        probe_scores = ((points - centres).astype(np.float32) @ self._steps).reshape(
            len(unit_vectors), -1
        )
        for _ in range(self._probes):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(unit_vectors)), best_probe] = -np.inf
            hashes.append(hashes[0] + self._step_names[best_probe])
        return splitmix64(np.column_stack(hashes)).view(np.int64)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate. If a row's sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_cols]
    )
    return rounded


def _fitted(settings: LatticeSettings, nodes: DataFrame) -> LatticeSettings:
    """Tune the settings for the distinct vectors of the most common dimension, sampled pseudo-randomly by node hash."""
    dim = F.size("embedding")
    most_common = (
        nodes.groupBy(dim.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return settings
    sample = (
        nodes.filter(dim == most_common["length"])
        .orderBy("node")
        .limit(settings.sample_vectors)
        .toArrow()
    )
    return tune_lattice_settings(
        settings,
        unit_rows(as_matrix(sample["embedding"].combine_chunks())),
        most_common["count"],
    )


def _estimate_random_collisions(
    settings: LatticeSettings, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the single-lattice collision probability and the fraction of pairs for each cosine bin below the threshold.

    Vectors linked within a small sample are excluded: they belong to huge clusters that no cell size would separate.
    """
    cosines = sample @ sample.T
    is_isolated = (cosines >= settings.threshold).sum(axis=1) <= 1
    pair_counts, bin_edges = np.histogram(
        cosines[is_isolated][:, is_isolated], 200, (-1, settings.threshold)
    )
    distances = np.sqrt(
        (1 - (bin_edges[1:] + bin_edges[:-1]) / 2) / (1 - settings.threshold)
    )

    rng = np.random.default_rng(settings.seed)
    distance_grid = np.geomspace(1, distances[0], 16)
    points = rng.uniform(0, 2, (_SIMULATED_POINTS, 8))
    noise = rng.standard_normal((_SIMULATED_POINTS, 8))
    home_cells = nearest_lattice_points(points)
    perturbed_cells = (
        nearest_lattice_points(points + noise * distance / settings.width)
        for distance in distance_grid
    )
    return (
        np.interp(
            distances,
            distance_grid,
            [(cells == home_cells).all(axis=1).mean() for cells in perturbed_cells],
        ),
        pair_counts / cosines.size,
    )


def _estimate_collision_probability(settings: LatticeSettings, length: int) -> float:
    """Estimate the probability that two vectors exactly at the threshold become a candidate pair in one table."""
    rng = np.random.default_rng(settings.seed)
    neighbour_offsets = minimal_vectors()
    collisions = 0
    num_tables = 0
    while collisions < _SIMULATED_COLLISIONS and num_tables < _SIMULATED_COLLISIONS:
        unit_vectors, orthogonal = map(
            unit_rows, rng.standard_normal((2, _VECTOR_BATCH_SIZE, length))
        )
        orthogonal = unit_rows(
            orthogonal
            - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
        )
        paired_vectors = (
            settings.threshold * unit_vectors
            + math.sqrt(1 - settings.threshold**2) * orthogonal
        )
        left_cells, right_cells = map(
            LatticeHashTable(settings, neighbour_offsets, length, num_tables).cells,
            (unit_vectors, paired_vectors),
        )
        collisions += int(
            ((left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]))
            .any(axis=1)
            .sum()
        )
        num_tables += 1
    return (collisions + 1) / (num_tables * _VECTOR_BATCH_SIZE + 2)


@stores_result
def _build_candidate_postings(
    nodes: DataFrame, settings: LatticeSettings, tables: range
) -> DataFrame:
    partitioned = nodes.repartition(get_shuffle_partitions(nodes.sparkSession), "node")
    postings = partitioned.mapInArrow(
        partial(_emit_cell_postings, settings, tables),
        "node long, bucket long, home boolean",
    )
    return filter_candidate_postings(store(postings))


def _emit_cell_postings(
    settings: LatticeSettings, tables: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_table = cache(partial(LatticeHashTable, settings, minimal_vectors()))
    is_home = np.arange(settings.probes + 1) == 0
    for batch in batches:
        for offset in range(0, len(batch), _VECTOR_BATCH_SIZE):
            for rows, matrix in group_by_dimension(
                batch.slice(offset, _VECTOR_BATCH_SIZE), "embedding"
            ):
                unit_vectors = unit_rows(matrix)
                nodes = rows["node"].to_numpy().repeat(len(is_home))
                for table_id in tables:
                    cells = get_table(matrix.shape[1], table_id).cells(unit_vectors)
                    yield pa.record_batch(
                        {
                            "node": nodes,
                            "bucket": cells.ravel(),
                            "home": np.tile(is_home, len(rows)),
                        }
                    )


def _meets_cosine_threshold(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    return (
        unit_rows(as_matrix(left["embedding"]))
        @ unit_rows(as_matrix(right["embedding"])).T
        >= threshold
    )
