"""Utilities for reading and rotating embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    all_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return (
        all_finite & F.exists(vector_col, lambda component: component != 0)
    ).eqNullSafe(True)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def group_by_dimension(
    batch: pa.RecordBatch, vector_col: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, yielding each group with its vectors as a matrix."""
    dims = batch[vector_col].value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        yield rows, as_matrix(rows[vector_col])


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow for very large or very small components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def random_rotation(input_dim: int, output_dim: int, *seed: int) -> np.ndarray:
    """Return an ``input_dim`` by ``output_dim`` submatrix of a uniformly random rotation in the larger dimension."""
    gaussian = np.random.default_rng([input_dim, output_dim, *seed]).standard_normal(
        sorted((input_dim, output_dim), reverse=True)
    )
    basis, upper_triangular = np.linalg.qr(gaussian)
    basis *= np.sign(np.diag(upper_triangular))
    return basis if input_dim >= output_dim else basis.T
