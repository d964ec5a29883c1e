"""Helpers for validating, converting and normalising embedding columns in Spark and in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(column: str) -> Column:
    """Return false for null, empty or zero vectors and those with null or non-finite components."""
    all_finite = forall(column, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(column, lambda value: value != 0), lit(False))


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a float64 matrix, zero-padding or truncating to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, first rescaling by a power of two so squares cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
