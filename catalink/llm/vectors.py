"""Vectors as whole numbers, whose distances and products have no rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers per unit of a component.
SCALE = 1024


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not NULL or empty and holds finite numbers only."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above infinity

    return rows.where((F.size(column) > 0) & F.forall(column, finite))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """``floor(1024 * x)`` of all components, a row per vector."""
    if not len(vectors):
        return np.empty((0, 0))
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = len(flat) // len(vectors)
    if (np.diff(vectors.offsets.to_numpy()) != size).any():
        raise ValueError("all vectors must have the same number of components")
    return np.floor(flat * SCALE).reshape(-1, size)


def exact_type(*numbers: np.ndarray) -> type:
    """A type in which distances and products of these rows are exact: floats,
    for which matrix products are fast, unless components are very large."""
    largest = max(float(np.abs(n).max(initial=0)) for n in numbers)
    bound = 4 * numbers[0].shape[1] * largest**2
    if bound >= 2**63:
        raise OverflowError("distances or products of these vectors do not fit into 64 bits")
    return np.float64 if bound < 2**53 else np.int64
