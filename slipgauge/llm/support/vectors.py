"""Utilities for validating vectors and converting them to matrices in Arrow tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRODUCTS_PER_BLOCK = 1 << 20


def is_finite_nonzero(vector: Column) -> Column:
    """Check that all components are non-null and finite, and at least one is nonzero. Null if null or empty."""
    # Spark orders NaN above infinity, so checking the min and max is enough to detect non-finite components.
    max_abs = F.greatest(
        F.abs(F.array_max(vector).cast("double")),
        F.abs(F.array_min(vector).cast("double")),
    )
    return ~F.exists(vector, F.isnull) & (max_abs > 0) & (max_abs < math.inf)


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two, which is exact and keeps squares finite."""
    matrix = (
        pc.list_flatten(vectors)
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Yield row slices small enough for their dot products with all ``num_columns`` columns to fit in memory."""
    step = _PRODUCTS_PER_BLOCK // max(num_columns, 1) + 1
    return (slice(start, start + step) for start in range(0, num_rows, step))
