"""Helpers for embeddings as Spark arrays and NumPy matrices. Shorter vectors are treated as zero-padded."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, struct


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components. Never returns null."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def deduplicate_by_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return ``vec_id`` and ``columns`` for each non-null ID, keeping the row that sorts last by ``columns``."""
    grouped = vectors.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max(struct(*columns)).alias("row")).select("vec_id", "row.*")


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. Zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
