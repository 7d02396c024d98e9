"""Helpers for vector columns, both in Spark DataFrames and inside Arrow tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.arrays import flatten_lists, list_sizes
from harvestry.llm.tables import deduplicate_by_key


def deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` and deduplicate by id, keeping the maximum vector."""
    df = df.select(F.col(id_col).cast("long"), vector_col).toDF("vec_id", "vector")
    return deduplicate_by_key(df, "vec_id", greatest_by="vector")


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    values = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < list_sizes(vectors)[:, None]] = values
    return matrix


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision without overflow. Rows must be nonzero."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
