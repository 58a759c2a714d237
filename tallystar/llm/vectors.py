"""Embedding validation, conversion and normalization for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import combine_chunks
from tallystar.llm.tables import bounded_sample, stored


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return a materialized table with one valid ``embedding`` per ``vec_id``.

    Drops null ids and vectors that are null, empty or all zeros, contain a null or non-finite
    value, or do not have the most common dimension. Duplicate ids are deduplicated by keeping the
    lexicographically smallest vector.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = embeddings.select(F.col("vec_id").cast("bigint"), vector).where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    dimension = valid.agg(F.mode(F.size(vector), deterministic=True)).collect()[0][0]
    same_dimension = valid.where(F.size(vector) == F.lit(dimension))
    return stored(
        same_dimension.groupBy("vec_id").agg(F.min(vector).alias("embedding"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of valid vectors to a float64 matrix, one row per vector."""
    return (
        combine_chunks(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def sample_unit_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Return a deterministic sample of at most ``size`` valid vectors, L2-normalized."""
    sample = bounded_sample(
        vectors.select("vec_id", "embedding"), size, "vec_id"
    ).toArrow()
    return (
        normalize_rows(as_matrix(sample["embedding"]))
        if len(sample)
        else np.ones((1, 1))
    )
