"""Columns of vectors: which rows take part in a job, and their components as whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame) -> DataFrame:
    """Rows of `df` whose `embedding` has components, all of them finite."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row for each vector; all vectors have one length.

    Components are held to a bound at which a squared distance between two vectors still fits 64 bits. For
    vectors of 64 components it is 2**27, far above what scaled embeddings reach.
    """
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    bound = math.isqrt(2**62 // max(1, x.shape[1])) // 2
    return np.clip(np.floor(scale * x), -bound, bound).astype(np.int64)
