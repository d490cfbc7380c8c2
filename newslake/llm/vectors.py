"""Embedding columns as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) of the rows with an id and a vector of finite components."""
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def measure(rows: DataFrame) -> tuple[int, int, float]:
    """How many rows there are, the longest vector's length, and the greatest component's size."""
    size = F.array_max(F.transform("vector", F.abs))
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(size).alias("reach")).first()
    return found.n, found.width or 0, found.reach or 0.0


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` components; a shorter vector is continued with zeros."""
    flat, offsets = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    found = np.zeros((len(lists), width), flat.dtype)
    found[np.arange(width) < sizes[:, None]] = flat
    return found


def lists_of(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))
