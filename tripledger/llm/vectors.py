"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> list[DataFrame]:
    """(id, vector) of the rows that can be compared, one table for each length of vectors, the most common first.

    Vectors become arrays of doubles.  Left out are null ids and vectors,
    vectors with a null, infinite or NaN component, zero vectors, and a vector
    that is the only one of its length.  Of rows that repeat an id, the one
    with the smallest vector, component by component, stays.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
        " AND exists(vector, x -> x <> 0)"
    )
    counts = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    lengths = [row["length"] for i, row in enumerate(counts) if i == 0 or row["count"] > 1] or [0]
    single = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    return [single.where(F.size("vector") == length) for length in lengths]


def to_matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and of equal lengths as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so nothing overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
