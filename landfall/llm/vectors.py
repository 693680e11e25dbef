"""Vector columns as numpy matrices, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def one_vector_per_id(df: DataFrame, *columns: str) -> DataFrame:
    """``id`` and the other columns of its smallest row; several rows may share an id."""
    smallest = df.where(F.col("id").isNotNull()).groupBy("id") \
        .agg(F.min(F.struct(*columns)).alias("row"))
    return smallest.select("id", *[F.col("row")[c].alias(c) for c in columns])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
