"""What the searches over embeddings share: which vectors take part, and how they are compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v`` of the vectors that have a direction.

    Null, empty and zero vectors, and those with null or non-finite components, are left out.
    """
    big = F.lit(float("inf"))
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == big))
    some = F.exists(vector_col, lambda x: x != 0)
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
            .where(~F.coalesce(bad, F.lit(True)) & some).select(F.col(id_col).cast("long").alias("id"),
                                                                F.col(vector_col).alias("v")))


def matrix(group: pa.Table, name: str) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    column = group.column(name).combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length one, in double precision; the largest component keeps squares finite."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))
