"""Helpers for tables of vectors: which rows can be compared, and rows packed as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_comparable() -> Column:
    """Whether ``embedding`` is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def comparable(embeddings: DataFrame) -> DataFrame:
    """Rows with a key whose vector can be compared."""
    return embeddings.where(F.col("vec_id").isNotNull() & is_comparable())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)
