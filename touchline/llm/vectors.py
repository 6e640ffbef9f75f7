"""Reading tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns ``id`` and ``vector`` of the rows whose vector isn't null or empty and holds finite numbers only."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .filter((F.size("vector") > 0) & finite))


def vector_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of number lists, all of one length, as the rows of a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
