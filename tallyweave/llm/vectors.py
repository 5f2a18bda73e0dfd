"""Columns of numeric vectors: validity in SQL, matrices in workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds nothing but finite numbers."""
    number = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled up with zeros, to ``width`` at least."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    widest = max(int(lengths.max(initial=0)), width)
    if len(lengths) and lengths.min() == widest:
        return values.reshape(len(lengths), widest)
    rows = np.zeros((len(lengths), widest))
    rows[np.arange(widest) < lengths[:, None]] = values
    return rows
