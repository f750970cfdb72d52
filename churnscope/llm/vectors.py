"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def floored(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component in double precision. Null where the vector
    is null or holds a null or non-finite component."""
    vector = vector.cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x * scale)))


def matrix(vectors: pd.Series, dtype: type = np.int64) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.stack(vectors.to_numpy()).astype(dtype)
