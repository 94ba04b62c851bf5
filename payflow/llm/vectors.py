"""Vectors of a table column as matrices, and which of them can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not NULL, empty or zero and has only finite components."""
    numbers = F.transform(F.col(column), lambda x: x.cast("double"))
    good = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.coalesce(good & F.exists(numbers, lambda x: x != 0), F.lit(False)))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, in double precision."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])
