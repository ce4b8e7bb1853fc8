"""Embedding vectors as whole numbers, so that sums and inner products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled entries are held within plus or minus this value, so that sums of their products fit 38 digits.
LARGEST = 1 << 47


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def whole(vector: str, scale: int) -> Column:
    """Every entry times the scale, rounded down to a whole number."""
    limit = F.lit(float(LARGEST))
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, limit), -limit)))


def padded(vector: str, size: int) -> Column:
    """The vector with zeros behind it up to the given size."""
    missing = F.lit(size) - F.size(vector)
    return F.when(missing > 0, F.concat(vector, F.array_repeat(F.lit(0).cast("long"), missing))).otherwise(F.col(vector))


def table_of(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of equal size as rows of a table."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
