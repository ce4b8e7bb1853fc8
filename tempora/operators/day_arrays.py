"""Operators on series that are held as one array of daily values per row.

A wide panel keeps a whole series in one row, so these need no shuffle. Arrays of
one table have the same length; missing days are null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _matrix(values: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix; missing entries are NaN."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    return flat.reshape(len(values), len(flat) // max(len(values), 1))


def _arrays(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as arrays; NaN becomes null."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel(), from_pandas=True))


def smoothed(values: Column, alpha: float) -> Column:
    """Simple exponential smoothing from the first value on; missing days keep the level."""
    def run(batch: pa.Array) -> pa.Array:
        x = _matrix(batch)
        level = np.full(len(x), np.nan)
        out = np.empty_like(x)
        for day in range(x.shape[1]):
            now = x[:, day]
            level = np.where(np.isnan(now), level, np.where(np.isnan(level), now, alpha * now + (1 - alpha) * level))
            out[:, day] = level
        return _arrays(out)

    return F.arrow_udf(run, "array<double>")(values)


def moving_mean(values: Column, window: int) -> Column:
    """Mean of each day and the ``window - 1`` before; null unless all are present."""
    def run(batch: pa.Array) -> pa.Array:
        x = _matrix(batch)
        out = np.full(x.shape, np.nan)
        if x.shape[1] >= window:
            out[:, window - 1:] = np.lib.stride_tricks.sliding_window_view(x, window, axis=1).mean(-1)
        return _arrays(out)

    return F.arrow_udf(run, "array<double>")(values)


def band_width(values: Column, means: Column, window: int, scale: float) -> Column:
    """Mean absolute deviation from the moving mean plus ``scale`` standard deviations, after the first window."""
    def run(x: pa.Array, m: pa.Array) -> pa.Array:
        e = (_matrix(x) - _matrix(m))[:, window:]
        n = np.maximum((~np.isnan(e)).sum(1), 1)
        mean = np.nansum(e, 1) / n
        spread = np.sqrt(np.nansum((e - mean[:, None]) ** 2, 1) / n)
        return pa.array(np.where(np.isnan(e).all(1), np.nan, np.nansum(np.abs(e), 1) / n + scale * spread), from_pandas=True)

    return F.arrow_udf(run, "double")(values, means)
