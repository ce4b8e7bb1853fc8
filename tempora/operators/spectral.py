"""Fourier and wavelet transforms of series and signals.

Series kept in long form are transformed by a grouped map per series (an
FFT needs the whole series; its length is bounded by the calendar). Signals
already held as one array per row are transformed by ``mapInPandas`` with no
shuffle at all. Each signal's rows are passed on before the next signal is
transformed, so a worker never holds the results of many signals.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import cpu_partitions, ship_package


def _spectrum_rows(x: np.ndarray) -> dict:
    n = len(x)
    X = np.fft.rfft(x)
    k = np.arange(len(X))
    mod = np.abs(X)
    return {"k": k.astype(np.int32), "re": X.real, "im": X.imag, "modulus": mod,
            "phase": np.arctan2(X.imag, X.real), "amplitude": 2.0 * mod / n}


def fft_spectrum(df: DataFrame, keys: list[str], ts: str, y: str) -> DataFrame:
    """X[k] for k = 0..n//2 with modulus, phase, amplitude 2|X|/n and frequency k/n."""
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("k", T.IntegerType()), T.StructField("freq", T.DoubleType()),
        T.StructField("re", T.DoubleType()), T.StructField("im", T.DoubleType()),
        T.StructField("modulus", T.DoubleType()), T.StructField("phase", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(ts)[y].to_numpy(dtype=float)
        rows = _spectrum_rows(x)
        out = pd.DataFrame(rows)
        out["freq"] = out["k"] / len(x)
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out[[f.name for f in schema.fields]]

    return df.select(*keys, ts, F.col(y).cast("double").alias(y)).repartition(
        cpu_partitions(df.sparkSession), *keys).groupBy(*keys).applyInPandas(
        run, schema)


def band_levels(df: DataFrame, samples: str, out: str, bands: int = 48) -> DataFrame:
    """Add each array's log share of power in ``bands`` frequency bands, the lowest the narrowest.

    Bands are fractions of the highest frequency, so arrays of any length compare;
    an array without variation has the same level everywhere.
    """
    ship_package(df.sparkSession)

    def run(batch: pd.Series) -> pd.Series:
        levels = []
        for values in batch:
            x = np.nan_to_num(np.asarray(values if values is not None else [], dtype=float))
            power = np.abs(np.fft.rfft(x - x.mean())) ** 2 if len(x) else np.zeros(1)
            below = np.concatenate([[0.0], np.cumsum(power)])
            edges = np.linspace(0, 1, bands + 1) ** 2 * (len(below) - 1)
            share = np.diff(np.interp(edges, np.arange(len(below)), below)) / max(below[-1], 1e-300)
            levels.append(np.log(share + 1e-6))
        return pd.Series(levels)

    return df.withColumn(out, F.pandas_udf(run, "array<double>")(F.col(samples)))


def lowpass_values(x: np.ndarray, k: int) -> np.ndarray:
    """Real part of the inverse DFT keeping bins 0..k-1 and n-k..n-1."""
    n = len(x)
    X = np.fft.fft(x)
    mask = np.zeros(n, dtype=bool)
    mask[:k] = True
    mask[n - k:] = True
    return np.fft.ifft(np.where(mask, X, 0))


def fourier_lowpass(df: DataFrame, keys: list[str], ts: str, y: str,
                    ks: tuple[int, ...] = (3, 6, 9, 25, 60)) -> DataFrame:
    """Low-pass reconstructions for several k; series with n <= 2k give no rows for k."""
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    ts_field = [f for f in df.schema.fields if f.name == ts]
    schema = T.StructType(key_fields + ts_field + [
        T.StructField("k", T.IntegerType()), T.StructField("value", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[y].to_numpy(dtype=float)
        n = len(x)
        parts = []
        for k in ks:
            if n <= 2 * k:
                continue
            part = pdf[[*keys, ts]].copy()
            part["k"] = np.int32(k)
            part["value"] = lowpass_values(x, k).real
            parts.append(part)
        if not parts:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        return pd.concat(parts, ignore_index=True)

    return df.select(*keys, ts, F.col(y).cast("double").alias(y)).repartition(
        cpu_partitions(df.sparkSession), *keys).groupBy(*keys).applyInPandas(
        run, schema)


def lowpass_modulus(df: DataFrame, keys: list[str], ts: str, y: str, k: int = 50,
                    out: str = "fourier_50") -> DataFrame:
    """Modulus of the k-component low-pass reconstruction; null when n <= 2k or no values.

    Series stay in the parts in which they are dealt out.
    """
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    ts_field = [f for f in df.schema.fields if f.name == ts]
    schema = T.StructType(key_fields + ts_field + [T.StructField(out, T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[y].to_numpy(dtype=float)
        res = pdf[[*keys, ts]].copy()
        if len(x) <= 2 * k or not np.all(np.isfinite(x)):
            res[out] = None
        else:
            res[out] = np.abs(lowpass_values(x, k))
        return res

    return df.select(*keys, ts, F.col(y).cast("double").alias(y)).groupBy(*keys).applyInPandas(run, schema)


def signal_spectrum(df: DataFrame, id_cols: list[str], samples: str, length: int = 1000,
                    rate: float = 128.0) -> DataFrame:
    """Spectrum of each array's prefix, row by row with no shuffle."""
    ship_package(df.sparkSession)
    id_fields = [f for f in df.schema.fields if f.name in id_cols]
    schema = T.StructType(id_fields + [
        T.StructField("k", T.IntegerType()), T.StructField("freq_hz", T.DoubleType()),
        T.StructField("re", T.DoubleType()), T.StructField("im", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType()), T.StructField("phase", T.DoubleType())])
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                x = np.asarray(row[samples], dtype=float)
                if len(x) == 0:
                    continue
                spec = pd.DataFrame(_spectrum_rows(x))
                spec["freq_hz"] = spec["k"] * rate / len(x)
                for c in id_cols:
                    spec[c] = row[c]
                yield spec[names]

    return df.select(*id_cols, F.slice(samples, 1, length).alias(samples)).mapInPandas(run, schema)


def morlet(t: np.ndarray, w0: float = 5.0) -> np.ndarray:
    """Real Morlet wavelet exp(-t^2/2) cos(w0 t)."""
    return np.exp(-t * t / 2.0) * np.cos(w0 * t)


def complex_morlet(t: np.ndarray, bandwidth: float = 0.7, centre: float = 1.5) -> np.ndarray:
    """Complex wave of frequency ``centre`` under a Gaussian; its magnitude does not ripple with the phase."""
    return np.exp(-t * t / bandwidth + 2j * np.pi * centre * t) / np.sqrt(np.pi * bandwidth)


def gaussian_derivative(t: np.ndarray, order: int = 6) -> np.ndarray:
    """Derivative of exp(-t^2) of the given order, with a squared integral of 1."""
    squares = math.sqrt(math.pi / 2) * math.prod(range(1, 2 * order, 2))
    return np.polynomial.hermite.hermval(t, [0] * order + [(-1) ** order]) * np.exp(-t * t) / math.sqrt(squares)


#: Wavelets by name, with the frequency of their strongest wave at scale 1.
WAVELETS = {"morlet": (morlet, 0.8125), "complex_morlet": (complex_morlet, 1.5), "gaussian": (gaussian_derivative, 0.6)}


def cwt_magnitude(x: np.ndarray, scales: np.ndarray, wavelet: Callable[[np.ndarray], np.ndarray] = morlet) -> np.ndarray:
    """|W(s, b)| = |s^-1/2 sum_t x[t] psi((t - b)/s)|, no padding; shape (scales, positions)."""
    n = len(x)
    t = np.arange(n)
    diff = t[None, :] - t[:, None]  # [b, t]
    out = np.empty((len(scales), n))
    for i, s in enumerate(scales):
        kern = wavelet(diff / s)
        out[i] = np.abs((kern @ x) / np.sqrt(s))
    return out


def wavelet_scalogram(df: DataFrame, id_cols: list[str], samples: str, length: int = 128,
                      scales: tuple[int, ...] = tuple(range(1, 33)), rate: float = 128.0,
                      wavelet: str = "morlet") -> DataFrame:
    """Continuous wavelet magnitude by scale and position for each signal prefix, for a wavelet of ``WAVELETS``."""
    shape, centre_frequency = WAVELETS[wavelet]
    ship_package(df.sparkSession)
    id_fields = [f for f in df.schema.fields if f.name in id_cols]
    schema = T.StructType(id_fields + [
        T.StructField("scale", T.IntegerType()), T.StructField("b", T.IntegerType()),
        T.StructField("period_s", T.DoubleType()), T.StructField("magnitude", T.DoubleType())])
    names = [f.name for f in schema.fields]
    sc = np.asarray(scales, dtype=float)

    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                x = np.asarray(row[samples], dtype=float)
                if len(x) == 0:
                    continue
                mag = cwt_magnitude(x, sc, shape)
                S, B = np.meshgrid(np.asarray(scales), np.arange(len(x)), indexing="ij")
                part = pd.DataFrame({"scale": S.ravel().astype(np.int32),
                                     "b": B.ravel().astype(np.int32),
                                     "magnitude": mag.ravel()})
                part["period_s"] = part["scale"] / (centre_frequency * rate)
                for c in id_cols:
                    part[c] = row[c]
                yield part[names]

    return df.select(*id_cols, F.slice(samples, 1, length).alias(samples)).mapInPandas(run, schema)
