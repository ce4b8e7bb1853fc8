"""Gaussian-process regression per series with per-observation noise.

Observations that share an input x are merged before the grouped map into
one observation with the precision-weighted mean and noise 1/sum(1/noise).
For independent Gaussian noise this leaves the posterior unchanged, and the
marginal likelihood changes only by a term that does not depend on the
kernel parameters (computed exactly by Spark aggregates and added back). The
grouped map therefore sees one row per distinct x (one per day for dated
data), however many raw observations a series has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import cpu_partitions, ship_package

LOG_2PI = math.log(2 * math.pi)


def merge_same_inputs(df: DataFrame, keys: list[str], x: str, y: str, noise: str) -> DataFrame:
    """One row per (keys, x): weighted mean, merged noise and the likelihood offset."""
    w = 1.0 / F.col(noise)
    agg = df.groupBy(*keys, x).agg(
        F.sum(w).alias("_W"), F.sum(w * F.col(y)).alias("_S1"),
        F.sum(w * F.col(y) * F.col(y)).alias("_S2"), F.sum(F.log(F.col(noise))).alias("_L"),
        F.count(F.lit(1)).alias("_k"))
    ybar = F.col("_S1") / F.col("_W")
    offset = (0.5 * F.greatest(F.col("_S2") - F.col("_S1") * ybar, F.lit(0.0))
              + 0.5 * (F.col("_k") - 1) * LOG_2PI + 0.5 * F.col("_L") + 0.5 * F.log(F.col("_W")))
    return agg.select(*keys, x, ybar.alias(y), (1.0 / F.col("_W")).alias(noise),
                      F.col("_k").alias("n_obs"), offset.alias("nll_offset"))


def rbf(a: np.ndarray, b: np.ndarray, length: float, signal_var: float) -> np.ndarray:
    d = a[:, None] - b[None, :]
    return signal_var * np.exp(-(d * d) / (2.0 * length * length))


def posterior(x: np.ndarray, y: np.ndarray, noise: np.ndarray, xs: np.ndarray, length: float,
              signal_var: float) -> tuple[np.ndarray, np.ndarray]:
    K = rbf(x, x, length, signal_var) + np.diag(noise)
    Ks = rbf(x, xs, length, signal_var)
    L = np.linalg.cholesky(K)
    alpha = np.linalg.solve(L.T, np.linalg.solve(L, y))
    mean = Ks.T @ alpha
    v = np.linalg.solve(L, Ks)
    var = signal_var - np.sum(v * v, axis=0)
    return mean, np.sqrt(np.maximum(var, 0.0))


def neg_log_likelihood(x: np.ndarray, y: np.ndarray, noise: np.ndarray, length: float,
                       signal_var: float) -> float:
    K = rbf(x, x, length, signal_var) + np.diag(noise)
    try:
        L = np.linalg.cholesky(K)
    except np.linalg.LinAlgError:
        return float("inf")
    alpha = np.linalg.solve(L.T, np.linalg.solve(L, y))
    return float(0.5 * y @ alpha + np.sum(np.log(np.diag(L))) + 0.5 * len(y) * LOG_2PI)


def _nelder_mead(f, x0: np.ndarray, steps: int = 200, scale: float = 0.5) -> tuple[np.ndarray, float]:
    n = len(x0)
    pts = [x0] + [x0 + scale * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(steps):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
        if max(vals) - min(vals) < 1e-10:
            break
    best = int(np.argmin(vals))
    return pts[best], vals[best]


def tune(x: np.ndarray, y: np.ndarray, noise: np.ndarray, start: tuple[float, float],
         floor: float = 1e-5) -> tuple[float, float, float, float]:
    """Minimise the NLL over (length, signal variance) in log space, bounded below by ``floor``.

    A coarse log grid gives restarts for a Nelder-Mead refinement; the start
    point is always a candidate, so the result never exceeds its NLL.
    """
    lo = math.log(floor)

    def f(theta: np.ndarray) -> float:
        l, s = math.exp(max(theta[0], lo)), math.exp(max(theta[1], lo))
        return neg_log_likelihood(x, y, noise, l, s)

    start_theta = np.log(np.asarray(start, dtype=float))
    start_nll = f(start_theta)
    best_theta, best_val = start_theta, start_nll
    grid = [(a, b) for a in np.linspace(math.log(1.0), math.log(200.0), 6)
            for b in np.linspace(math.log(1e-4), math.log(10.0), 6)]
    scored = sorted(((f(np.array(g)), g) for g in grid), key=lambda t: t[0])
    for _val, g in [(start_nll, tuple(start_theta))] + scored[:3]:
        theta, val = _nelder_mead(f, np.array(g, dtype=float))
        if val < best_val:
            best_theta, best_val = theta, val
    l, s = math.exp(max(best_theta[0], lo)), math.exp(max(best_theta[1], lo))
    return l, s, neg_log_likelihood(x, y, noise, l, s), start_nll


def gp_grid(merged: DataFrame, keys: list[str], x: str, y: str, noise: str, grid: np.ndarray,
            length: float, signal_var: float, extra: list[str]) -> DataFrame:
    """Posterior mean and deviation on a fixed grid for every series."""
    ship_package(merged.sparkSession)
    key_fields = [f for f in merged.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("grid_id", T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("mean", T.DoubleType()), T.StructField("sd", T.DoubleType())]
        + [T.StructField(c, T.DoubleType()) for c in extra])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        xv = pdf[x].to_numpy(dtype=float)
        mean, sd = posterior(xv, pdf[y].to_numpy(dtype=float), pdf[noise].to_numpy(dtype=float),
                             grid, length, signal_var)
        out = pd.DataFrame({"grid_id": np.arange(len(grid), dtype=np.int32), "x": grid,
                            "mean": mean, "sd": sd})
        for c in extra:
            out[c] = float(pdf[c].iloc[0])
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[names]

    return merged.repartition(cpu_partitions(merged.sparkSession), *keys).groupBy(
        *keys).applyInPandas(run, schema)


def gp_tune(merged: DataFrame, keys: list[str], x: str, y: str, noise: str,
            start: tuple[float, float] = (10.0, 1.0)) -> DataFrame:
    """Per series: chosen length scale and signal variance, NLL there and at the start."""
    ship_package(merged.sparkSession)
    key_fields = [f for f in merged.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("length_scale", T.DoubleType()), T.StructField("signal_var", T.DoubleType()),
        T.StructField("nll", T.DoubleType()), T.StructField("nll_start", T.DoubleType()),
        T.StructField("n_polls", T.LongType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        xv = pdf[x].to_numpy(dtype=float)
        l, s, nll, nll0 = tune(xv, pdf[y].to_numpy(dtype=float),
                               pdf[noise].to_numpy(dtype=float), start)
        offset = float(pdf["nll_offset"].sum())
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(length_scale=l, signal_var=s, nll=nll + offset, nll_start=nll0 + offset,
                   n_polls=int(pdf["n_obs"].sum()))
        return pd.DataFrame([row])[[f.name for f in schema.fields]]

    return merged.repartition(cpu_partitions(merged.sparkSession), *keys).groupBy(
        *keys).applyInPandas(run, schema)
