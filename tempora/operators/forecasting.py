"""Per-series model jobs run as grouped maps.

Each series is one group; its length is bounded by the calendar (one row
per day or week), so a group always fits in a task. A model that cannot be
fitted yields a row with ``status`` 'failed' and the error text instead of
failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tempora.session import cpu_partitions, ship_package


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[k] for k in keys]


def grouped(df: DataFrame, keys: list[str], ts: str, cols: list[str],
            fn: Callable[[dict, pd.DataFrame], pd.DataFrame], fields: list[T.StructField],
            group_keys: list[str] | None = None) -> DataFrame:
    """Run ``fn(key_values, rows_sorted_by_ts)`` once per series and attach the keys."""
    ship_package(df.sparkSession)
    group_keys = group_keys or keys
    schema = T.StructType(_key_fields(df, group_keys) + fields)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts).reset_index(drop=True)
        kv = {k: pdf[k].iloc[0] for k in group_keys}
        out = fn(kv, pdf)
        if out is None or len(out) == 0:
            return pd.DataFrame(columns=names)
        for k, v in kv.items():
            out[k] = v
        return out[names]

    spark = df.sparkSession
    spread = df.select(*dict.fromkeys([*group_keys, ts, *cols])).repartition(
        cpu_partitions(spark), *group_keys)
    return spread.groupBy(*group_keys).applyInPandas(run, schema)


# ---------------------------------------------------------------------------
# Holt-Winters
# ---------------------------------------------------------------------------

def holt_winters_sse(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray,
                     period: int = 7, multiplicative: bool = False):
    """Holt-Winters run for many (a, b, g) at once; returns sse and final states.

    The season is added to the level or, if ``multiplicative``, a factor of it.
    """
    join, remove = (np.multiply, np.divide) if multiplicative else (np.add, np.subtract)
    n = len(y)
    m = period
    l0 = y[:m].mean()
    b0 = (y[m:2 * m].mean() - l0) / m
    k = len(a)
    level = np.full(k, l0)
    trend = np.full(k, b0)
    season = np.tile(remove(y[:m], l0), (k, 1))  # season[:, j] holds s for phase j
    sse = np.zeros(k)
    for t in range(m, n):
        j = t % m
        s_old = season[:, j]
        yhat = join(level + trend, s_old)
        err = y[t] - yhat
        sse += err * err
        new_level = a * remove(y[t], s_old) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[:, j] = g * remove(y[t], new_level) + (1 - g) * s_old
        level = new_level
    return sse, level, trend, season


def holt_winters_fit(y: np.ndarray, period: int = 7, h: int = 7, multiplicative: bool = False):
    """Choose (a, b, g) on a grid then a finer local grid; always includes (0.5, 0.1, 0.1)."""
    grid = np.linspace(0.0, 1.0, 11)
    A, B, G = np.meshgrid(grid, grid, grid, indexing="ij")
    a, b, g = (np.append(A.ravel(), 0.5), np.append(B.ravel(), 0.1), np.append(G.ravel(), 0.1))
    sse, *_ = holt_winters_sse(y, a, b, g, period, multiplicative)
    best = int(np.nanargmin(sse))
    ba, bb, bg = a[best], b[best], g[best]
    for width in (0.1, 0.02):
        fine = np.linspace(-width, width, 5)
        FA, FB, FG = np.meshgrid(fine, fine, fine, indexing="ij")
        ca = np.clip(ba + FA.ravel(), 0, 1)
        cb = np.clip(bb + FB.ravel(), 0, 1)
        cg = np.clip(bg + FG.ravel(), 0, 1)
        s2, *_ = holt_winters_sse(y, ca, cb, cg, period, multiplicative)
        i = int(np.nanargmin(s2))
        if s2[i] <= sse[best]:
            ba, bb, bg = ca[i], cb[i], cg[i]
    sse1, level, trend, season = holt_winters_sse(y, np.array([ba]), np.array([bb]),
                                                  np.array([bg]), period, multiplicative)
    n = len(y)
    join = np.multiply if multiplicative else np.add
    fc = [join(level[0] + (s + 1) * trend[0], season[0, (n + s) % period]) for s in range(h)]
    return float(ba), float(bb), float(bg), float(sse1[0]), np.asarray(fc)


def holt_winters_one_step(y: np.ndarray, a: float, b: float, g: float, period: int = 7) -> np.ndarray:
    """Forecast of every value from those before it; NaN for the first period, which starts the recursion."""
    level, season = y[:period].mean(), y[:period] - y[:period].mean()
    trend = (y[period:2 * period].mean() - level) / period
    out = np.full(len(y), np.nan)
    for t in range(period, len(y)):
        old, past = level, season[t % period]
        out[t] = level + trend + past
        level = a * (y[t] - past) + (1 - a) * (level + trend)
        trend = b * (level - old) + (1 - b) * trend
        season[t % period] = g * (y[t] - level) + (1 - g) * past
    return out


def holt_winters(df: DataFrame, keys: list[str], ts: str, y: str, period: int = 7,
                 h: int = 7, multiplicative: bool = False) -> DataFrame:
    """Fitted weights and the next ``h`` forecasts of each series of at least two periods.

    A multiplicative season needs positive values; series with others are left out.
    """
    fields = [T.StructField("h", T.IntegerType()), T.StructField("alpha", T.DoubleType()),
              T.StructField("beta", T.DoubleType()), T.StructField("gamma", T.DoubleType()),
              T.StructField("sse", T.DoubleType()), T.StructField("forecast", T.DoubleType())]

    def fn(_kv, pdf):
        yv = pdf[y].to_numpy(dtype=float)
        if len(yv) < 2 * period or (multiplicative and not np.all(yv > 0)):
            return None
        a, b, g, sse, fc = holt_winters_fit(yv, period, h, multiplicative)
        return pd.DataFrame({"h": np.arange(1, h + 1, dtype=np.int32), "alpha": a, "beta": b,
                             "gamma": g, "sse": sse, "forecast": fc})
    return grouped(df, keys, ts, [y], fn, fields)


# ---------------------------------------------------------------------------
# Gaussian hidden Markov model
# ---------------------------------------------------------------------------

def _log_gauss(x: np.ndarray, mu: np.ndarray, var: np.ndarray) -> np.ndarray:
    return -0.5 * (np.log(2 * np.pi * var)[None, :] + (x[:, None] - mu[None, :]) ** 2 / var[None, :])


def hmm_fit(x: np.ndarray, k: int = 8, iters: int = 1000, tol: float = 1e-4, seed: int = 0):
    """Baum-Welch for a 1-D Gaussian HMM; states are numbered by ascending mean."""
    n = len(x)
    rng = np.random.default_rng(seed)
    qs = np.quantile(x, (np.arange(k) + 0.5) / k)
    mu = qs + 1e-6 * rng.standard_normal(k) * (np.std(x) + 1e-12)
    var = np.full(k, np.var(x) / k + 1e-8)
    A = np.full((k, k), 0.1 / max(k - 1, 1))
    np.fill_diagonal(A, 0.9)
    pi = np.full(k, 1.0 / k)
    prev = -np.inf
    floor = 1e-6 * (np.var(x) + 1e-12)
    for _ in range(iters):
        density = _log_gauss(x, mu, var)
        top = density.max(axis=1, keepdims=True)
        B = np.exp(density - top)
        alpha = np.zeros((n, k))
        c = np.zeros(n)
        alpha[0] = pi * B[0]
        c[0] = alpha[0].sum() or 1e-300
        alpha[0] /= c[0]
        for t in range(1, n):
            alpha[t] = (alpha[t - 1] @ A) * B[t]
            c[t] = alpha[t].sum() or 1e-300
            alpha[t] /= c[t]
        ll = float(np.sum(np.log(c)) + top.sum())
        if abs(ll - prev) < tol * max(1.0, abs(ll)):
            break
        prev = ll
        beta = np.ones((n, k))
        for t in range(n - 2, -1, -1):
            beta[t] = (A @ (B[t + 1] * beta[t + 1])) / c[t + 1]
        gamma = alpha * beta
        gamma /= gamma.sum(axis=1, keepdims=True)
        xi = A * (alpha[:-1].T @ (B[1:] * beta[1:] / c[1:, None]))
        pi = gamma[0]
        A = xi / np.maximum(xi.sum(axis=1, keepdims=True), 1e-300)
        w = gamma.sum(axis=0)
        mu = (gamma * x[:, None]).sum(axis=0) / np.maximum(w, 1e-300)
        var = np.maximum((gamma * (x[:, None] - mu[None, :]) ** 2).sum(axis=0) / np.maximum(w, 1e-300),
                         floor)
    order = np.argsort(mu)
    return pi[order], A[np.ix_(order, order)], mu[order], var[order]


def viterbi(x: np.ndarray, pi, A, mu, var) -> np.ndarray:
    logB = _log_gauss(x, mu, var)
    logA = np.log(np.maximum(A, 1e-300))
    n, k = logB.shape
    delta = np.log(np.maximum(pi, 1e-300)) + logB[0]
    back = np.zeros((n, k), dtype=int)
    for t in range(1, n):
        cand = delta[:, None] + logA
        back[t] = np.argmax(cand, axis=0)
        delta = cand[back[t], np.arange(k)] + logB[t]
    path = np.zeros(n, dtype=int)
    path[-1] = int(np.argmax(delta))
    for t in range(n - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def hmm_regimes(df: DataFrame, keys: list[str], ts: str, y: str, states: int = 8,
                test_share: float = 0.2) -> DataFrame:
    """Fit on the first part of each series, label the held-out tail with Viterbi states.

    The tail of a series with fewer than two training values per state is returned without states.
    """
    ts_field = [f for f in df.schema.fields if f.name == ts]
    fields = ts_field + [T.StructField("y", T.DoubleType()), T.StructField("state", T.IntegerType()),
                         T.StructField("state_mean", T.DoubleType()),
                         T.StructField("state_var", T.DoubleType())]

    def fn(_kv, pdf):
        x = pdf[y].to_numpy(dtype=float)
        n = len(x)
        n_test = int(math.ceil(test_share * n))
        tail = pd.DataFrame({ts: pdf[ts].to_numpy()[n - n_test:], "y": x[n - n_test:]})
        if n - n_test < 2 * states:
            return tail.assign(state=None, state_mean=None, state_var=None)
        pi, A, mu, var = hmm_fit(x[:n - n_test], states)
        path = viterbi(x, pi, A, mu, var)[n - n_test:]
        return tail.assign(state=path.astype(np.int32), state_mean=mu[path], state_var=var[path])
    return grouped(df, keys, ts, [y], fn, fields)


# ---------------------------------------------------------------------------
# First-order fuzzy time series (Chen)
# ---------------------------------------------------------------------------

def fuzzy_sets(values: np.ndarray, lo: float, hi: float, npart: int) -> np.ndarray:
    """Index of the nearest of npart evenly spaced centres (ties to the lower one)."""
    if hi == lo:
        return np.zeros(len(values), dtype=int)
    step = (hi - lo) / (npart - 1)
    pos = (values - lo) / step
    idx = np.ceil(pos - 0.5).astype(int)
    return np.clip(idx, 0, npart - 1)


def fuzzy_forecast_next(train: np.ndarray, inputs: np.ndarray, npart: int) -> np.ndarray:
    """Forecast x[t+1] from x[t] with rules learnt on the training values."""
    lo, hi = float(train.min()), float(train.max())
    centres = lo + np.arange(npart) * ((hi - lo) / (npart - 1) if npart > 1 else 0.0)
    s = fuzzy_sets(train, lo, hi, npart)
    succ = {}
    for a, b in zip(s[:-1], s[1:]):
        succ.setdefault(int(a), set()).add(int(b))
    table = np.array([np.mean(centres[sorted(succ[j])]) if j in succ else centres[j]
                      for j in range(npart)])
    return table[fuzzy_sets(inputs, lo, hi, npart)]


def fuzzy_window_scores(close: np.ndarray, nparts=(10, 20, 30), train_rows: int = 800) -> list[dict]:
    """rmse, smape and Theil's U of raw and differenced fuzzy forecasts on one window."""
    out = []
    test_idx = np.arange(train_rows, len(close))
    actual = close[test_idx]
    naive = close[test_idx - 1]
    naive_rmse = math.sqrt(float(np.mean((actual - naive) ** 2)))
    diffs = np.diff(close)  # diffs[i] = close[i+1] - close[i]
    for transform in ("raw", "diff"):
        for npart in nparts:
            if transform == "raw":
                pred = fuzzy_forecast_next(close[:train_rows], close[test_idx - 1], npart)
            else:
                train = diffs[:train_rows - 1]
                prev_diff = diffs[test_idx - 2]
                pred = close[test_idx - 1] + fuzzy_forecast_next(train, prev_diff, npart)
            e = actual - pred
            rmse = math.sqrt(float(np.mean(e * e)))
            den = np.abs(actual) + np.abs(pred)
            smape = float(np.mean(np.where(den == 0, 0.0, 200 * np.abs(e) / np.where(den == 0, 1, den))))
            out.append({"transform": transform, "npart": npart, "rmse": rmse, "smape": smape,
                        "theil_u": rmse / naive_rmse if naive_rmse > 0 else None})
    return out
