"""Per-series diagnostics: autocorrelation, unit-root tests, decomposition.

Autocorrelations are native: each row carries the previous ``max_lag``
centred values in a bounded frame, the products are exploded by lag and
summed per (series, lag) with map-side partial aggregation. Tests that need
a least-squares fit or a recursion on a short per-series table run as
grouped maps; a series is bounded by its calendar (one row per day).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.windows import series_window, whole_series
from tempora.session import cpu_partitions, ship_package


def acf(df: DataFrame, keys: list[str], ts: str, y: str, max_lag: int = 50,
        min_lag: int = 0) -> DataFrame:
    """Autocorrelation r[k] = sum (y_t - m)(y_{t-k} - m) / sum (y - m)^2.

    Returns keys, lag, acf, n (series length) and sd (population deviation).
    A constant series has null r for k >= 1 (r[0] is 1).
    """
    w = series_window(keys, ts)
    wk = whole_series(keys)
    d = (df.select(*keys, ts, F.col(y).cast("double").alias("_y"))
           .withColumn("_m", F.avg("_y").over(wk))
           .withColumn("_n", F.count(F.lit(1)).over(wk))
           .withColumn("_const", F.min("_y").over(wk) == F.max("_y").over(wk))
           .withColumn("_e", F.when(F.col("_const"), F.lit(0.0)).otherwise(F.col("_y") - F.col("_m"))))
    past = F.reverse(F.collect_list("_e").over(w.rowsBetween(-max_lag, 0)))
    d = d.withColumn("_past", past).select(
        *keys, "_n", "_e", F.posexplode("_past").alias("lag", "_prev"))
    sums = d.groupBy(*keys, "lag").agg(F.sum(F.col("_e") * F.col("_prev")).alias("_s"),
                                       F.first("_n").alias("n"))
    base = Window.partitionBy(*keys)
    c0 = F.max(F.when(F.col("lag") == 0, F.col("_s"))).over(base)
    r = (F.when(F.col("lag") == 0, F.lit(1.0))
          .when(c0 > 0, F.try_divide(F.col("_s"), c0)))
    return (sums.select(*keys, F.col("lag").cast("int").alias("lag"), r.alias("acf"), "n",
                        F.sqrt(c0 / F.col("n")).alias("sd"))
                .filter(F.col("lag") >= min_lag))


def bartlett_band(acf_df: DataFrame, keys: list[str], z: float = 1.96) -> DataFrame:
    """z * sqrt((1 + 2 sum_{j<k} r_j^2) / n) for k >= 1; null at lag 0."""
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(0.0)).over(w)
    band = F.when(F.col("lag") >= 1,
                  z * F.sqrt((1 + 2 * F.coalesce(prior, F.lit(0.0))) / F.col("n")))
    return acf_df.withColumn("band", band)


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations phi[k,k] for k = 1..len(r)-1 from r[0..K]."""
    K = len(r) - 1
    out = np.full(K + 1, np.nan)
    out[0] = 1.0
    if K < 1 or not np.all(np.isfinite(r)):
        return out
    phi = np.zeros(K + 1)
    prev = np.zeros(K + 1)
    phi[1] = r[1]
    out[1] = r[1]
    for k in range(2, K + 1):
        prev[:k] = phi[:k]
        num = r[k] - np.sum(prev[1:k] * r[k - 1:0:-1])
        den = 1.0 - np.sum(prev[1:k] * r[1:k])
        if den == 0:
            break
        phi[k] = num / den
        phi[1:k] = prev[1:k] - phi[k] * prev[k - 1:0:-1]
        out[k] = phi[k]
    return out


def pacf(acf_df: DataFrame, keys: list[str], z: float = 1.96) -> DataFrame:
    """Partial autocorrelation by Durbin-Levinson on each series' ACF table.

    The grouped map sees at most max_lag + 1 rows per series.
    """
    ship_package(acf_df.sparkSession)
    key_fields = [f for f in acf_df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("lag", T.IntegerType()), T.StructField("pacf", T.DoubleType()),
        T.StructField("band", T.DoubleType()), T.StructField("significant", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        n = float(pdf["n"].iloc[0])
        p = _durbin_levinson(r)
        band = z / math.sqrt(n)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(p)))
        out["lag"] = np.arange(len(p), dtype=np.int32)
        out["pacf"] = np.where(np.isfinite(p), p, np.nan)
        out["band"] = band
        sig = np.abs(p) > band
        out["significant"] = pd.array(sig, dtype="boolean")
        out.loc[~np.isfinite(p), "significant"] = pd.NA
        out.loc[0, "significant"] = pd.NA
        out["pacf"] = out["pacf"].astype(object).where(np.isfinite(p), None)
        return out[[*keys, "lag", "pacf", "band", "significant"]]

    return acf_df.groupBy(*keys).applyInPandas(run, schema)


# MacKinnon (1994) response-surface coefficients for the ADF test with a
# constant and one series: bounds, switch point and the small-p and large-p
# polynomials (lowest order first) mapping the statistic to a normal quantile.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = [2.1659, 1.4412, 0.038269]
ADF_LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def adf_pvalue(stat: float) -> float:
    if not np.isfinite(stat):
        return float("nan")
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def _ols(X: np.ndarray, yv: np.ndarray):
    beta, _res, rank, _sv = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    return beta, float(resid @ resid), rank


def adf_statistic(y: np.ndarray) -> dict | None:
    """ADF with a constant; lag order by AIC over a common sample."""
    n = len(y)
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    if n < maxlag + 10:
        return None
    dy = np.diff(y)  # dy[i] = y[i+1] - y[i]  (0-based: dy at t = i+1)

    def design(p: int, start: int):
        # rows t (1-based) = start..n; dy[t] uses index t-2 in dy
        rows = np.arange(start, n + 1)
        target = dy[rows - 2]
        cols = [np.ones(len(rows)), y[rows - 2]]
        for j in range(1, p + 1):
            cols.append(dy[rows - 2 - j])
        return np.column_stack(cols), target

    best_p, best_aic = 0, None
    for p in range(0, maxlag + 1):
        X, t = design(p, maxlag + 2)
        _b, ssr, _r = _ols(X, t)
        N = len(t)
        aic = N * math.log(ssr / N) + 2 * (p + 2) if ssr > 0 else -math.inf
        if best_aic is None or aic < best_aic - 1e-12:
            best_p, best_aic = p, aic
    X, t = design(best_p, best_p + 2)
    beta, ssr, rank = _ols(X, t)
    nobs = len(t)
    k = X.shape[1]
    if rank < k or nobs <= k:
        return None
    sigma2 = ssr / (nobs - k)
    cov = sigma2 * np.linalg.inv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = beta[1] / se if se and np.isfinite(se) and se > 0 else float("nan")
    crit5 = -2.86154 - 2.8903 / nobs - 4.234 / nobs ** 2
    return {"stat": stat, "used_lag": best_p, "n_obs": nobs, "crit_5": crit5,
            "p_value": adf_pvalue(stat)}


def kpss_statistic(y: np.ndarray, trend: bool = False) -> dict | None:
    """KPSS test with a Bartlett long-run variance and tabled p-value: stationary around a level or around a line."""
    n = len(y)
    if n < 3:
        return None
    e = y - y.mean()
    if trend:
        t = np.arange(n) - (n - 1) / 2
        e = e - t * (t @ e) / (t @ t)
    S = np.cumsum(e)
    L = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n - 1)
    s2 = float(e @ e)
    for s in range(1, L + 1):
        s2 += 2.0 * (1.0 - s / (L + 1.0)) * float(e[s:] @ e[:-s])
    s2 /= n
    if s2 <= 0 or not np.isfinite(s2) or np.ptp(y) == 0:
        return {"stat": None, "lags": L, "p_value": None, "stationary": None}
    stat = float(S @ S) / (n * n * s2)
    # KPSS (1992) critical values for a line and for a level: statistic -> p-value.
    crit = [0.119, 0.146, 0.176, 0.216] if trend else [0.347, 0.463, 0.574, 0.739]
    pvals = [0.10, 0.05, 0.025, 0.01]
    p = float(np.interp(stat, crit, pvals))
    p = min(max(p, 0.01), 0.10)
    return {"stat": stat, "lags": L, "p_value": p, "stationary": p > 0.05}


def _series_test(df: DataFrame, keys: list[str], ts: str, y: str, fn, fields) -> DataFrame:
    ship_package(df.sparkSession)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + fields)
    names = [f.name for f in fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        res = fn(pdf[y].to_numpy(dtype=float))
        if res is None:
            return pd.DataFrame(columns=[*keys, *names])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        return pd.DataFrame([row])[[*keys, *names]]

    data = df.select(*keys, ts, F.col(y).cast("double").alias(y))
    return data.repartition(cpu_partitions(df.sparkSession), *keys).groupBy(*keys).applyInPandas(
        run, schema)


def adf_test(df: DataFrame, keys: list[str], ts: str, y: str) -> DataFrame:
    fields = [T.StructField("stat", T.DoubleType()), T.StructField("used_lag", T.IntegerType()),
              T.StructField("n_obs", T.IntegerType()), T.StructField("crit_5", T.DoubleType()),
              T.StructField("p_value", T.DoubleType())]
    out = _series_test(df, keys, ts, y, adf_statistic, fields)
    return out.withColumn("stationary", F.col("stat") < F.col("crit_5"))


def kpss_test(df: DataFrame, keys: list[str], ts: str, y: str, trend: bool = False) -> DataFrame:
    """KPSS test of each series, around a level or, with ``trend``, around a line."""
    fields = [T.StructField("stat", T.DoubleType()), T.StructField("lags", T.IntegerType()),
              T.StructField("p_value", T.DoubleType()),
              T.StructField("stationary", T.BooleanType())]
    return _series_test(df, keys, ts, y, lambda values: kpss_statistic(values, trend), fields)


def stationarity_verdict(adf: DataFrame, kpss: DataFrame, keys: list[str]) -> DataFrame:
    a = adf.select(*keys, F.col("stationary").alias("adf_stationary"))
    k = kpss.select(*keys, F.col("stationary").alias("kpss_stationary"))
    j = a.join(k, keys)
    verdict = (F.when(F.col("adf_stationary").isNull() | F.col("kpss_stationary").isNull(),
                      F.lit(None).cast("string"))
               .when(F.col("adf_stationary") & F.col("kpss_stationary"), "stationary")
               .when(~F.col("adf_stationary") & ~F.col("kpss_stationary"), "non_stationary")
               .when(F.col("kpss_stationary"), "trend_stationary")
               .otherwise("difference_stationary"))
    return j.select(*keys, "adf_stationary", "kpss_stationary", verdict.alias("verdict"))


def seasonal_decompose(df: DataFrame, keys: list[str], ts: str, y: str,
                       period: int = 7) -> DataFrame:
    """Additive decomposition: centred moving-average trend, phase-mean season, residual.

    For an odd period the trend is the plain centred mean; for an even one the
    two end rows get half weight. Null on rows without a full window.
    """
    w = series_window(keys, ts)
    half = period // 2
    d = df.select(*keys, ts, F.col(y).cast("double").alias("y"))
    d = d.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole_series(keys)))
    full = (F.col("_r") > half) & (F.col("_r") <= F.col("_n") - half)
    if period % 2 == 1:
        frame = w.rowsBetween(-half, half)
        trend = F.when(full, F.avg("y").over(frame))
    else:
        inner = w.rowsBetween(-half + 1, half - 1)
        trend = F.when(full, (F.sum("y").over(inner) + 0.5 * F.lag("y", half).over(w)
                              + 0.5 * F.lead("y", half).over(w)) / period)
    d = d.withColumn("trend", trend).withColumn("_phase", F.pmod(F.col("_r") - 1, F.lit(period)))
    phase_means = d.groupBy(*keys, "_phase").agg(F.avg(F.col("y") - F.col("trend")).alias("_pm"))
    centre = phase_means.groupBy(*keys).agg(F.avg("_pm").alias("_c"))
    season = phase_means.join(centre, keys).select(*keys, "_phase",
                                                    (F.col("_pm") - F.col("_c")).alias("seasonal"))
    out = d.join(season, [*keys, "_phase"], "left")
    return out.select(*keys, ts, "y", "trend", "seasonal",
                      (F.col("y") - F.col("trend") - F.col("seasonal")).alias("resid"), "_r", "_n")


def detrend(df: DataFrame, keys: list[str], ts: str, y: str, period: int = 7) -> DataFrame:
    """y minus the centred trend, with the trend extended linearly to both edges.

    Each edge uses the least-squares line through the ``period`` non-null
    trend values nearest to it.
    """
    half = period // 2
    dec = seasonal_decompose(df, keys, ts, y, period).filter(F.col("_n") >= 2 * period - 1)
    left = (F.col("_r") > half) & (F.col("_r") <= half + period)
    right = (F.col("_r") <= F.col("_n") - half) & (F.col("_r") > F.col("_n") - half - period)
    lines = dec.groupBy(*keys).agg(
        F.regr_slope(F.when(left, F.col("trend")), F.when(left, F.col("_r"))).alias("_bl"),
        F.regr_intercept(F.when(left, F.col("trend")), F.when(left, F.col("_r"))).alias("_al"),
        F.regr_slope(F.when(right, F.col("trend")), F.when(right, F.col("_r"))).alias("_br"),
        F.regr_intercept(F.when(right, F.col("trend")), F.when(right, F.col("_r"))).alias("_ar"))
    j = dec.join(lines, keys)
    ext = (F.when(F.col("trend").isNotNull(), F.col("trend"))
            .when(F.col("_r") <= half, F.col("_al") + F.col("_bl") * F.col("_r"))
            .otherwise(F.col("_ar") + F.col("_br") * F.col("_r")))
    return j.select(*keys, ts, ext.alias("trend_ext"), (F.col("y") - ext).alias("detrended"))
