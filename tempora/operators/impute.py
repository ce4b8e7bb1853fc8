"""Imputation of missing cells within series.

Nearest-neighbour imputation joins each incomplete row to the rows of its
own series only, so the pair count is bounded by (incomplete rows x series
length) and every series is bounded by its calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import cpu_partitions, ship_package


def fill_series_mean(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """A null cell takes the mean of the non-null values of its column in its series."""
    wk = Window.partitionBy(*keys)
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.avg(c).over(wk)))
    return df


def minmax_columns(df: DataFrame, keys: list[str], cols: list[str], suffix: str = "_s") -> DataFrame:
    """Per-series min-max scaling of each column; a constant column maps to 0."""
    wk = Window.partitionBy(*keys)
    for c in cols:
        lo, hi = F.min(c).over(wk), F.max(c).over(wk)
        df = df.withColumn(c + suffix, F.when(F.col(c).isNull(), F.lit(None).cast("double"))
                           .when(hi == lo, F.lit(0.0))
                           .otherwise(F.try_divide(F.col(c) - lo, hi - lo)))
    return df


def knn_impute_cells(df: DataFrame, keys: list[str], ts: str, row_id: str, cols: list[str],
                     k: int = 5) -> DataFrame:
    """Impute every null cell from the k nearest rows of its series.

    Features are all ``cols``, min-max scaled within the series. The distance
    between two rows is sqrt(len(cols)/m * sum of squared scaled differences)
    over the m columns present in both (none shared: no distance). Donors of
    cell (u, c) are the other rows with c present; the k nearest (ties by
    time) give the plain mean of their c values; without donors the series
    mean of c is used. Returns (row_id, column_name, imputed).
    """
    p = len(cols)
    scaled = minmax_columns(df, keys, cols)
    vec = F.array(*[F.col(c + "_s") for c in cols])
    raw = F.array(*[F.col(c).cast("double") for c in cols])
    base = scaled.select(*keys, ts, row_id, vec.alias("_sv"), raw.alias("_rv"))
    missing = F.filter(F.transform("_rv", lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull())
    rows = base.select(*keys, F.col(row_id).alias("_u"), F.col("_sv").alias("_su"), missing.alias("_missing")).filter(
        F.size("_missing") > 0)
    cells = rows.select(*keys, "_u", F.explode("_missing").alias("_ci"))
    donors = base.select(*keys, F.col(row_id).alias("_v"), F.col(ts).alias("_tv"),
                         F.col("_sv").alias("_sd"), F.col("_rv").alias("_rd"))
    # one distance per pair of rows serves all missing cells of the row
    both = F.zip_with("_su", "_sd", lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.pow(a - b, 2)))
    shared = F.size(F.filter("_sq", lambda x: x.isNotNull()))
    total = F.aggregate("_sq", F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    pairs = rows.join(donors, keys).filter(F.col("_u") != F.col("_v")).withColumn("_sq", both).withColumn(
        "_m", shared).filter(F.col("_m") > 0).select(
        "_u", "_tv", "_rd", "_missing", F.sqrt(F.lit(float(p)) / F.col("_m") * total).alias("_dist")).select(
        "_u", "_tv", "_rd", "_dist", F.explode("_missing").alias("_ci")).select(
        "_u", "_tv", "_dist", "_ci", F.element_at("_rd", F.col("_ci") + 1).alias("_dv")).filter(F.col("_dv").isNotNull())
    w = Window.partitionBy("_u", "_ci").orderBy("_dist", "_tv")
    near = pairs.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    knn = near.groupBy("_u", "_ci").agg(F.avg("_dv").alias("_knn"))
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean{i}") for i, c in enumerate(cols)])
    mean_arr = means.select(*keys, F.array(*[F.col(f"_mean{i}") for i in range(p)]).alias("_ma"))
    out = (cells.join(knn, ["_u", "_ci"], "left").join(mean_arr, keys)
                .select(F.col("_u").alias(row_id),
                        F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("_ci") + 1)
                        .alias("column_name"),
                        F.coalesce(F.col("_knn"), F.element_at("_ma", F.col("_ci") + 1))
                        .alias("imputed")))
    return out


def _iterative_fill(X: np.ndarray, max_predictors: int = 5, max_rounds: int = 200,
                    tol: float = 1e-3) -> tuple[np.ndarray, int, bool]:
    """Round-robin least-squares imputation from column means until stable: values, rounds, whether stable."""
    miss = ~np.isfinite(X)
    filled = X.copy()
    means = np.nanmean(np.where(miss, np.nan, X), axis=0)
    means = np.where(np.isfinite(means), means, 0.0)
    filled[miss] = np.take(means, np.nonzero(miss)[1])
    targets = [j for j in range(X.shape[1]) if miss[:, j].any()]
    rounds, stable = 0, False
    for rounds in range(1, max_rounds + 1):
        before = filled.copy()
        for j in targets:
            others = [i for i in range(X.shape[1]) if i != j]
            with np.errstate(invalid="ignore", divide="ignore"):
                corr = np.array([abs(np.corrcoef(filled[:, i], filled[:, j])[0, 1]) for i in others])
            corr = np.nan_to_num(corr, nan=0.0)
            chosen = [others[i] for i in np.argsort(-corr, kind="stable")[:max_predictors]]
            obs = ~miss[:, j]
            if obs.sum() < 2:
                continue
            A = np.column_stack([np.ones(len(filled)), filled[:, chosen]])
            beta, *_ = np.linalg.lstsq(A[obs], filled[obs, j], rcond=None)
            filled[miss[:, j], j] = A[miss[:, j]] @ beta
        scale = np.nanmax(np.abs(before[miss])) if miss.any() else 0.0
        change = np.nanmax(np.abs(filled[miss] - before[miss])) if miss.any() else 0.0
        stable = bool(change <= tol * max(scale, 1.0))
        if stable:
            break
    return filled, rounds, stable


def iterative_impute_cells(df: DataFrame, keys: list[str], ts: str, row_id: str,
                           cols: list[str]) -> DataFrame:
    """Per series, regress each incomplete column on up to 5 others, in rounds until stable.

    ``converged`` is false for a series that still changes after 200 rounds.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([T.StructField(row_id, T.LongType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("imputed", T.DoubleType()),
                           T.StructField("rounds", T.IntegerType()),
                           T.StructField("converged", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        X = pdf[cols].to_numpy(dtype=float)
        miss = ~np.isfinite(X)
        if not miss.any():
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        filled, rounds, stable = _iterative_fill(X)
        r, c = np.nonzero(miss)
        return pd.DataFrame({row_id: pdf[row_id].to_numpy()[r],
                             "column_name": [cols[i] for i in c],
                             "imputed": filled[r, c], "rounds": np.int32(rounds),
                             "converged": stable})

    return df.select(*keys, ts, row_id, *cols).repartition(
        cpu_partitions(df.sparkSession), *keys).groupBy(*keys).applyInPandas(run, schema)
