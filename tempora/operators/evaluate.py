"""Splits, point forecasts of baseline methods, and forecast scoring.

Scores are one grouped aggregation per (series, algorithm); the inputs are
the scored rows, so partial aggregation runs before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.windows import previous_mean, series_window, whole_series

METRICS = ["MAE", "MAPE", "MSE", "RMSE", "R2"]
ASCENDING_METRICS = {"MAE", "MAPE", "MSE", "RMSE"}


def _exact(share: float) -> Column:
    return F.lit(str(share)).cast("decimal(12,9)")


def test_count(n: Column, share: float = 0.2) -> Column:
    """ceil(share * n) rows, the size of the test tail, in exact decimal arithmetic."""
    return F.ceil(n.cast("decimal(20,0)") * _exact(share)).cast("long")


def floor_count(n: Column, share: float) -> Column:
    """floor(share * n) in exact decimal arithmetic."""
    return F.floor(n.cast("decimal(20,0)") * _exact(share)).cast("long")


def chronological_split(df: DataFrame, keys: list[str], ts: str, share: float = 0.2,
                        out: str = "split") -> DataFrame:
    """The last ceil(share*n) rows of each series are 'test', the rest 'train'."""
    w = series_window(keys, ts)
    d = df.withColumn("r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole_series(keys)))
    return d.withColumn(
        out, F.when(F.col("r") > F.col("_n") - test_count(F.col("_n"), share), "test")
        .otherwise("train")).drop("_n")


def shuffled_split(df: DataFrame, keys: list[str], ts: str, share: float = 0.2, seed: int = 0,
                   out: str = "split") -> DataFrame:
    """ceil(share*n) random rows of each series are 'test', the rest 'train'.

    The order comes from a hash of seed, keys and time, so a split can be repeated
    on any cluster. For models that look at rows one by one; forecasts need a split in time.
    """
    draw = F.xxhash64(F.lit(seed), *keys, ts)
    order = Window.partitionBy(*keys).orderBy(draw, ts)
    d = df.withColumn("_r", F.row_number().over(order)).withColumn("_n", F.count(F.lit(1)).over(whole_series(keys)))
    return d.withColumn(out, F.when(F.col("_r") <= test_count(F.col("_n"), share), "test").otherwise("train")).drop("_r", "_n")


def holdout_split(df: DataFrame, keys: list[str], ts: str, holdout: float = 0.05,
                  share: float = 0.2, out: str = "split") -> DataFrame:
    """Last max(1, floor(holdout*n)) rows 'holdout'; of the rest the last ceil(share*m) 'test'."""
    w = series_window(keys, ts)
    d = df.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole_series(keys)))
    h = F.greatest(F.lit(1).cast("long"), floor_count(F.col("_n"), holdout))
    m = F.col("_n") - h
    return d.withColumn(
        out, F.when(F.col("_r") > m, "holdout")
        .when(F.col("_r") > m - test_count(m, share), "test").otherwise("train")
    ).drop("_r", "_n")


BASELINE_METHODS = ["naive", "seasonal7", "ma7"]


def baseline_forecasts(panel: DataFrame, keys: list[str], ts: str, y: str = "y",
                        share: float = 0.2) -> DataFrame:
    """One-step forecasts of three baseline methods on each series' test tail.

    Rows with a null target are left out first; on what remains the last
    ceil(share*n) rows are test. 'naive' predicts the previous value,
    'seasonal7' the value 7 rows back and 'ma7' the mean of the previous 7.
    A (row, method) pair without enough history is skipped. The naive
    forecast stays on every row as ``naive_pred`` for relative scores.
    """
    w = series_window(keys, ts)
    p = panel.filter(F.col(y).isNotNull()).select(*keys, ts, F.col(y).alias("y"))
    p = (p.withColumn("r", F.row_number().over(w))
          .withColumn("n", F.count(F.lit(1)).over(whole_series(keys)))
          .withColumn("naive", F.lag("y", 1).over(w))
          .withColumn("seasonal7", F.lag("y", 7).over(w))
          .withColumn("ma7", previous_mean("y", keys, ts, 7)))
    test = p.filter(F.col("r") > F.col("n") - test_count(F.col("n"), share))
    long = test.select(
        *keys, ts, "r", "y", F.col("naive").alias("naive_pred"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("algorithm"), F.col(m).alias("prediction"))
            for m in BASELINE_METHODS])).alias("f"))
    return (long.select(*keys, ts, "r", "y", "naive_pred", "f.algorithm", "f.prediction")
                .filter(F.col("prediction").isNotNull()))


def point_metrics(scored: DataFrame, keys: list[str], y: str = "y",
                  pred: str = "prediction") -> DataFrame:
    """n, n_zero, MAE, MAPE (percent, zero actuals skipped), MSE, RMSE and R2 per group."""
    e = F.col(y) - F.col(pred)
    sse = F.sum(e * e)
    sst = F.var_pop(y) * F.count(F.lit(1))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(y) == 0).alias("n_zero"),
        F.avg(F.abs(e)).alias("mae"),
        (F.avg(F.when(F.col(y) != 0, F.try_divide(F.abs(e), F.abs(F.col(y))))) * 100.0).alias("mape"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(sst > 0, 1.0 - F.try_divide(sse, sst)).alias("r2"),
    )


def relative_metrics(scored: DataFrame, keys: list[str], y: str = "y",
                     pred: str = "prediction", naive: str = "naive_pred") -> DataFrame:
    """RMSE, symmetric MAPE and Theil's U against the naive forecast on shared rows."""
    e = F.col(y) - F.col(pred)
    en = F.col(y) - F.col(naive)
    both = F.col(naive).isNotNull()
    denom = F.abs(F.col(y)) + F.abs(F.col(pred))
    smape_row = F.when(denom == 0, F.lit(0.0)).otherwise(F.try_divide(200.0 * F.abs(e), denom))
    naive_rmse = F.sqrt(F.avg(F.when(both, en * en)))
    own_rmse_shared = F.sqrt(F.avg(F.when(both, e * e)))
    return scored.groupBy(*keys).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(smape_row).alias("smape"),
        F.when(naive_rmse != 0, F.try_divide(own_rmse_shared, naive_rmse)).alias("theil_u"),
    )


def metrics_long(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Point metrics as one row per metric name."""
    return wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(m.lower()).alias("metric_value"))
        for m in METRICS])).alias("m")).select(*keys, "m.metric_name", "m.metric_value")


def signed_for_ranking(metric_name: Column, value: Column) -> Column:
    """Value turned so that smaller is better for every metric."""
    return F.when(metric_name.isin(*ASCENDING_METRICS), value).otherwise(-value)


def rank_models(scores: DataFrame, keys: list[str], metric: str = "RMSE",
                threshold: float | None = None, algorithm: str = "algorithm",
                value: str = "metric_value") -> DataFrame:
    """Rank each series' models on one metric, best first; nulls last, ties by name.

    ``passes`` flags a value strictly better than ``threshold``.
    """
    ascending = metric in ASCENDING_METRICS
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order, F.col(algorithm).asc())
    if threshold is None:
        passes = F.lit(None).cast("boolean")
    else:
        better = F.col(value) < threshold if ascending else F.col(value) > threshold
        passes = F.when(F.col(value).isNotNull(), better)
    return scores.withColumn("rank", F.row_number().over(w)).withColumn("passes", passes)


def best_per_metric(long: DataFrame, keys: list[str]) -> DataFrame:
    """Winning algorithm and value per series and metric (ties to the first name)."""
    signed = signed_for_ranking(F.col("metric_name"), F.col("metric_value"))
    best = F.min_by(F.struct("algorithm", "metric_value"), F.struct(signed.alias("s"),
                                                                   F.col("algorithm")))
    return (long.filter(F.col("metric_value").isNotNull())
                .groupBy(*keys, "metric_name").agg(best.alias("b"))
                .select(*keys, "metric_name", "b.algorithm", "b.metric_value"))


def residual_summary(scored: DataFrame, keys: list[str], ts: str, y: str = "y",
                     pred: str = "prediction") -> DataFrame:
    """Moments, quartiles and lag-1 autocorrelation of residuals per group."""
    w = series_window(keys, ts)
    e = scored.withColumn("e", F.col(y) - F.col(pred))
    e = (e.withColumn("_mean", F.avg("e").over(whole_series(keys)))
          .withColumn("_prev", F.lag("e", 1).over(w)))
    num = F.sum((F.col("e") - F.col("_mean")) * (F.col("_prev") - F.col("_mean")))
    den = F.sum((F.col("e") - F.col("_mean")) * (F.col("e") - F.col("_mean")))
    return e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("e").alias("mean"),
        F.stddev_samp("e").alias("sd"),
        F.min("e").alias("min"),
        F.percentile("e", 0.25).alias("p25"),
        F.percentile("e", 0.5).alias("p50"),
        F.percentile("e", 0.75).alias("p75"),
        F.max("e").alias("max"),
        F.when((den != 0) & (F.count(F.lit(1)) >= 2), F.try_divide(num, den)).alias("acf1"),
    )


def tolerance_band(scored: DataFrame, keys: list[str], y: str = "y", pred: str = "prediction",
                   tol: float = 0.1) -> DataFrame:
    """Share of forecasts within +-tol of the actual, and the joint value range."""
    lo = F.least(F.col(y) * (1 - tol), F.col(y) * (1 + tol))
    hi = F.greatest(F.col(y) * (1 - tol), F.col(y) * (1 + tol))
    inside = (F.col(pred) >= lo) & (F.col(pred) <= hi)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(inside.cast("double")).alias("share_inside"),
        F.least(F.min(y), F.min(pred)).alias("y_lo"),
        F.greatest(F.max(y), F.max(pred)).alias("y_hi"),
    )
