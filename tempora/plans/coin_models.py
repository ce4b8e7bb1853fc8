"""Model jobs over daily coin closes: Holt-Winters, HMM regimes,
fuzzy time series and walk-forward backtests."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators import forecasting as fc
from tempora.operators.windows import series_window, whole_series
from tempora.plans.coins import KEYS, TS, closes
from tempora.session import run_dir
from tempora.sources.tables import write_table

def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.holt_winters(closes(spark, data_dir), KEYS, TS, "y")


def hmm_regimes(spark: SparkSession, data_dir: str, states: int = 8) -> DataFrame:
    return fc.hmm_regimes(closes(spark, data_dir), KEYS, TS, "y", states)


# ---------------------------------------------------------------------------
# Weekly walk-forward backtests
# ---------------------------------------------------------------------------

def seasonal_naive(history: np.ndarray) -> np.ndarray:
    """Each day of the next week repeats the same weekday of the last week."""
    return np.asarray(history[-7:], dtype=float)


def random_walk(history: np.ndarray) -> np.ndarray:
    return np.repeat(float(history[-1]), 7)


FORECASTERS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "seasonal_naive": seasonal_naive,
    "random_walk": random_walk,
}


def register_forecaster(name: str, fn: Callable[[np.ndarray], np.ndarray]) -> None:
    """Register a function from a history (closes in time order) to 7 forecasts."""
    FORECASTERS[name] = fn


def weekly_backtest_scores(y: np.ndarray, forecaster: Callable[[np.ndarray], np.ndarray],
                           test_days: int = 714, week: int = 7) -> tuple[np.ndarray, float]:
    """RMSE per lead day over the test weeks, and pooled over all test days."""
    n = len(y)
    start = n - test_days
    errs = np.zeros((test_days // week, week))
    for w in range(test_days // week):
        cut = start + w * week
        f = np.asarray(forecaster(y[:cut]), dtype=float)
        if f.shape != (week,):
            raise ValueError(f"forecaster returned shape {f.shape}, expected ({week},)")
        errs[w] = y[cut:cut + week] - f
    return np.sqrt(np.mean(errs ** 2, axis=0)), math.sqrt(float(np.mean(errs ** 2)))


def custom_forecaster(spark: SparkSession, data_dir: str, name: str = "seasonal_naive",
                      test_days: int = 714) -> DataFrame:
    """Run a registered forecaster through the weekly walk-forward backtest of every coin."""
    forecaster = FORECASTERS[name]
    fields = [T.StructField("forecaster", T.StringType()), T.StructField("step", T.IntegerType()),
              T.StructField("rmse", T.DoubleType()), T.StructField("status", T.StringType())]

    def fn(_kv, pdf):
        y = pdf["y"].to_numpy(dtype=float)
        if len(y) < test_days + 7:
            return None
        try:
            per_step, overall = weekly_backtest_scores(y, forecaster, test_days)
        except Exception as exc:  # a caller's forecaster may raise anything
            return pd.DataFrame([{"forecaster": name, "step": None, "rmse": None,
                                  "status": "failed", "error": str(exc)}])
        return pd.DataFrame({"forecaster": name, "step": np.arange(0, 8, dtype=np.int32),
                             "rmse": np.concatenate([[overall], per_step]), "status": "ok"})
    return fc.grouped(closes(spark, data_dir), KEYS, TS, ["y"], fn, fields)


def fuzzy_time_series_backtest(spark: SparkSession, data_dir: str, size: int = 1000,
                               train_rows: int = 800, stride: int = 200) -> DataFrame:
    """Sliding 1000-row windows of each coin; each window is one grouped-map task."""
    c = closes(spark, data_dir)
    w = series_window(KEYS, TS)
    d = (c.withColumn("_r", F.row_number().over(w) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(whole_series(KEYS))))
    last_start = F.floor((F.col("_n") - size) / stride) * stride
    first_win = F.greatest(F.ceil((F.col("_r") - size + 1) / stride), F.lit(0))
    last_win = F.least(F.floor(F.col("_r") / stride), F.floor(last_start / stride))
    # rows behind the last whole window belong to none; sequence() would count down for them
    d = d.filter((F.col("_n") >= size) & (first_win <= last_win)).withColumn(
        "window_id", F.explode(F.sequence(first_win.cast("int"), last_win.cast("int"))))
    d = d.filter(F.col("window_id") >= 0)
    fields = [T.StructField("transform", T.StringType()), T.StructField("npart", T.IntegerType()),
              T.StructField("rmse", T.DoubleType()), T.StructField("smape", T.DoubleType()),
              T.StructField("theil_u", T.DoubleType())]

    def fn(_kv, pdf):
        close = pdf["y"].to_numpy(dtype=float)
        if len(close) != size:
            return None
        return pd.DataFrame(fc.fuzzy_window_scores(close, train_rows=train_rows))
    return fc.grouped(d, ["coin", "window_id"], "_r", ["y"], fn, fields,
                      group_keys=["coin", "window_id"])


def naive_rmse_scores(c: DataFrame) -> DataFrame:
    """Per coin: RMSE of the one-step naive forecast on closes ('raw') and on differences ('diff')."""
    w = series_window(KEYS, TS)
    d = c.withColumn("_d1", F.col("y") - F.lag("y", 1).over(w))
    d = d.withColumn("_d2", F.col("_d1") - F.lag("_d1", 1).over(w))
    agg = d.groupBy("coin").agg(F.count(F.lit(1)).alias("_n"),
                                F.sqrt(F.avg(F.col("_d1") * F.col("_d1"))).alias("raw"),
                                F.sqrt(F.avg(F.col("_d2") * F.col("_d2"))).alias("diff"))
    return agg.filter(F.col("_n") >= 3).select("coin", F.explode(F.array(
        F.struct(F.lit("raw").alias("tag"), F.lit(False).alias("transformed"),
                 F.col("raw").alias("value")),
        F.struct(F.lit("diff").alias("tag"), F.lit(True).alias("transformed"),
                 F.col("diff").alias("value")))).alias("s")).select(
        "s.tag", F.lit("rmse_naive").alias("measure"), "s.transformed", "coin", "s.value")


def append_scores(scores: DataFrame, store: str, append_no: int) -> None:
    """Append one batch of tagged scores to a store partitioned by tag."""
    write_table(scores.withColumn("append_no", F.lit(append_no).cast("int")), store,
                partition_by=["tag"], mode="append")


def read_scores(spark: SparkSession, store: str, tag: str, measure: str,
                transformed: bool) -> DataFrame:
    """Read scores back; the tag filter prunes partitions, the others are pushed to the scan."""
    return (spark.read.parquet(store)
            .filter((F.col("tag") == tag) & (F.col("measure") == measure)
                    & (F.col("transformed") == transformed)))


def backtest_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    store = f"{out_dir or run_dir(spark, 'backtest_store')}/scores"
    batch = naive_rmse_scores(closes(spark, data_dir))
    append_scores(batch, store, 1)
    append_scores(batch, store, 2)
    return read_scores(spark, store, "diff", "rmse_naive", True).select(
        "tag", "measure", "transformed", "coin", "append_no", "value")


# DuckDB statement of the result of backtest_store, used by the tests
BACKTEST_STORE_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS y, count(*) OVER (PARTITION BY coin) AS n
           FROM coin_prices),
d AS (SELECT *, y - lag(y) OVER (PARTITION BY coin ORDER BY price_date) AS d1 FROM c),
e AS (SELECT *, d1 - lag(d1) OVER (PARTITION BY coin ORDER BY price_date) AS d2 FROM d),
s AS (SELECT coin, sqrt(avg(d2 * d2)) AS value FROM e WHERE n >= 3 GROUP BY coin)
SELECT 'diff' AS tag, 'rmse_naive' AS measure, true AS transformed, coin, CAST(a AS INTEGER) AS append_no, value
FROM s CROSS JOIN (VALUES (1), (2)) t(a)"""
