"""Training runs over many series and algorithms that can be interrupted and carried on."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators import arima
from tempora.operators import forecasting as fc
from tempora.operators.arima import Order
from tempora.operators.windows import series_window, whole_series
from tempora.plans.arima_models import DEFAULT_ORDER, WEEKLY_ORDER, named
from tempora.plans.coins import KEYS, TS, closes
from tempora.session import run_dir
from tempora.sources.tables import write_table

#: From series with ``y`` and a flag ``test`` to a ``forecast`` of every test row from all rows before it, and the
#: ``parameters`` of each series' model, which rest on the other rows alone.
Algorithm = Callable[[DataFrame], DataFrame]

SCORES = "coin string, algorithm string, status string, n_test long, mae double, rmse double, parameters map<string,double>, error string"


def naive(series: DataFrame) -> DataFrame:
    """The previous close."""
    before = F.lag("y").over(series_window(KEYS, TS))
    return series.withColumn("forecast", before).filter("test").select(
        *KEYS, TS, "forecast", F.create_map().cast("map<string,double>").alias("parameters"))


def arima_of(order: Order) -> Algorithm:
    """One-step forecasts by an ARIMA model fitted to the training rows."""
    def train(series: DataFrame) -> DataFrame:
        fitted = arima.fit(series, KEYS, TS, "y", order, ~F.col("test"))
        return fitted.rows.filter("test").join(fitted.models, KEYS).select(
            *KEYS, TS, fitted.expected().alias("forecast"), named(fitted.columns, F.col("coefficients")).alias("parameters"))
    return train


def holt_winters(series: DataFrame, period: int = 7) -> DataFrame:
    """One-step forecasts by exponential smoothing with weights fitted to the training rows."""
    fields = [series.schema[TS], T.StructField("forecast", T.DoubleType()),
              *(T.StructField(c, T.DoubleType()) for c in ("alpha", "beta", "gamma"))]

    def fn(_keys, pdf: pd.DataFrame) -> pd.DataFrame | None:
        y, test = pdf["y"].to_numpy(dtype=float), pdf["test"].to_numpy(dtype=bool)
        if (~test).sum() < 2 * period:
            return None
        weights = fc.holt_winters_fit(y[~test], period)[:3]
        ahead = fc.holt_winters_one_step(y, *weights, period)
        return pd.DataFrame({TS: pdf[TS][test], "forecast": ahead[test], **dict(zip(("alpha", "beta", "gamma"), weights))})

    found = fc.grouped(series, KEYS, TS, ["y", "test"], fn, fields)
    return found.select(*KEYS, TS, "forecast", F.create_map(*[x for c in ("alpha", "beta", "gamma") for x in (F.lit(c), F.col(c))])
                        .alias("parameters"))


ALGORITHMS: dict[str, Algorithm] = {
    "naive": naive, "arima": arima_of(DEFAULT_ORDER), "sarima": arima_of(WEEKLY_ORDER), "holt_winters": holt_winters}


def recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs may have begun; empty if none has."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scored(series: DataFrame, algorithm: str, forecasts: DataFrame) -> DataFrame:
    """Errors of each series over its test rows; a series without a forecast for every one of them has failed."""
    error = F.col("y") - F.col("forecast")
    rows = series.filter("test").join(forecasts, [*KEYS, TS], "left").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(error.isNotNull() & ~F.isnan(error)).alias("_n"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.any_value("parameters", True).alias("parameters"))
    ok = F.col("_n") == F.col("n_test")
    return rows.select(*KEYS, F.lit(algorithm).alias("algorithm"), F.when(ok, "ok").otherwise("failed").alias("status"), "n_test",
                       *[F.when(ok, F.col(c)).alias(c) for c in ("mae", "rmse", "parameters")], F.lit(None).cast("string").alias("error"))


def coin_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   algorithms: dict[str, Algorithm] | None = None) -> DataFrame:
    """Train every algorithm on every coin, score it on the last fifth of days and rank a coin's algorithms.

    Under ``out_dir``, ``scores`` records each algorithm and coin as soon as it is finished, with its parameters; a run
    that starts again with the same folder skips them. ``best`` keeps every coin's best model. An algorithm
    that fails leaves rows with the status ``failed`` and the error, and the run goes on.
    """
    out_dir = out_dir or run_dir(spark, "coin_model_run")
    algorithms = algorithms or ALGORITHMS
    n = F.count(F.lit(1)).over(whole_series(KEYS))
    series = closes(spark, data_dir).withColumn(
        "test", F.row_number().over(series_window(KEYS, TS)) > n - F.ceil(n * 0.2))
    for name, train in algorithms.items():
        done = recorded(spark, f"{out_dir}/scores", SCORES).filter(F.col("algorithm") == name)
        left = series.join(done.select(*KEYS), KEYS, "left_anti")
        if left.isEmpty():
            continue
        try:
            write_table(scored(left, name, train(left)), f"{out_dir}/scores", mode="append")
        except Exception as error:  # any algorithm may fail in any way; the others still run
            failed = left.filter("test").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_test")).select(
                *KEYS, F.lit(name).alias("algorithm"), F.lit("failed").alias("status"), "n_test", F.lit(None).cast("double").alias("mae"),
                F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("map<string,double>").alias("parameters"),
                F.lit(str(error)[:500]).alias("error"))
            write_table(failed, f"{out_dir}/scores", mode="append")
    order = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_last("rmse"), "algorithm")
    ranked = recorded(spark, f"{out_dir}/scores", SCORES).filter(F.col("algorithm").isin(*algorithms)).withColumn(
        "rank", F.row_number().over(order))
    best = ranked.filter("rank = 1 AND status = 'ok'").select(*KEYS, "algorithm", "rmse", "parameters")
    kept = recorded(spark, f"{out_dir}/best", "coin string, algorithm string, rmse double, parameters map<string,double>")
    write_table(best.join(kept.select(*KEYS), KEYS, "left_anti"), f"{out_dir}/best", mode="append")
    return ranked.select(*KEYS, "algorithm", "status", "n_test", "mae", "rmse", "rank")
