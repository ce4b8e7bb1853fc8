"""Technical indicators of a daily series: rolling statistics, EWMAs, MACD, bands, rates.

Trailing means and deviations are native window frames. The exponentially
weighted means are recursive, which a window frame cannot express without
either an unbounded frame or overflowing weights, so they are computed by
one grouped map per series (Arrow batches, pandas' compiled EWM). The
grouped map runs after the native windows and reuses their partitioning.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.columns import momentum_rescaled, weekday_flag
from tempora.operators.windows import series_window, trailing_mean, trailing_std
from tempora.session import ship_package

EWMA_SPECS = {"ema_12": {"span": 12}, "ema_26": {"span": 26}, "ema_05": {"com": 0.5}}


def ewma_columns(df: DataFrame, keys: list[str], ts: str, y: str,
                 specs: dict[str, dict] | None = None) -> DataFrame:
    """Normalised EWMAs: sum (1-a)^i y[t-i] / sum (1-a)^i over non-null y.

    Nulls add to neither sum but still age older rows, and the mean is null
    until the first value.
    """
    ship_package(df.sparkSession)
    specs = specs or EWMA_SPECS
    out_fields = list(df.schema.fields) + [T.StructField(c, T.DoubleType()) for c in specs]
    schema = T.StructType(out_fields)
    names = [f.name for f in out_fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts).reset_index(drop=True)
        s = pdf[y].astype("float64")
        for col, kw in specs.items():
            pdf[col] = s.ewm(adjust=True, ignore_na=False, min_periods=1, **kw).mean()
        return pdf[names]

    return df.groupBy(*keys).applyInPandas(run, schema)


def indicator_table(panel: DataFrame, keys: list[str], ts: str, y: str = "y") -> DataFrame:
    """The daily indicator table: rolling stats, moving averages, EWMAs, MACD, bands, ROC.

    The native windows run first (one exchange on the series key and one
    sort); the EWMA grouped map then consumes that partitioning and order, so
    the whole table costs a single shuffle.
    """
    base = panel.select(*keys, ts, F.col(y).alias("y"))
    w = series_window(keys, ts)
    ff = F.last("y", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    d = base.withColumn("_f", ff).select(
        *keys, ts, "y",
        trailing_mean("y", keys, ts, 3).alias("mean_3"),
        trailing_std("y", keys, ts, 3).alias("sd_3"),
        trailing_mean("y", keys, ts, 7).alias("ma_7"),
        trailing_mean("y", keys, ts, 21).alias("ma_21"),
        trailing_mean("y", keys, ts, 20).alias("ma_20"),
        trailing_std("y", keys, ts, 20).alias("sd_20"),
        (F.try_divide(F.col("_f"), F.lag("_f", 1).over(w)) - 1).alias("roc"),
    )
    d = ewma_columns(d, keys, ts, "y")
    return d.select(
        *keys, ts, "y", "mean_3", "sd_3", "ma_7", "ma_21", "ma_20", "sd_20",
        (F.col("ma_20") + 2 * F.col("sd_20")).alias("upper_bb"),
        (F.col("ma_20") - 2 * F.col("sd_20")).alias("lower_bb"),
        "ema_12", "ema_26", "ema_05", (F.col("ema_12") - F.col("ema_26")).alias("macd"),
        "roc", momentum_rescaled("y").alias("momentum"),
        F.year(ts).alias("year"), F.dayofmonth(ts).alias("day"), weekday_flag(ts).alias("weekday"))
