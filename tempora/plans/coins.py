"""Jobs over daily coin closes: diagnostics, spectra, reshaping and backtests.

A coin's days are one unbroken run, so row order equals day order and each
series is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import diagnostics as dg
from tempora.operators import spectral as sp
from tempora.operators import windows as wn
from tempora.operators.windows import series_window, whole_series
from tempora.sources.tables import read_table

KEYS = ["coin"]
TS = "price_date"


def coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_prices")


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return coins(spark, data_dir).select("coin", "price_date", F.col("close").cast("double").alias("y"))


def acf(spark: SparkSession, data_dir: str, max_lag: int = 50) -> DataFrame:
    a = dg.acf(closes(spark, data_dir), KEYS, TS, "y", max_lag)
    return dg.bartlett_band(a, KEYS).select("coin", "lag", "acf", "band")


def pacf(spark: SparkSession, data_dir: str, max_lag: int = 50) -> DataFrame:
    a = dg.acf(closes(spark, data_dir), KEYS, TS, "y", max_lag)
    return dg.pacf(a.select("coin", "lag", "acf", "n"), KEYS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.adf_test(closes(spark, data_dir), KEYS, TS, "y")


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.kpss_test(closes(spark, data_dir), KEYS, TS, "y")


def stationarity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    c = closes(spark, data_dir)
    return dg.stationarity_verdict(dg.adf_test(c, KEYS, TS, "y"), dg.kpss_test(c, KEYS, TS, "y"),
                                   KEYS)


def differencing_scan(spark: SparkSession, data_dir: str, max_diff: int = 4,
                      max_lag: int = 20) -> DataFrame:
    """ACF at lags 1..max_lag of the series and of its lag-1..lag-max_diff differences."""
    c = closes(spark, data_dir)
    w = series_window(KEYS, TS)
    for d in range(1, max_diff + 1):
        c = c.withColumn(f"_z{d}", F.col("y") - F.lag("y", d).over(w))
    variants = F.explode(F.array(*[
        F.struct(F.lit(d).alias("diff_lag"), F.col("y" if d == 0 else f"_z{d}").alias("z"))
        for d in range(0, max_diff + 1)])).alias("v")
    z = c.select("coin", TS, variants).select("coin", TS, "v.diff_lag", "v.z").filter(
        F.col("z").isNotNull())
    a = dg.acf(z, ["coin", "diff_lag"], TS, "z", max_lag, min_lag=1)
    return a.select("coin", F.col("diff_lag").cast("int"), F.col("lag").alias("k"), "acf", "sd")


def fft_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.fft_spectrum(closes(spark, data_dir), KEYS, TS, "y")


def fourier_lowpass(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.fourier_lowpass(closes(spark, data_dir), KEYS, TS, "y")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.seasonal_decompose(closes(spark, data_dir), KEYS, TS, "y").drop("_r", "_n")


def detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.detrend(closes(spark, data_dir), KEYS, TS, "y")


def difference(spark: SparkSession, data_dir: str, lags: tuple[int, ...] = (1, 7)) -> DataFrame:
    c = closes(spark, data_dir)
    w = series_window(KEYS, TS)
    for k in lags:
        c = c.withColumn(f"_d{k}", F.col("y") - F.lag("y", k).over(w))
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_d{k}").alias("diff")) for k in lags])).alias("d")
    return c.select("coin", TS, F.col("y").alias("close"), rows).select(
        "coin", TS, F.col("d.lag").cast("int").alias("lag"), "close", "d.diff")


def inverse_difference(spark: SparkSession, data_dir: str,
                       lags: tuple[int, ...] = (1, 7)) -> DataFrame:
    c = closes(spark, data_dir)
    out = None
    for k in lags:
        d = c.withColumn("_d", wn.lag_difference("y", KEYS, TS, k))
        part = wn.inverse_difference(d, KEYS, TS, "_d", "y", k).select(
            "coin", TS, F.lit(k).cast("int").alias("k"), "rebuilt")
        out = part if out is None else out.unionByName(part)
    return out


def lag_pairs(spark: SparkSession, data_dir: str, max_lag: int = 8) -> DataFrame:
    return wn.lag_pairs(closes(spark, data_dir), KEYS, TS, "y", max_lag)


def last_n_rows(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return wn.last_n_rows(coins(spark, data_dir), KEYS, TS, n).select(
        "coin", TS, F.col("pos").cast("int"), "close", "volume", "market_cap")


def sliding_windows(spark: SparkSession, data_dir: str, h: int = 7) -> DataFrame:
    return wn.sliding_windows(closes(spark, data_dir), KEYS, TS, "y", h)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    c = coins(spark, data_dir)
    zero = F.lit(0.0).cast("float")  # NaN is a value and stays
    return c.select("coin", TS, "close", F.coalesce("volume", zero).alias("volume"),
                    F.coalesce("market_cap", zero).alias("market_cap"))


def weekly_test_frame(c: DataFrame, test_days: int = 714, week: int = 7) -> DataFrame:
    """Mark the last ``test_days`` rows of each coin with their week and lead step.

    Coins with fewer than test_days + week rows are left out. The forecast
    origin of a row is the last row before its week, ``step`` rows back.
    """
    w = series_window(KEYS, TS)
    d = (c.withColumn("_r", F.row_number().over(w))
          .withColumn("_n", F.count(F.lit(1)).over(whole_series(KEYS)))
          .filter(F.col("_n") >= test_days + week))
    pos = F.col("_r") - (F.col("_n") - test_days) - 1
    lags = F.array(*[F.lag("y", s).over(w) for s in range(1, week + 1)])
    return (d.withColumn("_pos", pos).withColumn("_lags", lags)
             .filter(F.col("_pos") >= 0)
             .withColumn("week", (F.floor(F.col("_pos") / week) + 1).cast("int"))
             .withColumn("step", (F.pmod(F.col("_pos"), F.lit(week)) + 1).cast("int")))


def coin_weekly_backtest(spark: SparkSession, data_dir: str, test_days: int = 714) -> DataFrame:
    """Random-walk weekly walk-forward: each week is forecast by the last close before it."""
    d = weekly_test_frame(closes(spark, data_dir), test_days)
    fc = d.withColumn("forecast", F.element_at("_lags", F.col("step")))
    e2 = F.pow(F.col("y") - F.col("forecast"), 2)
    n_weeks = test_days // 7
    by_step = fc.groupBy("coin", "step").agg(F.sqrt(F.avg(e2)).alias("rmse"))
    overall = fc.groupBy("coin").agg(F.sqrt(F.avg(e2)).alias("rmse")).withColumn(
        "step", F.lit(0).cast("int"))
    return by_step.unionByName(overall).select(
        "coin", "step", "rmse", F.lit(n_weeks).cast("int").alias("n_weeks"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above, used by the tests
# ---------------------------------------------------------------------------

DIFFERENCE_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS close FROM coin_prices)
SELECT coin, price_date, CAST(1 AS INTEGER) AS lag, close,
       close - lag(close, 1) OVER (PARTITION BY coin ORDER BY price_date) AS diff FROM c
UNION ALL
SELECT coin, price_date, CAST(7 AS INTEGER), close,
       close - lag(close, 7) OVER (PARTITION BY coin ORDER BY price_date) FROM c"""

LAG_PAIRS_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS close,
                  row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r FROM coin_prices),
k AS (SELECT unnest(range(1, 9)) AS k)
SELECT a.coin, a.price_date, CAST(k.k AS INTEGER) AS k, a.close AS y_t, b.close AS y_tk
FROM c a CROSS JOIN k JOIN c b ON b.coin = a.coin AND b.r = a.r + k.k"""

LAST_N_ROWS_SQL = """
SELECT coin, price_date, CAST(pos AS INTEGER) AS pos, close, volume, market_cap FROM (
  SELECT *, row_number() OVER (PARTITION BY coin ORDER BY price_date DESC) AS pos FROM coin_prices)
WHERE pos <= 30"""

FILL_CONSTANT_SQL = """
SELECT coin, price_date, close, coalesce(volume, CAST(0 AS FLOAT)) AS volume,
       coalesce(market_cap, CAST(0 AS FLOAT)) AS market_cap FROM coin_prices"""

COIN_WEEKLY_BACKTEST_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS y,
                  row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r,
                  count(*) OVER (PARTITION BY coin) AS n FROM coin_prices),
t AS (SELECT a.coin, a.y, (a.r - (a.n - 714) - 1) % 7 + 1 AS step,
             b.y AS forecast
      FROM c a JOIN c b ON b.coin = a.coin
        AND b.r = (a.n - 714) + ((a.r - (a.n - 714) - 1) // 7) * 7
      WHERE a.n >= 721 AND a.r > a.n - 714)
SELECT coin, CAST(step AS INTEGER) AS step, sqrt(avg(pow(y - forecast, 2))) AS rmse,
       CAST(102 AS INTEGER) AS n_weeks FROM t GROUP BY ALL
UNION ALL
SELECT coin, CAST(0 AS INTEGER), sqrt(avg(pow(y - forecast, 2))), CAST(102 AS INTEGER) FROM t GROUP BY ALL"""

ACF_SQL = """
WITH c AS (SELECT coin, CAST(close AS DOUBLE) AS y,
                  row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r,
                  avg(CAST(close AS DOUBLE)) OVER (PARTITION BY coin) AS m,
                  count(*) OVER (PARTITION BY coin) AS n FROM coin_prices),
k AS (SELECT unnest(range(0, 51)) AS lag),
s AS (SELECT a.coin, k.lag, any_value(a.n) AS n, sum((a.y - a.m) * (b.y - b.m)) AS s
      FROM c a CROSS JOIN k JOIN c b ON b.coin = a.coin AND b.r = a.r - k.lag GROUP BY ALL),
r AS (SELECT coin, lag, n,
             CASE WHEN lag = 0 THEN 1.0
                  WHEN max(CASE WHEN lag = 0 THEN s END) OVER (PARTITION BY coin) > 0
                  THEN s / max(CASE WHEN lag = 0 THEN s END) OVER (PARTITION BY coin) END AS acf
      FROM s)
SELECT coin, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
            OVER (PARTITION BY coin ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
       END AS band
FROM r"""

SEASONAL_DECOMPOSE_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS y,
                  row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r,
                  count(*) OVER (PARTITION BY coin) AS n FROM coin_prices),
t AS (SELECT *, CASE WHEN r > 3 AND r <= n - 3 THEN avg(y) OVER (PARTITION BY coin ORDER BY price_date
                     ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend, (r - 1) % 7 AS phase FROM c),
pm AS (SELECT coin, phase, avg(y - trend) AS pm FROM t GROUP BY ALL),
ce AS (SELECT coin, avg(pm) AS cm FROM pm GROUP BY ALL)
SELECT t.coin, t.price_date, t.y, t.trend, pm.pm - ce.cm AS seasonal, t.y - t.trend - (pm.pm - ce.cm) AS resid
FROM t JOIN pm USING (coin, phase) JOIN ce USING (coin)"""

SLIDING_WINDOWS_SQL = """
SELECT coin, price_date, inputs, label FROM (
  SELECT coin, price_date, CAST(close AS DOUBLE) AS label,
         list(CAST(close AS DOUBLE)) OVER (PARTITION BY coin ORDER BY price_date
                                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS inputs,
         row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r FROM coin_prices)
WHERE r > 7"""

INVERSE_DIFFERENCE_SQL = """
SELECT coin, price_date, CAST(k AS INTEGER) AS k, CAST(close AS DOUBLE) AS rebuilt
FROM coin_prices CROSS JOIN (VALUES (1), (7)) t(k)"""

DETREND_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS y,
                  row_number() OVER (PARTITION BY coin ORDER BY price_date) AS r,
                  count(*) OVER (PARTITION BY coin) AS n FROM coin_prices),
t AS (SELECT *, CASE WHEN r > 3 AND r <= n - 3 THEN avg(y) OVER (PARTITION BY coin ORDER BY price_date
                     ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend FROM c WHERE n >= 13),
e AS (SELECT coin,
             regr_slope(CASE WHEN r BETWEEN 4 AND 10 THEN trend END, CASE WHEN r BETWEEN 4 AND 10 THEN r END) AS bl,
             regr_intercept(CASE WHEN r BETWEEN 4 AND 10 THEN trend END, CASE WHEN r BETWEEN 4 AND 10 THEN r END) AS al,
             regr_slope(CASE WHEN r BETWEEN n - 9 AND n - 3 THEN trend END,
                        CASE WHEN r BETWEEN n - 9 AND n - 3 THEN r END) AS br,
             regr_intercept(CASE WHEN r BETWEEN n - 9 AND n - 3 THEN trend END,
                            CASE WHEN r BETWEEN n - 9 AND n - 3 THEN r END) AS ar
      FROM t GROUP BY coin),
x AS (SELECT t.coin, t.price_date, t.y,
             CASE WHEN t.trend IS NOT NULL THEN t.trend WHEN t.r <= 3 THEN e.al + e.bl * t.r
                  ELSE e.ar + e.br * t.r END AS trend_ext
      FROM t JOIN e USING (coin))
SELECT coin, price_date, trend_ext, y - trend_ext AS detrended FROM x"""

DIFFERENCING_SCAN_SQL = """
WITH c AS (SELECT coin, price_date, CAST(close AS DOUBLE) AS y FROM coin_prices),
z0 AS (SELECT coin, price_date, d.diff_lag,
              CASE WHEN d.diff_lag = 0 THEN y
                   ELSE y - lag(y, 1) OVER (PARTITION BY coin, d.diff_lag ORDER BY price_date) END AS z1
       FROM c CROSS JOIN (VALUES (0)) d(diff_lag)),
zz AS (SELECT coin, price_date, d.diff_lag,
              y - CASE d.diff_lag WHEN 1 THEN lag(y, 1) OVER w WHEN 2 THEN lag(y, 2) OVER w
                                  WHEN 3 THEN lag(y, 3) OVER w WHEN 4 THEN lag(y, 4) OVER w END AS z
       FROM c CROSS JOIN (VALUES (1), (2), (3), (4)) d(diff_lag)
       WINDOW w AS (PARTITION BY coin, d.diff_lag ORDER BY price_date)),
z AS (SELECT coin, price_date, diff_lag, z1 AS z FROM z0 UNION ALL SELECT * FROM zz),
s AS (SELECT *, row_number() OVER (PARTITION BY coin, diff_lag ORDER BY price_date) AS r,
             avg(z) OVER (PARTITION BY coin, diff_lag) AS m, count(*) OVER (PARTITION BY coin, diff_lag) AS n,
             min(z) OVER (PARTITION BY coin, diff_lag) = max(z) OVER (PARTITION BY coin, diff_lag) AS const
      FROM z WHERE z IS NOT NULL),
p AS (SELECT a.coin, a.diff_lag, k.k, sum((a.z - a.m) * (b.z - b.m)) AS num, any_value(a.const) AS const
      FROM s a CROSS JOIN (SELECT unnest(range(1, 21)) AS k) k
      JOIN s b ON b.coin = a.coin AND b.diff_lag = a.diff_lag AND b.r = a.r - k.k GROUP BY ALL),
d0 AS (SELECT coin, diff_lag, sum((z - m) * (z - m)) AS den, any_value(n) AS n FROM s GROUP BY ALL)
SELECT p.coin, CAST(p.diff_lag AS INTEGER) AS diff_lag, CAST(p.k AS INTEGER) AS k,
       CASE WHEN NOT p.const AND d0.den > 0 THEN p.num / d0.den END AS acf,
       CASE WHEN p.const THEN 0.0 ELSE sqrt(d0.den / d0.n) END AS sd
FROM p JOIN d0 USING (coin, diff_lag)"""
