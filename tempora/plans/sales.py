"""Jobs over the daily fuel-sales panel.

Every job starts from the clean panel of ``tempora.sources.sales`` (one
current row per series and day), so series lengths are bounded by the
calendar, not by the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import date_to_int, day_type, ln_pos, log10_pos, weekday_flag
from tempora.operators import evaluate as ev
from tempora.operators import profile as pr
from tempora.operators.attach import with_scalars
from tempora.operators.restrict import restrict_to_keys
from tempora.operators.windows import (fill_forward_backward as ffill_bfill, global_rank,
                                       interpolate_linear as interp, series_window, whole_series)
from tempora.session import run_dir
from tempora.sources.sales import (CELL, SERIES, build_sales_panel, first_load_panel,
                                   ingest_sales, sales_panel)
from tempora.sources.tables import read_table, stored, write_table


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel written as a table, bad rows quarantined beside it."""
    return ingest_sales(spark, data_dir)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir)
    return ev.chronological_split(panel, SERIES, "sale_date").select(
        *CELL, F.col("r").cast("int"), "split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir)
    return ev.holdout_split(panel, SERIES, "sale_date").select(*CELL, "split")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir).select(*CELL, "y")
    return ffill_bfill(panel, SERIES, "sale_date", "y")


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir).select(*CELL, "y")
    return interp(panel, SERIES, "sale_date", "y")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir).select(*CELL, "y")
    return panel.select(*CELL, "y", log10_pos("y").alias("log10_y"), ln_pos("y").alias("ln_y"),
                        F.pow(F.lit(10.0), log10_pos("y")).alias("back_y"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    days = (read_table(spark, data_dir, "fuel_sales").select("sale_date")
            .filter(F.col("sale_date").isNotNull()).distinct())
    return days.select(
        "sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
        F.dayofmonth("sale_date").alias("day"), weekday_flag("sale_date").alias("weekday"),
        day_type("sale_date").alias("day_type"), date_to_int("sale_date").alias("date_int"))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the text keys, alphabetical in byte order."""
    raw = read_table(spark, data_dir, "fuel_sales")
    values = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in SERIES])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull()).distinct()
    ranked = stored(global_rank(values, ["column_name", "value"]), "ranked_values")
    first = ranked.groupBy("column_name").agg(F.min("rank").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("rank") - F.col("_first")).cast("int").alias("code"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """'ALL' then every distinct district in byte order."""
    districts = (read_table(spark, data_dir, "fuel_sales").select(F.col("district").alias("value"))
                 .filter(F.col("value").isNotNull()).distinct())
    ranked = global_rank(districts, ["value"]).withColumn("pos", (F.col("rank") + 1).cast("int"))
    head = spark.range(1).select(F.lit(0).cast("int").alias("pos"), F.lit("ALL").alias("value"))
    return head.unionByName(ranked.select("pos", "value"))


def drop_sparse_columns(spark: SparkSession, data_dir: str, min_fill: float = 0.8) -> DataFrame:
    panel = sales_panel(spark, data_dir)
    agg = panel.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"), F.count("y").alias("_y"), F.count("prod_stock").alias("_s"))
    out = agg.select(*SERIES, F.explode(F.array(
        F.struct(F.lit("y").alias("column_name"), (F.col("_y") / F.col("_n")).alias("fill_frac")),
        F.struct(F.lit("prod_stock").alias("column_name"),
                 (F.col("_s") / F.col("_n")).alias("fill_frac")))).alias("c"))
    return out.select(*SERIES, "c.column_name", "c.fill_frac",
                      (F.col("c.fill_frac") >= min_fill).alias("keep"))


def eligibility(panel: DataFrame, n_features: int = 2) -> DataFrame:
    """Per series: rows, target rows, whether it can be modelled and why not."""
    need = max(n_features + 1, 5)
    agg = panel.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count("y").alias("n_target"))
    ok = (F.col("n_target") > 0) & (F.col("n_target") * 0.2 >= need)
    return agg.select(*SERIES, "n_rows", "n_target", ok.alias("eligible"),
                      F.when(F.col("n_target") == 0, "no_target")
                      .when(~ok, "too_short").alias("reason"))


def eligible_series(spark: SparkSession, data_dir: str, n_features: int = 2) -> DataFrame:
    return eligibility(sales_panel(spark, data_dir), n_features)


def restricted_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the series with enough target rows to be modelled.

    The list is stored first; raw deliveries of other series are then left out before the panel is built.
    """
    listed = stored(eligible_series(spark, data_dir), "eligible_series").filter("eligible AND n_target > 0")
    raw = restrict_to_keys(read_table(spark, data_dir, "fuel_sales"), listed, SERIES)
    return build_sales_panel(raw).select(*CELL, "y")


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe(sales_panel(spark, data_dir), SERIES, "y")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each series with the range of its training rows."""
    panel = sales_panel(spark, data_dir).select(*CELL, "y")
    d = ev.chronological_split(panel, SERIES, "sale_date")
    wk = whole_series(SERIES)
    train_y = F.when(F.col("split") == "train", F.col("y"))
    d = d.withColumn("_lo", F.min(train_y).over(wk)).withColumn("_hi", F.max(train_y).over(wk))
    scaled = (F.when(F.col("y").isNull() | F.col("_lo").isNull(), F.lit(None).cast("double"))
              .when(F.col("_hi") == F.col("_lo"), F.lit(0.0))
              .otherwise(F.try_divide(F.col("y") - F.col("_lo"), F.col("_hi") - F.col("_lo"))))
    return d.select(*CELL, "split", "y", scaled.alias("scaled"))


def missing_pct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calendar months without a value, from the first month with a target."""
    panel = sales_panel(spark, data_dir)
    wk = whole_series(SERIES)
    month = F.trunc("sale_date", "month")
    d = (panel.withColumn("_m", month)
              .withColumn("_start", F.min(F.when(F.col("y").isNotNull(), F.col("_m"))).over(wk))
              .withColumn("_end", F.max("_m").over(wk))
              .filter(F.col("_start").isNotNull() & (F.col("_m") >= F.col("_start"))))
    agg = d.groupBy(*SERIES).agg(
        F.first("_start").alias("_start"), F.first("_end").alias("_end"),
        F.count_distinct(F.when(F.col("y").isNotNull(), F.col("_m"))).alias("_fy"),
        F.count_distinct(F.when(F.col("prod_stock").isNotNull(), F.col("_m"))).alias("_fs"))
    spanned = (F.months_between(F.col("_end"), F.col("_start")).cast("long") + 1)
    agg = agg.withColumn("months_spanned", spanned)
    out = agg.select(*SERIES, "months_spanned", F.explode(F.array(
        F.struct(F.lit("y").alias("column_name"), F.col("_fy").alias("months_filled")),
        F.struct(F.lit("prod_stock").alias("column_name"),
                 F.col("_fs").alias("months_filled")))).alias("c"))
    return out.select(*SERIES, "c.column_name", "months_spanned",
                      F.col("c.months_filled").cast("long").alias("months_filled"),
                      (100.0 * (1 - F.col("c.months_filled") / F.col("months_spanned")))
                      .alias("pct_missing"))


def nullity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each series, with presence flags and completeness."""
    panel = sales_panel(spark, data_dir)
    bounds = panel.groupBy(*SERIES).agg(F.min("sale_date").alias("_a"),
                                        F.max("sale_date").alias("_b"))
    spine = bounds.select(*SERIES, F.explode(F.sequence("_a", "_b")).alias("ts"))
    obs = panel.select(*SERIES, F.col("sale_date").alias("ts"),
                       F.col("y").isNotNull().alias("_hy"),
                       F.col("prod_stock").isNotNull().alias("_hs"))
    d = spine.join(obs, [*SERIES, "ts"], "left")
    has_y = F.coalesce(F.col("_hy"), F.lit(False))
    has_s = F.coalesce(F.col("_hs"), F.lit(False))
    return d.select(*SERIES, "ts", has_y.alias("has_y"), has_s.alias("has_stock"),
                    ((has_y.cast("double") + has_s.cast("double")) / 2).alias("completeness"))


RESAMPLE_UNITS = {"day": "day", "week": "week", "month": "month", "year": "year"}


def resample_panel(panel: DataFrame, keys: list[str], ts: str, y: str,
                   freq: str = "week") -> DataFrame:
    """Calendar buckets with count, mean and first value; empty buckets kept."""
    unit = RESAMPLE_UNITS[freq]
    period = F.col(ts) if unit == "day" else F.trunc(ts, unit)
    agg = panel.groupBy(*keys, period.alias("period_start")).agg(
        F.count(y).alias("y_count"), F.avg(y).alias("y_mean"),
        F.min_by(F.col(y), F.when(F.col(y).isNotNull(), F.col(ts))).alias("y_first"))
    bounds = panel.groupBy(*keys).agg(F.min(period).alias("_a"), F.max(period).alias("_b"))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    spine = bounds.select(*keys, F.explode(F.sequence("_a", "_b", step)).alias("period_start"))
    return (spine.join(agg, [*keys, "period_start"], "left")
                 .select(*keys, "period_start",
                         F.coalesce(F.col("y_count"), F.lit(0)).cast("long").alias("y_count"),
                         "y_mean", "y_first"))


def resample(spark: SparkSession, data_dir: str, freq: str = "week") -> DataFrame:
    return resample_panel(sales_panel(spark, data_dir), SERIES, "sale_date", "y", freq)


def _stored_values(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """The panel's values with the given keys, ingested once for the several passes over them."""
    return stored(sales_panel(spark, data_dir).select(*keys, "y"), "sales_values")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["product", "month", "weekday"]
    return pr.box_stats(_stored_values(spark, data_dir, *keys), keys, "y")


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return pr.histogram(_stored_values(spark, data_dir, "product"), ["product"], "y", bins)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.kernel_density(_stored_values(spark, data_dir, "product"), ["product"], "y")


def normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.normal_quantiles(sales_panel(spark, data_dir), SERIES, "y")


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.nullity_correlation(read_table(spark, data_dir, "fuel_sales"))


# ---------------------------------------------------------------------------
# Scores of the baseline forecasts
# ---------------------------------------------------------------------------

def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """naive, seasonal7 and ma7 forecasts on each series' test tail."""
    return ev.baseline_forecasts(sales_panel(spark, data_dir), SERIES, "sale_date")


def point_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.point_metrics(baseline_forecasts(spark, data_dir), [*SERIES, "algorithm"])


def relative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.relative_metrics(baseline_forecasts(spark, data_dir), [*SERIES, "algorithm"])


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.residual_summary(baseline_forecasts(spark, data_dir), [*SERIES, "algorithm"],
                               "sale_date")


def tolerance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tolerance_band(baseline_forecasts(spark, data_dir), [*SERIES, "algorithm"])


def _series_span(panel: DataFrame) -> DataFrame:
    return (panel.filter(F.col("y").isNotNull()).groupBy(*SERIES)
                 .agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
                      F.count(F.lit(1)).alias("n_records")))


def results_frame(panel: DataFrame) -> DataFrame:
    fc = ev.baseline_forecasts(panel, SERIES, "sale_date")
    long = ev.metrics_long(ev.point_metrics(fc, [*SERIES, "algorithm"]), [*SERIES, "algorithm"])
    return long.join(_series_span(panel), SERIES).select(
        "algorithm", *SERIES, "first_date", "last_date", "n_records", "metric_name", "metric_value")


def results_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long results table, written as Parquet and returned from the written copy."""
    out_dir = out_dir or run_dir(spark, "results_table")
    path = write_table(results_frame(sales_panel(spark, data_dir)), f"{out_dir}/results")
    return spark.read.parquet(path)


def _scores_for(panel: DataFrame, metric: str) -> DataFrame:
    fc = ev.baseline_forecasts(panel, SERIES, "sale_date")
    long = ev.metrics_long(ev.point_metrics(fc, [*SERIES, "algorithm"]), [*SERIES, "algorithm"])
    return long.filter(F.col("metric_name") == metric).select(*SERIES, "algorithm", "metric_value")


def best_model(spark: SparkSession, data_dir: str, metric: str = "RMSE",
               threshold: float | None = None) -> DataFrame:
    ranked = ev.rank_models(_scores_for(sales_panel(spark, data_dir), metric), SERIES, metric,
                            threshold)
    return ranked.select(*SERIES, "algorithm", "metric_value", F.col("rank").cast("int"), "passes")


def best_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = sales_panel(spark, data_dir)
    fc = ev.baseline_forecasts(panel, SERIES, "sale_date")
    long = ev.metrics_long(ev.point_metrics(fc, [*SERIES, "algorithm"]), [*SERIES, "algorithm"])
    return ev.best_per_metric(long, SERIES)


def algorithm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of each metric by algorithm across series, and each algorithm's wins."""
    panel = sales_panel(spark, data_dir)
    fc = ev.baseline_forecasts(panel, SERIES, "sale_date")
    long = stored(ev.metrics_long(ev.point_metrics(fc, [*SERIES, "algorithm"]), [*SERIES, "algorithm"]), "metrics")
    dist = pr.exact_quantiles(long, ["algorithm", "metric_name"], "metric_value", [0.25, 0.5, 0.75]).select(
        "algorithm", "metric_name", F.col("n").alias("n_series"), F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    ranked = ev.rank_models(long.filter(F.col("metric_name") == "RMSE"), SERIES, "RMSE")
    winners = ranked.filter(F.col("rank") == 1)
    wins = winners.groupBy("algorithm").agg(F.count(F.lit(1)).alias("wins"))
    n_won = winners.agg(F.count(F.lit(1)).alias("_total"))
    out = with_scalars(dist.join(wins, "algorithm", "left"), n_won)
    return out.select("algorithm", "metric_name", F.col("n_series").cast("long"), "q1", "median",
                      "q3", F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins"),
                      F.try_divide(F.coalesce(F.col("wins"), F.lit(0)).cast("double"),
                                   F.col("_total")).alias("win_share"))


def representative_series(spark: SparkSession, data_dir: str, m: int = 20) -> DataFrame:
    """m series spread evenly along the ranking of their naive-forecast RMSE."""
    panel = sales_panel(spark, data_dir)
    scores = _scores_for(panel, "RMSE").filter(F.col("algorithm") == "naive").select(
        *SERIES, F.col("metric_value").alias("rmse"))
    ranked = global_rank(scores, ["rmse", *SERIES])
    ranked = with_scalars(ranked, ranked.agg(F.count(F.lit(1)).alias("_N")))
    picks = F.transform(F.sequence(F.lit(0), F.lit(m - 1)),
                        lambda i: F.floor(i * (F.col("_N") - 1) / (m - 1)))
    keep = (F.col("_N") <= m) | F.array_contains(picks, F.col("rank"))
    return ranked.filter(keep).select(*SERIES, "rank", "rmse")


def rescore_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made from first loads, scored against current (corrected) actuals."""
    raw = read_table(spark, data_dir, "fuel_sales")
    first = first_load_panel(raw)
    current = build_sales_panel(raw).select(*CELL, F.col("y").alias("actual"))
    w = series_window(SERIES, "sale_date")
    preds = first.withColumn("prediction", F.lag("y", 1).over(w)).select(*CELL, "prediction")
    pairs = preds.join(current, CELL).filter(
        F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    e = F.col("actual") - F.col("prediction")
    return pairs.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"),
                                      F.sqrt(F.avg(e * e)).alias("rmse"),
                                      F.avg(F.abs(e)).alias("mae"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above, used by the tests
# ---------------------------------------------------------------------------

PANEL_SQL = """
panel AS (
  SELECT system, district, product, sale_date,
         CASE WHEN isnan(prod_sales) THEN NULL ELSE prod_sales END AS y,
         prod_stock, loaded_at, rec_id
  FROM (SELECT *, row_number() OVER (PARTITION BY system, district, product, sale_date
                                     ORDER BY loaded_at DESC, rec_id DESC) AS rn
        FROM fuel_sales WHERE sale_date IS NOT NULL)
  WHERE rn = 1)"""

SALES_INGEST_SQL = f"""
WITH {PANEL_SQL},
loads AS (SELECT system, district, product, sale_date, count(DISTINCT rec_id) AS n_loads
          FROM fuel_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT p.system, p.district, p.product, p.sale_date, p.y, p.prod_stock,
       CAST(month(p.sale_date) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(p.sale_date) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS weekday,
       p.loaded_at, p.rec_id, l.n_loads
FROM panel p JOIN loads l USING (system, district, product, sale_date)"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {PANEL_SQL},
p AS (SELECT system, district, product, sale_date,
             row_number() OVER (PARTITION BY system, district, product ORDER BY sale_date) AS r,
             count(*) OVER (PARTITION BY system, district, product) AS n FROM panel)
SELECT system, district, product, sale_date, CAST(r AS INTEGER) AS r,
       CASE WHEN r > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM p"""

HOLDOUT_SPLIT_SQL = f"""
WITH {PANEL_SQL},
p AS (SELECT system, district, product, sale_date,
             row_number() OVER (PARTITION BY system, district, product ORDER BY sale_date) AS r,
             count(*) OVER (PARTITION BY system, district, product) AS n FROM panel),
q AS (SELECT *, n - greatest(1, n // 20) AS m FROM p)
SELECT system, district, product, sale_date,
       CASE WHEN r > m THEN 'holdout' WHEN r > m - (m + 4) // 5 THEN 'test' ELSE 'train' END AS split
FROM q"""

FILL_FORWARD_BACKWARD_SQL = f"""
WITH {PANEL_SQL}
SELECT system, district, product, sale_date, y,
  coalesce(last_value(y IGNORE NULLS) OVER (PARTITION BY system, district, product ORDER BY sale_date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(y IGNORE NULLS) OVER (PARTITION BY system, district, product ORDER BY sale_date
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
FROM panel"""

LOG_TRANSFORM_SQL = f"""
WITH {PANEL_SQL}
SELECT system, district, product, sale_date, y,
       CASE WHEN y > 0 THEN log10(y) END AS log10_y, CASE WHEN y > 0 THEN ln(y) END AS ln_y,
       CASE WHEN y > 0 THEN pow(10, log10(y)) END AS back_y
FROM panel"""

CALENDAR_FEATURES_SQL = """
SELECT sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day,
       CAST(CASE WHEN isodow(sale_date) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS weekday,
       CASE WHEN isodow(sale_date) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       CAST(10000 * year(sale_date) + 100 * month(sale_date) + day(sale_date) AS INTEGER) AS date_int
FROM (SELECT DISTINCT sale_date FROM fuel_sales WHERE sale_date IS NOT NULL)"""

ENCODE_CATEGORIES_SQL = """
WITH v AS (SELECT DISTINCT 'system' AS column_name, system AS value FROM fuel_sales WHERE system IS NOT NULL
           UNION SELECT DISTINCT 'district', district FROM fuel_sales WHERE district IS NOT NULL
           UNION SELECT DISTINCT 'product', product FROM fuel_sales WHERE product IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v"""

DISTINCT_KEYS_SQL = """
SELECT CAST(0 AS INTEGER) AS pos, 'ALL' AS value
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY district) AS INTEGER), district
FROM (SELECT DISTINCT district FROM fuel_sales WHERE district IS NOT NULL)"""

DROP_SPARSE_COLUMNS_SQL = f"""
WITH {PANEL_SQL},
a AS (SELECT system, district, product, count(*) AS n, count(y) AS ny, count(prod_stock) AS ns
      FROM panel GROUP BY ALL)
SELECT system, district, product, 'y' AS column_name, ny / n AS fill_frac, ny / n >= 0.8 AS keep FROM a
UNION ALL
SELECT system, district, product, 'prod_stock', ns / n, ns / n >= 0.8 FROM a"""

ELIGIBLE_SERIES_SQL = f"""
WITH {PANEL_SQL}
SELECT system, district, product, count(*) AS n_rows, count(y) AS n_target,
       count(y) > 0 AND count(y) * 0.2 >= 5 AS eligible,
       CASE WHEN count(y) = 0 THEN 'no_target' WHEN count(y) * 0.2 < 5 THEN 'too_short' END AS reason
FROM panel GROUP BY ALL"""

RESTRICTED_PANEL_SQL = f"""
WITH {PANEL_SQL}
SELECT system, district, product, sale_date, y FROM panel
WHERE (system, district, product) IN (SELECT (system, district, product) FROM panel GROUP BY ALL HAVING count(y) * 0.2 >= 5)"""

DESCRIBE_SERIES_SQL = f"""
WITH {PANEL_SQL}
SELECT system, district, product, count(y) AS count, avg(y) AS mean, stddev_samp(y) AS sd,
       min(y) AS min, quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50,
       quantile_cont(y, 0.75) AS p75, max(y) AS max
FROM panel GROUP BY ALL"""

BASELINE_FORECASTS_SQL = f"""
{PANEL_SQL},
obs AS (SELECT system, district, product, sale_date, y FROM panel WHERE y IS NOT NULL),
p AS (SELECT *,
        row_number() OVER (PARTITION BY system, district, product ORDER BY sale_date) AS r,
        count(*) OVER (PARTITION BY system, district, product) AS n,
        lag(y, 1) OVER (PARTITION BY system, district, product ORDER BY sale_date) AS naive,
        lag(y, 7) OVER (PARTITION BY system, district, product ORDER BY sale_date) AS seasonal7,
        CASE WHEN count(y) OVER (PARTITION BY system, district, product ORDER BY sale_date
                                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
             THEN avg(y) OVER (PARTITION BY system, district, product ORDER BY sale_date
                               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS ma7
      FROM obs),
t AS (SELECT * FROM p WHERE r > n - (n + 4) // 5),
scored AS (
  SELECT * FROM (
    SELECT system, district, product, sale_date, y, naive AS naive_pred, 'naive' AS algorithm,
           naive AS prediction FROM t
    UNION ALL SELECT system, district, product, sale_date, y, naive, 'seasonal7', seasonal7 FROM t
    UNION ALL SELECT system, district, product, sale_date, y, naive, 'ma7', ma7 FROM t)
  WHERE prediction IS NOT NULL)"""

POINT_METRICS_BODY = """
SELECT system, district, product, algorithm, count(*) AS n,
       count(*) FILTER (WHERE y = 0) AS n_zero,
       avg(abs(y - prediction)) AS mae,
       100 * avg(CASE WHEN y <> 0 THEN abs(y - prediction) / abs(y) END) AS mape,
       avg(pow(y - prediction, 2)) AS mse, sqrt(avg(pow(y - prediction, 2))) AS rmse,
       CASE WHEN var_pop(y) * count(*) > 0
            THEN 1 - sum(pow(y - prediction, 2)) / (var_pop(y) * count(*)) END AS r2
FROM scored GROUP BY ALL"""

POINT_METRICS_SQL = f"WITH {BASELINE_FORECASTS_SQL}{POINT_METRICS_BODY}"

RELATIVE_METRICS_SQL = f"""
WITH {BASELINE_FORECASTS_SQL}
SELECT system, district, product, algorithm, sqrt(avg(pow(y - prediction, 2))) AS rmse,
       avg(CASE WHEN abs(y) + abs(prediction) = 0 THEN 0
                ELSE 200 * abs(y - prediction) / (abs(y) + abs(prediction)) END) AS smape,
       CASE WHEN sqrt(avg(CASE WHEN naive_pred IS NOT NULL THEN pow(y - naive_pred, 2) END)) <> 0
            THEN sqrt(avg(CASE WHEN naive_pred IS NOT NULL THEN pow(y - prediction, 2) END))
                 / sqrt(avg(CASE WHEN naive_pred IS NOT NULL THEN pow(y - naive_pred, 2) END)) END AS theil_u
FROM scored GROUP BY ALL"""

TOLERANCE_BAND_SQL = f"""
WITH {BASELINE_FORECASTS_SQL}
SELECT system, district, product, algorithm, count(*) AS n,
       avg(CASE WHEN prediction BETWEEN least(0.9 * y, 1.1 * y) AND greatest(0.9 * y, 1.1 * y)
                THEN 1.0 ELSE 0.0 END) AS share_inside,
       least(min(y), min(prediction)) AS y_lo, greatest(max(y), max(prediction)) AS y_hi
FROM scored GROUP BY ALL"""

BEST_MODEL_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
m AS ({POINT_METRICS_BODY})
SELECT system, district, product, algorithm, rmse AS metric_value,
       CAST(row_number() OVER (PARTITION BY system, district, product
                               ORDER BY rmse ASC NULLS LAST, algorithm) AS INTEGER) AS rank,
       CAST(NULL AS BOOLEAN) AS passes
FROM m"""

BEST_PER_METRIC_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
m AS ({POINT_METRICS_BODY}),
l AS (SELECT system, district, product, algorithm, 'MAE' AS metric_name, mae AS v, mae AS s FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MAPE', mape, mape FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MSE', mse, mse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'RMSE', rmse, rmse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'R2', r2, -r2 FROM m)
SELECT system, district, product, metric_name, algorithm, v AS metric_value FROM (
  SELECT *, row_number() OVER (PARTITION BY system, district, product, metric_name
                               ORDER BY s, algorithm) AS rk
  FROM l WHERE v IS NOT NULL) WHERE rk = 1"""

RESCORE_MODELS_SQL = """
WITH firsts AS (
  SELECT system, district, product, sale_date,
         CASE WHEN isnan(prod_sales) THEN NULL ELSE prod_sales END AS y
  FROM (SELECT *, row_number() OVER (PARTITION BY system, district, product, sale_date
                                     ORDER BY loaded_at, rec_id) AS rn
        FROM fuel_sales WHERE sale_date IS NOT NULL) WHERE rn = 1),
cur AS (
  SELECT system, district, product, sale_date,
         CASE WHEN isnan(prod_sales) THEN NULL ELSE prod_sales END AS actual
  FROM (SELECT *, row_number() OVER (PARTITION BY system, district, product, sale_date
                                     ORDER BY loaded_at DESC, rec_id DESC) AS rn
        FROM fuel_sales WHERE sale_date IS NOT NULL) WHERE rn = 1),
pr AS (SELECT system, district, product, sale_date,
              lag(y) OVER (PARTITION BY system, district, product ORDER BY sale_date) AS prediction
       FROM firsts)
SELECT system, district, product, count(*) AS n, sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       avg(abs(actual - prediction)) AS mae
FROM pr JOIN cur USING (system, district, product, sale_date)
WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL"""

MISSING_PCT_BY_KEY_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT system, district, product,
             min(CASE WHEN y IS NOT NULL THEN date_trunc('month', sale_date) END) AS s,
             max(date_trunc('month', sale_date)) AS e FROM panel GROUP BY ALL),
j AS (SELECT p.*, date_trunc('month', p.sale_date) AS m, b.s, b.e
      FROM panel p JOIN b USING (system, district, product)
      WHERE b.s IS NOT NULL AND date_trunc('month', p.sale_date) >= b.s),
a AS (SELECT system, district, product,
             date_diff('month', any_value(s), any_value(e)) + 1 AS months_spanned,
             count(DISTINCT CASE WHEN y IS NOT NULL THEN m END) AS fy,
             count(DISTINCT CASE WHEN prod_stock IS NOT NULL THEN m END) AS fs
      FROM j GROUP BY ALL)
SELECT system, district, product, 'y' AS column_name, months_spanned, fy AS months_filled,
       100 * (1 - fy / months_spanned) AS pct_missing FROM a
UNION ALL
SELECT system, district, product, 'prod_stock', months_spanned, fs, 100 * (1 - fs / months_spanned) FROM a"""

NULLITY_CALENDAR_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT system, district, product, min(sale_date) AS a, max(sale_date) AS z FROM panel GROUP BY ALL),
s AS (SELECT system, district, product, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS ts
      FROM b)
SELECT s.system, s.district, s.product, s.ts,
       coalesce(p.y IS NOT NULL, false) AS has_y, coalesce(p.prod_stock IS NOT NULL, false) AS has_stock,
       (CASE WHEN p.y IS NOT NULL THEN 1.0 ELSE 0.0 END
        + CASE WHEN p.prod_stock IS NOT NULL THEN 1.0 ELSE 0.0 END) / 2 AS completeness
FROM s LEFT JOIN panel p ON p.system = s.system AND p.district = s.district
  AND p.product = s.product AND p.sale_date = s.ts"""

RESAMPLE_SQL = f"""
WITH {PANEL_SQL},
g AS (SELECT system, district, product, CAST(date_trunc('week', sale_date) AS DATE) AS period_start,
             count(y) AS y_count, avg(y) AS y_mean,
             arg_min(y, sale_date) FILTER (WHERE y IS NOT NULL) AS y_first
      FROM panel GROUP BY ALL),
b AS (SELECT system, district, product, min(period_start) AS a, max(period_start) AS z FROM g GROUP BY ALL),
s AS (SELECT system, district, product,
             CAST(unnest(generate_series(a, z, INTERVAL 7 DAY)) AS DATE) AS period_start FROM b)
SELECT s.system, s.district, s.product, s.period_start, coalesce(g.y_count, 0) AS y_count,
       g.y_mean, g.y_first
FROM s LEFT JOIN g USING (system, district, product, period_start)"""

BOX_STATS_SQL = f"""
WITH {PANEL_SQL},
v AS (SELECT product, CAST(month(sale_date) AS INTEGER) AS month,
             CAST(CASE WHEN isodow(sale_date) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS weekday, y
      FROM panel WHERE y IS NOT NULL),
q AS (SELECT product, month, weekday, count(*) AS n, quantile_cont(y, 0.25) AS q1,
             quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.product, q.month, q.weekday, any_value(q.n) AS n, any_value(q.q1) AS q1,
       any_value(q.median) AS median, any_value(q.q3) AS q3,
       min(CASE WHEN v.y >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.y END) AS lower_whisker,
       max(CASE WHEN v.y <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.y END) AS upper_whisker,
       count(*) FILTER (WHERE v.y < q.q1 - 1.5 * (q.q3 - q.q1) OR v.y > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN v USING (product, month, weekday) GROUP BY q.product, q.month, q.weekday"""

HISTOGRAM_SQL = f"""
WITH {PANEL_SQL},
v AS (SELECT product, y FROM panel WHERE y IS NOT NULL),
r AS (SELECT product, min(y) AS lo, max(y) AS hi FROM v GROUP BY ALL),
c AS (SELECT v.product,
             CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((v.y - r.lo) / ((r.hi - r.lo) / 30)) AS BIGINT) + 1, 30) END AS bin,
             count(*) AS cnt
      FROM v JOIN r USING (product) GROUP BY ALL),
s AS (SELECT product, lo, hi, unnest(range(1, 31)) AS bin FROM r)
SELECT s.product, CAST(s.bin AS INTEGER) AS bin, s.lo + (s.bin - 1) * ((s.hi - s.lo) / 30) AS bin_lo,
       s.lo + s.bin * ((s.hi - s.lo) / 30) AS bin_hi, coalesce(c.cnt, 0) AS count
FROM s LEFT JOIN c ON c.product = s.product AND c.bin = s.bin"""

INTERPOLATE_LINEAR_SQL = f"""
WITH {PANEL_SQL},
p AS (SELECT system, district, product, sale_date, y,
             row_number() OVER (PARTITION BY system, district, product ORDER BY sale_date) AS r FROM panel),
q AS (SELECT *,
        last_value(CASE WHEN y IS NOT NULL THEN r END IGNORE NULLS) OVER (PARTITION BY system, district, product
            ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
        last_value(y IGNORE NULLS) OVER (PARTITION BY system, district, product
            ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va,
        first_value(CASE WHEN y IS NOT NULL THEN r END IGNORE NULLS) OVER (PARTITION BY system, district, product
            ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb,
        first_value(y IGNORE NULLS) OVER (PARTITION BY system, district, product
            ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb
      FROM p),
f AS (SELECT *, CASE WHEN y IS NOT NULL THEN y
                     WHEN pa IS NOT NULL AND pb IS NOT NULL THEN va + (vb - va) * (r - pa) / (pb - pa)
                     WHEN pa IS NOT NULL THEN va END AS interp_forward FROM q)
SELECT system, district, product, sale_date, y, interp_forward, coalesce(interp_forward, vb) AS interp_both
FROM f"""

MINMAX_SCALE_SQL = f"""
WITH {PANEL_SQL},
p AS (SELECT system, district, product, sale_date, y,
             row_number() OVER (PARTITION BY system, district, product ORDER BY sale_date) AS r,
             count(*) OVER (PARTITION BY system, district, product) AS n FROM panel),
s AS (SELECT *, CASE WHEN r > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM p),
b AS (SELECT *, min(CASE WHEN split = 'train' THEN y END) OVER (PARTITION BY system, district, product) AS lo,
                max(CASE WHEN split = 'train' THEN y END) OVER (PARTITION BY system, district, product) AS hi
      FROM s)
SELECT system, district, product, sale_date, split, y,
       CASE WHEN y IS NULL OR lo IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (y - lo) / (hi - lo) END AS scaled
FROM b"""

RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
e AS (SELECT system, district, product, algorithm, sale_date, y - prediction AS e FROM scored),
m AS (SELECT *, avg(e) OVER (PARTITION BY system, district, product, algorithm) AS mu,
             lag(e) OVER (PARTITION BY system, district, product, algorithm ORDER BY sale_date) AS pe FROM e)
SELECT system, district, product, algorithm, count(*) AS n, avg(e) AS mean, stddev_samp(e) AS sd,
       min(e) AS min, quantile_cont(e, 0.25) AS p25, quantile_cont(e, 0.5) AS p50,
       quantile_cont(e, 0.75) AS p75, max(e) AS max,
       CASE WHEN sum((e - mu) * (e - mu)) <> 0 AND count(*) >= 2
            THEN sum((e - mu) * (pe - mu)) / sum((e - mu) * (e - mu)) END AS acf1
FROM m GROUP BY ALL"""

RESULTS_TABLE_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
m AS ({POINT_METRICS_BODY}),
l AS (SELECT system, district, product, algorithm, 'MAE' AS metric_name, mae AS metric_value FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MAPE', mape FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MSE', mse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'RMSE', rmse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'R2', r2 FROM m),
s AS (SELECT system, district, product, min(sale_date) AS first_date, max(sale_date) AS last_date,
             count(*) AS n_records FROM obs GROUP BY ALL)
SELECT l.algorithm, l.system, l.district, l.product, s.first_date, s.last_date, s.n_records,
       l.metric_name, l.metric_value
FROM l JOIN s USING (system, district, product)"""

REPRESENTATIVE_SERIES_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
m AS ({POINT_METRICS_BODY}),
r AS (SELECT system, district, product, rmse,
             row_number() OVER (ORDER BY rmse, system, district, product) - 1 AS rank,
             count(*) OVER () AS big_n FROM m WHERE algorithm = 'naive')
SELECT system, district, product, rank, rmse FROM r
WHERE big_n <= 20 OR rank IN (SELECT CAST(floor(i * (big_n - 1) / 19) AS BIGINT) FROM range(0, 20) t(i))"""

KERNEL_DENSITY_SQL = f"""
WITH {PANEL_SQL},
v AS (SELECT product, y FROM panel WHERE y IS NOT NULL),
st AS (SELECT product, count(*) AS n, stddev_samp(y) * pow(count(*), -0.2) AS h, min(y) AS lo, max(y) AS hi
       FROM v GROUP BY ALL HAVING stddev_samp(y) * pow(count(*), -0.2) > 0),
g AS (SELECT product, n, h, lo, hi, unnest(range(0, 200)) AS g FROM st),
gx AS (SELECT *, CASE WHEN g = 199 THEN hi ELSE lo + g * (hi - lo) / 199 END AS x FROM g)
SELECT gx.product, CAST(gx.g AS INTEGER) AS g, gx.x, gx.h AS bandwidth,
       sum(exp(-0.5 * pow((gx.x - v.y) / gx.h, 2))) / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN v USING (product) GROUP BY gx.product, gx.g, gx.x, gx.h, gx.n"""

ALGORITHM_SUMMARY_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
m AS ({POINT_METRICS_BODY}),
l AS (SELECT system, district, product, algorithm, 'MAE' AS metric_name, mae AS v FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MAPE', mape FROM m
      UNION ALL SELECT system, district, product, algorithm, 'MSE', mse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'RMSE', rmse FROM m
      UNION ALL SELECT system, district, product, algorithm, 'R2', r2 FROM m),
d AS (SELECT algorithm, metric_name, count(*) AS n_series, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM l WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT system, district, product, algorithm,
             row_number() OVER (PARTITION BY system, district, product ORDER BY rmse ASC NULLS LAST,
                                algorithm) AS rk FROM m),
w AS (SELECT algorithm, count(*) AS wins FROM r WHERE rk = 1 GROUP BY ALL),
tot AS (SELECT count(*) AS total FROM r WHERE rk = 1)
SELECT d.algorithm, d.metric_name, d.n_series, d.q1, d.median, d.q3, coalesce(w.wins, 0) AS wins,
       coalesce(w.wins, 0) / tot.total AS win_share
FROM d LEFT JOIN w USING (algorithm) CROSS JOIN tot"""

NULLITY_CORRELATION_SQL = """
WITH i AS (SELECT CAST(rec_id IS NULL AS DOUBLE) AS rec_id, CAST(system IS NULL AS DOUBLE) AS system,
                  CAST(sale_date IS NULL AS DOUBLE) AS sale_date, CAST(district IS NULL AS DOUBLE) AS district,
                  CAST(product IS NULL AS DOUBLE) AS product, CAST(month IS NULL AS DOUBLE) AS month,
                  CAST(prod_sales IS NULL OR isnan(prod_sales) AS DOUBLE) AS prod_sales,
                  CAST(prod_stock IS NULL OR isnan(prod_stock) AS DOUBLE) AS prod_stock,
                  CAST(loaded_at IS NULL AS DOUBLE) AS loaded_at FROM fuel_sales),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM i) ON COLUMNS(* EXCLUDE (rid))
      INTO NAME col VALUE v),
k AS (SELECT col FROM l GROUP BY col HAVING min(v) <> max(v))
SELECT a.col AS col_a, b.col AS col_b, covar_pop(a.v, b.v) / (stddev_pop(a.v) * stddev_pop(b.v)) AS corr
FROM l a JOIN l b ON a.rid = b.rid AND a.col < b.col
WHERE a.col IN (SELECT col FROM k) AND b.col IN (SELECT col FROM k)
GROUP BY a.col, b.col"""


def one_hot_codes(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per distinct value of ``column`` (alphabetical), all levels kept.

    The distinct values are gathered first (a key column has few values
    compared with rows); the indicator columns are native expressions.
    """
    values = [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct()
              .orderBy(column).collect()]
    prefix = prefix or column
    return df.select("*", *[(F.col(column) == v).cast("int").alias(f"{prefix}_{i}")
                            for i, v in enumerate(values)])
