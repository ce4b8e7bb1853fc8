"""Reports over the daily fuel-sales panel: daily totals, years compared, a fall in sales, residuals, data known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import nan_to_null
from tempora.operators import diagnostics as dg
from tempora.operators import profile as pr
from tempora.plans.sales import BASELINE_FORECASTS_SQL, PANEL_SQL, baseline_forecasts
from tempora.sources.sales import CELL, SERIES, by_series, sales_panel
from tempora.sources.tables import read_table, stored


def district_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per district and product on a calendar without gaps.

    A series is expected on every day from its first to its last; a day is
    complete when all expected series report a value.
    """
    group = ["district", "product"]
    day = [*group, "sale_date"]
    in_series, in_group = (Window.partitionBy(*keys).orderBy("sale_date") for keys in (SERIES, group))
    # rows without a district or product keep their days on the calendar, but nothing is expected or reported there
    named = F.col("district").isNotNull() & F.col("product").isNotNull()
    daily = sales_panel(spark, data_dir).select(
        *day, F.when(named, F.col("y")).alias("y"),
        (named & F.lag("sale_date").over(in_series).isNull()).alias("first"),
        (named & F.lead("sale_date").over(in_series).isNull()).alias("last")).groupBy(*day).agg(
        F.count("y").alias("reported"), F.sum("y").alias("total"), F.count_if("first").alias("begun"), F.count_if("last").alias("ended"))
    # each day also stands for the days without rows that follow it; only the series that go on are expected then
    going_on = F.sum(F.col("begun") - F.col("ended")).over(in_group.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.date_sub(F.lead("sale_date").over(in_group), 1), "sale_date")
    calendar = daily.withColumns({"going_on": going_on, "until": until}).select(
        *group, "reported", "total", "ended", "going_on", F.posexplode(F.sequence("sale_date", "until")).alias("later", "sale_date"))
    own = F.col("later") == 0
    out = calendar.select(
        *day, (F.col("going_on") + F.when(own, F.col("ended")).otherwise(0)).alias("n_expected"),
        F.when(own, F.col("reported")).otherwise(0).alias("n_reported"), F.when(own, F.col("total")).alias("total"))
    return out.select("*", F.try_divide("total", "n_reported").alias("mean_y"),
                      (F.col("n_reported") == F.col("n_expected")).alias("complete"))


def sales_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, spread and like-for-like growth per year, by district and product and by product alone.

    Growth compares only days on which the same series also reported a year earlier.
    """
    rows = sales_panel(spark, data_dir).filter(F.col("y").isNotNull())
    same_day = Window.partitionBy(*SERIES, F.month("sale_date"), F.dayofmonth("sale_date")).orderBy("sale_date")
    last = F.lag(F.struct(F.year("sale_date").alias("year"), "y")).over(same_day)
    rows = rows.select(*SERIES, F.year("sale_date").alias("year"), "y", last.alias("last"))
    # the area is the district, or nothing for all districts together
    areas = F.explode(F.array(F.array("district"), F.array().cast("array<string>")))
    rows = stored(rows.select(areas.alias("area"), "product", "year", "y", F.when(
        F.col("last.year") == F.col("year") - 1, F.col("last.y")).alias("before")), "sales_years")
    keys = ["area", "product", "year"]
    sums = rows.groupBy(*keys).agg(
        F.sum("y").alias("total"), F.min("y").alias("min_y"), F.max("y").alias("max_y"), F.count("before").alias("n_pairs"),
        (F.try_divide(F.sum(F.when(F.col("before").isNotNull(), F.col("y"))), F.sum("before")) - 1).alias("growth"))
    quartiles = pr.exact_quantiles(rows, keys, "y", [0.25, 0.5, 0.75])
    return sums.join(quartiles, keys).select(
        F.get("area", F.lit(0)).alias("district"), "product", "year", "n", "total", "min_y", F.col("q0").alias("q1"),
        F.col("q1").alias("median"), F.col("q2").alias("q3"), "max_y", "n_pairs", "growth")


def sales_split_impact(spark: SparkSession, data_dir: str, split: str = "2020-03-17", base_days: int = 56) -> DataFrame:
    """Weekly sales from a date on against what the same series sold on that weekday before it.

    By district and product, and by product alone (``district`` null). Only rows
    count whose series has sales on their weekday in the ``base_days`` before.
    """
    after = F.date_diff("sale_date", F.lit(split).cast("date"))
    same_weekday = Window.partitionBy(*SERIES, "weekday")
    rows = sales_panel(spark, data_dir).where(F.col("y").isNotNull() & (after >= -base_days)).select(
        *SERIES, F.weekday("sale_date").alias("weekday"), after.alias("after"), "y")
    counted = rows.withColumn("base", F.avg(F.when(F.col("after") < 0, F.col("y"))).over(same_weekday)).where(
        "after >= 0 and base is not null").withColumn(
        "week_start", F.date_add(F.lit(split).cast("date"), (F.floor(F.col("after") / 7) * 7).cast("int")))
    keys = [F.col(c) for c in ("district", "product", "week_start")]
    return counted.groupingSets([keys, keys[1:]], *keys).agg(
        F.count("y").alias("n"), F.sum("y").alias("actual"), F.sum("base").alias("expected"),
        (F.try_divide(F.sum("y"), F.sum("base")) - 1).alias("change"))


def backtest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of weekday-mean forecasts from the data known at the time, and from the data as corrected later.

    Forecasts are made on the first of each month for its first seven days, from
    the 28 days before. So a day serves as history for the next month only, and
    each weekday of a forecast week is one day: one aggregation per series, month
    and weekday holds the forecasts and the actual value.
    """
    raw = read_table(spark, data_dir, "fuel_sales").filter(F.col("sale_date").isNotNull())
    month = F.trunc("sale_date", "month")
    following = F.add_months(month, 1)
    load = F.struct("loaded_at", "rec_id")
    cells = raw.groupBy(*CELL).agg(
        F.max_by("prod_sales", load).alias("final"),
        F.max_by("prod_sales", F.when(F.col("loaded_at") < following.cast("timestamp_ntz"), load)).alias("known"))
    cells = cells.select(*CELL, nan_to_null("final").alias("final"), nan_to_null("known").alias("known"))
    none = F.lit(None).cast("double")
    roles = F.array(
        F.when(F.date_diff(following, "sale_date") <= 28, F.struct(
            following.alias("cut_date"), F.col("known"), F.col("final"), none.alias("actual"))),
        F.when(F.dayofmonth("sale_date") <= 7, F.struct(
            month.alias("cut_date"), none.alias("known"), none.alias("final"), F.col("final").alias("actual"))))
    used = cells.select(*SERIES, F.weekday("sale_date").alias("day"), F.inline(F.filter(roles, lambda r: r.isNotNull())))
    scored = used.groupBy(*SERIES, "cut_date", "day").agg(
        F.avg("known").alias("known"), F.avg("final").alias("final"), F.max("actual").alias("actual")).dropna(
        subset=["known", "final", "actual"])

    def rmse(forecast: str):
        return F.sqrt(F.avg(F.pow(F.col("actual") - F.col(forecast), 2)))

    return scored.groupBy("cut_date", "product").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.abs(F.col("known") - F.col("final")) > 1e-6).alias("n_changed"),
        rmse("known").alias("rmse_known"), rmse("final").alias("rmse_final"))


def residual_tables(spark: SparkSession, data_dir: str, bins: int = 30, max_lag: int = 50) -> DataFrame:
    """Histogram, normal quantiles and autocorrelation of each series' and algorithm's forecast residuals."""
    keys = [*SERIES, "algorithm"]
    e = by_series(stored(baseline_forecasts(spark, data_dir).select(
        *keys, "sale_date", (F.col("y") - F.col("prediction")).alias("e")), "residuals"))

    def rows(table: DataFrame, kind: str, i: str, x, value: str) -> DataFrame:
        return table.select(*keys, F.lit(kind).alias("kind"), F.col(i).cast("int").alias("i"), x.alias("x"),
                            F.col(value).cast("double").alias("value"))

    return rows(pr.histogram(e, keys, "e", bins), "histogram", "bin", F.col("bin_lo"), "count").unionByName(
        rows(pr.normal_positions(e, keys, "e"), "quantile", "i", F.col("theoretical"), "value")).unionByName(
        rows(dg.acf(e, keys, "sale_date", "e", max_lag), "acf", "lag", 1.96 / F.sqrt("n"), "acf"))


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above, used by the tests
# ---------------------------------------------------------------------------

DISTRICT_DAILY_TOTALS_SQL = f"""
WITH {PANEL_SQL},
s AS (SELECT system, district, product, min(sale_date) AS a, max(sale_date) AS z FROM panel GROUP BY ALL),
g AS (SELECT district, product, min(a) AS a, max(z) AS z FROM s GROUP BY ALL),
c AS (SELECT district, product, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM g),
e AS (SELECT c.district, c.product, c.sale_date, count(s.system) AS n_expected
      FROM c LEFT JOIN s ON s.district = c.district AND s.product = c.product AND c.sale_date BETWEEN s.a AND s.z
      GROUP BY ALL),
r AS (SELECT district, product, sale_date, count(y) AS n, sum(y) AS total, avg(y) AS mean_y FROM panel GROUP BY ALL)
SELECT e.district, e.product, e.sale_date, e.n_expected, coalesce(r.n, 0) AS n_reported, r.total, r.mean_y,
       coalesce(r.n, 0) = e.n_expected AS complete
FROM e LEFT JOIN r USING (district, product, sale_date)"""

SALES_YEAR_COMPARISON_SQL = f"""
WITH {PANEL_SQL},
v AS (SELECT *, year(sale_date) AS yr FROM panel WHERE y IS NOT NULL),
j AS (SELECT v.district, v.product, v.yr, v.y, b.y AS before
      FROM v LEFT JOIN v b ON b.system = v.system AND b.district = v.district AND b.product = v.product
        AND month(b.sale_date) = month(v.sale_date) AND day(b.sale_date) = day(v.sale_date) AND b.yr = v.yr - 1)
SELECT district, product, CAST(yr AS INTEGER) AS year, count(*) AS n, sum(y) AS total, min(y) AS min_y,
       quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3, max(y) AS max_y,
       count(before) AS n_pairs,
       CASE WHEN sum(before) <> 0 THEN sum(y) FILTER (before IS NOT NULL) / sum(before) - 1 END AS growth
FROM j GROUP BY GROUPING SETS ((district, product, yr), (product, yr))"""

SALES_SPLIT_IMPACT_SQL = f"""
WITH {PANEL_SQL},
v AS (SELECT *, isodow(sale_date) AS dow FROM panel WHERE y IS NOT NULL),
b AS (SELECT system, district, product, dow, avg(y) AS base FROM v
      WHERE sale_date < DATE '2020-03-17' AND sale_date >= DATE '2020-03-17' - 56 GROUP BY ALL),
j AS (SELECT v.district, v.product, DATE '2020-03-17' + 7 * ((v.sale_date - DATE '2020-03-17') // 7)::INTEGER AS week_start, y, base
      FROM v JOIN b USING (system, district, product, dow) WHERE v.sale_date >= DATE '2020-03-17')
SELECT district, product, week_start, count(*) AS n, sum(y) AS actual, sum(base) AS expected,
       CASE WHEN sum(base) <> 0 THEN sum(y) / sum(base) - 1 END AS change
FROM j GROUP BY GROUPING SETS ((district, product, week_start), (product, week_start))"""

BACKTEST_AS_KNOWN_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT min(sale_date) AS a, max(sale_date) AS z FROM panel),
cuts AS (SELECT cut FROM (SELECT a, CAST(unnest(generate_series(CAST(date_trunc('month', a) AS DATE), z, INTERVAL 1 MONTH)) AS DATE) AS cut
                          FROM b) WHERE cut > a),
seen AS (SELECT c.cut, f.*, row_number() OVER (PARTITION BY c.cut, system, district, product, sale_date
                                               ORDER BY loaded_at DESC, rec_id DESC) AS rn
         FROM cuts c JOIN fuel_sales f ON f.loaded_at < c.cut AND f.sale_date >= c.cut - 28 AND f.sale_date < c.cut),
k AS (SELECT cut, system, district, product, isodow(sale_date) AS dow,
             avg(CASE WHEN isnan(prod_sales) THEN NULL ELSE prod_sales END) AS f FROM seen WHERE rn = 1 GROUP BY ALL),
h AS (SELECT cut, system, district, product, isodow(sale_date) AS dow, avg(y) AS f
      FROM cuts c JOIN panel p ON p.sale_date >= c.cut - 28 AND p.sale_date < c.cut GROUP BY ALL),
t AS (SELECT cut, system, district, product, isodow(sale_date) AS dow, y
      FROM cuts c JOIN panel p ON p.sale_date BETWEEN c.cut AND c.cut + 6 WHERE y IS NOT NULL)
SELECT cut AS cut_date, product, count(*) AS n, count(*) FILTER (abs(k.f - h.f) > 1e-6) AS n_changed,
       sqrt(avg(pow(y - k.f, 2))) AS rmse_known, sqrt(avg(pow(y - h.f, 2))) AS rmse_final
FROM t JOIN k USING (cut, system, district, product, dow) JOIN h USING (cut, system, district, product, dow)
WHERE k.f IS NOT NULL AND h.f IS NOT NULL GROUP BY cut, product"""

# The rows of kind 'acf' of the residual tables.
RESIDUAL_ACF_SQL = f"""
WITH {BASELINE_FORECASTS_SQL},
e AS (SELECT system, district, product, algorithm, y - prediction AS e,
             row_number() OVER (PARTITION BY system, district, product, algorithm ORDER BY sale_date) AS t FROM scored),
m AS (SELECT system, district, product, algorithm, count(*) AS n, avg(e) AS m, min(e) = max(e) AS flat,
             var_pop(e) * count(*) AS s FROM e GROUP BY ALL),
g AS (SELECT *, unnest(range(0, least(51, n))) AS i FROM m)
SELECT g.system, g.district, g.product, g.algorithm, 'acf' AS kind, CAST(g.i AS INTEGER) AS i, 1.96 / sqrt(any_value(g.n)) AS x,
       CASE WHEN g.i = 0 THEN 1.0 WHEN NOT any_value(g.flat) THEN sum((a.e - g.m) * (b.e - g.m)) / any_value(g.s) END AS value
FROM g JOIN e a USING (system, district, product, algorithm)
  JOIN e b ON b.system = a.system AND b.district = a.district AND b.product = a.product AND b.algorithm = a.algorithm AND b.t = a.t - g.i
GROUP BY g.system, g.district, g.product, g.algorithm, g.i"""
