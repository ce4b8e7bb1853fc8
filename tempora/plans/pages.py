"""Jobs over the daily page-view panel and its forecast keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import agent_class, page_parts
from tempora.operators import profile as pr
from tempora.operators.day_arrays import band_width, moving_mean, smoothed
from tempora.session import run_dir, ship_package
from tempora.sources import pages as pg
from tempora.sources.tables import read_table, stored, write_table


#: Days whose totals are added up at once; Spark generates no code for aggregates of over 100 columns.
DAYS_AT_ONCE = 45


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def page_views_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.write_long_panel(spark, data_dir)


def page_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = pg.parse_page_keys(read_table(spark, data_dir, "page_keys"))
    pages = wide(spark, data_dir).select(F.col("page").alias("_p")).distinct()
    j = keys.join(pages, keys["page"] == pages["_p"], "left")
    return j.select("id", "page", "ts", F.col("_p").isNotNull().alias("in_panel"))


def page_language_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per language and agent class, added up by column before the days become rows."""
    w = wide(spark, data_dir)
    parts = page_parts("page")
    groups = (F.coalesce(parts["language"], F.lit("other")).alias("language"),
              agent_class(parts["access"], parts["agent"]).alias("agent_class"))
    days, out = pg.date_columns(w), None
    for start in range(0, len(days), DAYS_AT_ONCE):
        some = days[start:start + DAYS_AT_ONCE]
        totals = w.groupBy(*groups).agg(F.count(F.lit(1)).alias("pages"), *[F.sum(d).alias(d) for d in some],
                                        *[F.count(d).alias(f"n_{d}") for d in some])
        entries = F.array(*[F.struct(_day(d).alias("ts"), F.coalesce(F.col(d), F.lit(0.0)).alias("total_views"),
                                     F.col(f"n_{d}").alias("active_pages")) for d in some])
        part = totals.select("language", "agent_class", "pages", F.inline(entries)).select(
            "language", "agent_class", "ts", "total_views", "active_pages", "pages")
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = pg.page_attributes(wide(spark, data_dir))
    out = None
    for a in ["language", "access", "agent"]:
        part = pr.value_counts(attrs, a)
        out = part if out is None else out.unionByName(part)
    return out


def select_by_pattern(spark: SparkSession, data_dir: str,
                      pattern: str = r"^views_2016_03_[0-9]{2}$") -> DataFrame:
    w = wide(spark, data_dir)
    return w.select("page", w.colRegex(f"`{pattern}`"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing cells per day column, in one aggregation pass."""
    w = wide(spark, data_dir)
    days = pg.date_columns(w)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c))).alias(c) for c in days]
    row = w.agg(*aggs)
    long = row.unpivot(["_rows"], days, "_col", "present")
    return long.select(pg.column_date(F.col("_col")).alias("ts"), F.col("present").cast("long"),
                       (F.col("_rows") - F.col("present")).cast("long").alias("missing"))


def _day(column: str) -> Column:
    return F.lit(pg.day_of(column))


def _day_rows(w: DataFrame) -> tuple[DataFrame, Column]:
    """Pages with their daily views as one array, and the array of the days."""
    days = pg.date_columns(w)
    ship_package(w.sparkSession)
    return w.select("page", F.array(*days).alias("views")), F.array(*map(_day, days)).alias("ts")


def exponential_smoothing(spark: SparkSession, data_dir: str,
                          alphas: tuple[float, ...] = (0.3, 0.05)) -> DataFrame:
    rows, days = _day_rows(wide(spark, data_dir))
    rows = rows.select("page", "views", F.explode(F.array(*[
        F.struct(F.lit(float(a)).alias("alpha"), smoothed(F.col("views"), a).alias("smoothed")) for a in alphas])).alias("s"))
    return rows.select("page", "s.alpha", F.inline(F.arrays_zip(
        days, "views", F.col("s.smoothed").alias("smoothed")))).select("page", "ts", "alpha", "views", "smoothed")


def moving_average_bands(spark: SparkSession, data_dir: str, window: int = 7,
                         scale: float = 1.96) -> DataFrame:
    rows, days = _day_rows(wide(spark, data_dir))
    rows = rows.withColumn("ma", moving_mean(F.col("views"), window)).withColumn(
        "half", band_width(F.col("views"), F.col("ma"), window, scale))
    return rows.select("page", "half", F.inline(F.arrays_zip(days, "views", "ma"))).select(
        "page", "ts", "views", "ma", (F.col("ma") - F.col("half")).alias("lower"), (F.col("ma") + F.col("half")).alias("upper"))


HORIZON = 7
FORECASTERS = ["last", "median", "week"]


def _forecasts(days: list[str], known: int) -> dict[str, Column]:
    """Each forecaster's views for the seven days after the first ``known`` day columns.

    'last' repeats the latest value, 'median' the median of the last 28 days, and
    'week' takes the latest value of the same weekday.
    """
    past = days[:known]
    none = F.lit(None).cast("double")
    recent = F.array_sort(F.filter(F.array(*past[-28:]), lambda v: v.isNotNull()))
    middle = [F.get(recent, F.floor((F.size(recent) - odd) / 2).cast("int")) for odd in (0, 1)]
    end = pg.day_of(past[-1])
    weekdays = [(end + dt.timedelta(days=k + 1)).weekday() for k in range(HORIZON)]
    same_day = [F.coalesce(*[F.col(d) for d in reversed(past) if pg.day_of(d).weekday() == day], none) for day in weekdays]
    return {"last": F.array_repeat(F.coalesce(*[F.col(d) for d in reversed(past)], none), HORIZON),
            "median": F.array_repeat((middle[0] + middle[1]) / 2, HORIZON),
            "week": F.array(*same_day)}


def best_page_forecasts(w: DataFrame) -> DataFrame:
    """Per page its best forecaster over the last three weeks, that one's error and its next seven days.

    Everything is computed within the page's own row.
    """
    days = sorted(pg.date_columns(w), key=pg.day_of)
    cuts = [c for c in (len(days) - 3 * HORIZON, len(days) - 2 * HORIZON, len(days) - HORIZON) if c > 0]
    rows = w.select("page", *[F.array(*days[c:c + HORIZON]).alias(f"actual_{c}") for c in cuts], *[
        forecast.alias(f"{name}_{c}") for c in [*cuts, len(days)] for name, forecast in _forecasts(days, c).items()])

    def error(v: Column, f: Column) -> Column:
        return F.when((v == 0) & (f == 0), F.lit(0.0)).otherwise(200 * F.abs(v - f) / (F.abs(v) + F.abs(f)))

    none = F.array().cast("array<double>")
    for name in FORECASTERS:
        errors = F.filter(F.concat(none, *[F.zip_with(f"actual_{c}", f"{name}_{c}", error) for c in cuts]), lambda e: e.isNotNull())
        rows = rows.withColumn(f"errors_{name}", errors).withColumn(name, F.try_divide(
            F.aggregate(f"errors_{name}", F.lit(0.0), lambda a, e: a + e), F.size(f"errors_{name}")))
    least = F.least(*FORECASTERS) + 1e-9
    choice = F.coalesce(*[F.when(F.col(name) <= least, F.lit(name)) for name in FORECASTERS], F.lit(FORECASTERS[0]))

    def of_choice(columns: dict[str, str]) -> Column:
        return F.coalesce(*[F.when(F.col("algorithm") == name, F.col(c)) for name, c in columns.items()])

    return rows.withColumn("algorithm", choice).select(
        "page", "algorithm", of_choice({n: n for n in FORECASTERS}).alias("smape"),
        F.transform(of_choice({n: f"{n}_{len(days)}" for n in FORECASTERS}), lambda v: F.coalesce(v, F.lit(0.0))).alias("visits"))


def page_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's best simple forecaster of the last three weeks, and its forecast of the next seven days."""
    w = wide(spark, data_dir)
    end = max(map(pg.day_of, pg.date_columns(w)))
    # Every page has its forecasts. The inner form would first filter out pages without any, and compute all forecasts for that too.
    return best_page_forecasts(w).select("page", "algorithm", "smape", F.posexplode_outer("visits").alias("k", "visits")).select(
        "page", F.date_add(F.lit(end), F.col("k") + 1).alias("ts"), "algorithm", "smape", "visits")


def page_forecast_submission(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Forecast every key's views by its page's best forecaster; written as a CSV submission.

    Days beyond the first week repeat its pattern; unknown pages get 0.
    """
    w = wide(spark, data_dir)
    end = max(map(pg.day_of, pg.date_columns(w)))
    keys = pg.parse_page_keys(read_table(spark, data_dir, "page_keys"))
    ahead = F.pmod(F.date_diff("ts", F.lit(end)) - 1, F.lit(HORIZON))
    sub = keys.join(best_page_forecasts(w), "page", "left").select(
        "id", F.greatest(F.coalesce(F.get("visits", ahead), F.lit(0.0)), F.lit(0.0)).alias("visits"))
    out_dir = out_dir or run_dir(spark, "page_forecast_submission")
    path = write_table(sub, f"{out_dir}/submission", fmt="csv")
    return spark.read.option("header", "true").schema("id string, visits double").csv(path)


def top_topics_monthly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most viewed topics per language and month, their rank a month earlier and the number of topics.

    Only pages of all access ways and agents count, as the others are parts of
    them. Earlier ranks are found by counting the topics ahead of each listed
    one, so no task has to sort all topics of a language.
    """
    w = wide(spark, data_dir)
    parts = page_parts("page")
    months: dict[dt.date, list[str]] = {}
    for d in pg.date_columns(w):
        months.setdefault(pg.day_of(d).replace(day=1), []).append(d)

    def total(days: list[str]) -> Column:
        present = F.filter(F.array(*days), lambda v: v.isNotNull())
        return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v))

    entries = F.array(*[F.struct(F.lit(m).alias("month"), total(days).alias("views")) for m, days in months.items()])
    totals = stored(w.where((parts["access"] == "all-access") & (parts["agent"] == "all-agents")).select(
        F.coalesce(parts["language"], F.lit("other")).alias("language"), parts["topic"].alias("topic"), F.inline(entries)).where(
        "views is not null").groupBy("language", "month", "topic").agg(F.sum("views").alias("views")), "topic_months")
    group = ["language", "month"]
    order = Window.partitionBy(*group).orderBy(F.col("views").desc(), "topic")
    best = stored(totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "top_topics")
    earlier = totals.join(best.select("language", F.add_months("month", -1).alias("month"), "topic"), [*group, "topic"]).select(
        *group, F.col("topic").alias("listed"), F.col("views").alias("own"))
    ahead = (F.col("views") > F.col("own")) | ((F.col("views") == F.col("own")) & (F.col("topic") <= F.col("listed")))
    previous = totals.join(earlier, group).where(ahead).groupBy(
        "language", F.add_months("month", 1).alias("month"), F.col("listed").alias("topic")).agg(
        F.count(F.lit(1)).cast("int").alias("previous_rank"))
    active = totals.groupBy(*group).agg(F.count(F.lit(1)).alias("active_topics"))
    return best.join(active, group).join(previous, [*group, "topic"], "left").select(
        *group, "rank", "topic", "views", "previous_rank", "active_topics")


# ---------------------------------------------------------------------------
# DuckDB statements of the results of the jobs above, used by the tests
# ---------------------------------------------------------------------------

PAGE_KEY_PARSE_SQL = """
WITH k AS (SELECT id, page AS key_page,
                  regexp_matches(page, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$') AS ok FROM page_keys),
p AS (SELECT id, CASE WHEN ok THEN regexp_extract(key_page, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) END AS page,
             CASE WHEN ok THEN CAST(regexp_extract(key_page, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})$', 2) AS DATE) END AS ts
      FROM k)
SELECT id, page, ts, page IN (SELECT page FROM page_views) AS in_panel FROM p"""

VALUE_COUNTS_SQL = """
WITH a AS (SELECT regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 2) AS host,
                  regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 3) AS access,
                  regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 4) AS agent,
                  regexp_matches(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$') AS ok FROM page_views),
v AS (SELECT 'language' AS attribute,
             CASE WHEN ok AND ends_with(host, '.encyclo.example') THEN split_part(host, '.', 1) END AS value FROM a
      UNION ALL SELECT 'access', CASE WHEN ok THEN access END FROM a
      UNION ALL SELECT 'agent', CASE WHEN ok THEN agent END FROM a),
c AS (SELECT attribute, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, value, count, count / sum(count) OVER (PARTITION BY attribute) AS share,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c"""

NULL_COUNTS_SQL = """
WITH l AS (UNPIVOT page_views ON COLUMNS('^views_') INTO NAME col VALUE v)
SELECT CAST(strptime(substr(col, 7), '%Y_%m_%d') AS DATE) AS ts,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS present,
       (SELECT count(*) FROM page_views) - count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS missing
FROM l GROUP BY col"""

PAGE_LANGUAGE_TOTALS_SQL = """
WITH a AS (SELECT page, regexp_matches(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$') AS ok,
                  regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 2) AS host,
                  regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 3) AS access,
                  regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 4) AS agent FROM page_views),
c AS (SELECT page,
             coalesce(CASE WHEN ok AND ends_with(host, '.encyclo.example') THEN split_part(host, '.', 1) END,
                      'other') AS language,
             CASE WHEN ok AND contains(agent, 'spider') THEN 'spider'
                  WHEN ok AND contains(access, 'desktop') THEN 'desktop'
                  WHEN ok AND contains(access, 'mobile') THEN 'mobile_web' ELSE 'all_access' END AS agent_class
      FROM a),
g AS (SELECT language, agent_class, count(*) AS pages FROM c GROUP BY ALL),
d AS (SELECT CAST(strptime(substr(column_name, 7), '%Y_%m_%d') AS DATE) AS ts
      FROM information_schema.columns WHERE table_name = 'page_views' AND column_name LIKE 'views_%'),
l AS (UNPIVOT page_views ON COLUMNS('^views_') INTO NAME col VALUE v),
v AS (SELECT c.language, c.agent_class, CAST(strptime(substr(l.col, 7), '%Y_%m_%d') AS DATE) AS ts,
             sum(l.v) AS total_views, count(l.v) AS active_pages
      FROM l JOIN c USING (page) GROUP BY ALL)
SELECT g.language, g.agent_class, d.ts, coalesce(v.total_views, 0.0) AS total_views,
       coalesce(v.active_pages, 0) AS active_pages, g.pages
FROM g CROSS JOIN d LEFT JOIN v ON v.language = g.language AND v.agent_class = g.agent_class AND v.ts = d.ts"""

SELECT_BY_PATTERN_SQL = """
SELECT page, COLUMNS('^views_2016_03_[0-9]{2}$') FROM page_views"""

# Long panel with missing cells kept: missing views travel through the unpivot
# as NaN and come back as NULL.
PAGE_LONG_SQL = """
l AS (SELECT page, CAST(strptime(substr(col, 7), '%Y_%m_%d') AS DATE) AS ts,
             CASE WHEN isnan(v) THEN NULL ELSE v END AS views
      FROM (UNPIVOT (SELECT page, COALESCE(COLUMNS('^views_'), 'NaN'::DOUBLE) FROM page_views)
            ON COLUMNS('^views_') INTO NAME col VALUE v))"""

MOVING_AVERAGE_BANDS_SQL = f"""
WITH {PAGE_LONG_SQL},
m AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY ts) AS r,
             CASE WHEN count(views) OVER (PARTITION BY page ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
                  THEN avg(views) OVER (PARTITION BY page ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
             END AS ma FROM l),
e AS (SELECT *, CASE WHEN r > 7 THEN views - ma END AS e FROM m),
s AS (SELECT *, avg(abs(e)) OVER (PARTITION BY page) AS mae, stddev_pop(e) OVER (PARTITION BY page) AS sig FROM e)
SELECT page, ts, views, ma, ma - (mae + 1.96 * sig) AS lower, ma + (mae + 1.96 * sig) AS upper FROM s"""

TOP_TOPICS_MONTHLY_SQL = f"""
WITH {PAGE_LONG_SQL},
a AS (SELECT *, regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 1) AS topic,
             regexp_extract(page, '^(.*)_([^_]*)_([^_]*)_([^_]*)$', 2) AS host FROM l
      WHERE page LIKE '%\\_all-access\\_all-agents' ESCAPE '\\' AND views IS NOT NULL),
t AS (SELECT CASE WHEN ends_with(host, '.encyclo.example') THEN split_part(host, '.', 1) ELSE 'other' END AS language,
             CAST(date_trunc('month', ts) AS DATE) AS month, topic, sum(views) AS views FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY language, month ORDER BY views DESC, topic) AS rank,
             count(*) OVER (PARTITION BY language, month) AS active_topics FROM t)
SELECT r.language, r.month, CAST(r.rank AS INTEGER) AS rank, r.topic, r.views,
       CAST(p.rank AS INTEGER) AS previous_rank, r.active_topics
FROM r LEFT JOIN r p ON p.language = r.language AND p.topic = r.topic AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= 10"""

PAGE_MODEL_CHOICE_SQL = f"""
WITH {PAGE_LONG_SQL},
d AS (SELECT ts, row_number() OVER (ORDER BY ts) AS p FROM (SELECT DISTINCT ts FROM l)),
v AS (SELECT l.page, d.p, l.views FROM l JOIN d USING (ts)),
c AS (SELECT (SELECT max(p) FROM d) - k AS c, k FROM (VALUES (0), (7), (14), (21)) t(k)),
j AS (SELECT unnest(range(1, 8)) AS j),
h AS (SELECT page, c, k, arg_max(views, p) FILTER (views IS NOT NULL) AS last,
             median(views) FILTER (p > c - 28) AS median FROM v JOIN c ON v.p <= c.c GROUP BY ALL),
w AS (SELECT page, c, j, arg_max(views, p) FILTER (views IS NOT NULL) AS f
      FROM v JOIN c ON v.p <= c.c JOIN j ON (c.c + j.j - v.p) % 7 = 0 GROUP BY ALL),
f AS (SELECT page, c, k, j, 'last' AS algorithm, last AS f FROM h, j
      UNION ALL SELECT page, c, k, j, 'median', median FROM h, j
      UNION ALL SELECT page, w.c, c.k, j, 'week', f FROM w JOIN c USING (c)),
s AS (SELECT f.page, algorithm, avg(CASE WHEN views = 0 AND f = 0 THEN 0 ELSE 200 * abs(views - f) / (abs(views) + abs(f)) END) AS smape
      FROM f JOIN v ON v.page = f.page AND v.p = f.c + f.j WHERE k > 0 GROUP BY ALL),
b AS (SELECT *, min(smape) OVER (PARTITION BY page) AS least FROM s),
g AS (SELECT page, algorithm, smape FROM b
      QUALIFY row_number() OVER (PARTITION BY page ORDER BY coalesce(smape <= least + 1e-9, false) DESC, algorithm) = 1)
SELECT g.page, CAST((SELECT max(ts) FROM d) + CAST(f.j AS INTEGER) AS DATE) AS ts, g.algorithm, g.smape, coalesce(f.f, 0.0) AS visits
FROM g JOIN f ON f.page = g.page AND f.algorithm = g.algorithm AND f.k = 0"""
