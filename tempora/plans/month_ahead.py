"""Daily sales forecasts for the month that begins, with ranges learnt from the misses of earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators.attach import with_group_values, with_scalars
from tempora.sources.sales import SERIES, sales_panel
from tempora.sources.tables import stored

#: Days before the month that a forecast looks at; no month is shorter, so they all lie in the month before.
HISTORY_DAYS = 28
#: Share of days that a range should hold.
COVERAGE = 0.95
#: Half width of the first month's ranges, in units of the series' spread.
FIRST_WIDTH = 2.5
#: Least spread of a series, as a share of its level, so that a short or flat history gives no empty range.
LEAST_SPREAD = 0.05


def _monthly(panel: DataFrame) -> DataFrame:
    """Per series and month: means by weekday, level and spread of the days before it, and its own values by date.

    A day is history for the next month only, so each row goes to at most two
    months and one shuffle brings history and actual values together.
    """
    month = F.trunc("sale_date", "month")
    following = F.add_months(month, 1)
    none = F.lit(None)
    roles = F.filter(F.array(
        F.struct(month.alias("month"), none.cast("double").alias("past"), F.col("y").alias("actual")),
        F.when(F.date_diff(following, "sale_date") <= HISTORY_DAYS, F.struct(
            following.alias("month"), F.col("y").alias("past"), none.cast("double").alias("actual")))),
        lambda r: r.isNotNull())
    rows = panel.where("y is not null").select(*SERIES, "sale_date", F.weekday("sale_date").alias("day"), F.inline(roles))
    of_day = [F.avg(F.when(F.col("day") == d, F.col("past"))) for d in range(7)]
    return rows.groupBy(*SERIES, "month").agg(
        F.array(*of_day).alias("day_means"), F.avg("past").alias("level"), F.stddev_samp("past").alias("spread"),
        F.map_from_entries(F.collect_list(F.when(F.col("actual").isNotNull(), F.struct("sale_date", "actual")))).alias(
            "actuals")).where("level is not null")


def _widths(forecasts: DataFrame) -> DataFrame:
    """Half width of the ranges per product and month: mean over the earlier months of what would have held ``COVERAGE``."""
    group = ["product", "month"]
    miss = F.ceil(100 * F.abs(F.col("y") - F.col("forecast")) / F.col("spread")) / 100
    counts = forecasts.groupBy(*group, miss.alias("miss")).agg(F.count("y").alias("n"))
    whole = Window.partitionBy(*group)
    share = F.try_divide(F.sum("n").over(whole.orderBy("miss")), F.sum("n").over(whole))
    needed = counts.withColumn("share", share).groupBy(*group).agg(
        F.min(F.when(F.col("share") >= COVERAGE, F.col("miss"))).alias("needed"))
    earlier = Window.partitionBy("product").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return needed.select(*group, F.coalesce(F.avg("needed").over(earlier), F.lit(FIRST_WIDTH)).alias("width"))


def sales_month_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and range of every series for every day of each month, from data before that month only.

    A series is forecast if it has a value in the 28 days before the month. A day's
    forecast is the mean of its weekday in those days, or of all of them if the
    weekday has no value. ``y`` is the value that came, null where there is none.
    """
    panel = sales_panel(spark, data_dir)
    begun = with_scalars(_monthly(panel), panel.agg(F.max("sale_date").alias("latest"))).where("month <= latest")
    days = begun.withColumn("sale_date", F.explode(F.sequence("month", F.last_day("month"))))
    spread = F.greatest(F.coalesce("spread", F.lit(0.0)), LEAST_SPREAD * F.abs("level"), F.lit(1e-9))
    forecasts = stored(days.select(
        *SERIES, "month", "sale_date", F.try_element_at("actuals", F.col("sale_date")).alias("y"),
        F.coalesce(F.get("day_means", F.weekday("sale_date")), "level").alias("forecast"), spread.alias("spread")), "month_ahead")
    ranged = with_group_values(forecasts, stored(_widths(forecasts), "range_widths"), ["product", "month"])
    half = F.col("width") * F.col("spread")
    return ranged.select(*SERIES, "sale_date", "y", "forecast", (F.col("forecast") - half).alias("lower"),
                         (F.col("forecast") + half).alias("upper"))
