"""The wide daily page-view panel and its forecast keys.

The panel has one column per day named ``views_yyyy_mm_dd``. Turning it
long is a per-row ``unpivot`` (no shuffle); page names are split with
native regular expressions.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.columns import PAGE_KEY_PATTERN, agent_class, page_parts
from tempora.session import run_dir
from tempora.sources.tables import read_table, write_and_read

DATE_COLUMN = re.compile(r"^views_(\d{4})_(\d{2})_(\d{2})$")


def date_columns(wide: DataFrame) -> list[str]:
    """Day columns of the wide panel, in schema order."""
    return [c for c in wide.columns if DATE_COLUMN.match(c)]


def day_of(column: str) -> dt.date:
    """The day that a column of the wide panel is named for."""
    return dt.date(*map(int, DATE_COLUMN.match(column).groups()))


def column_date(name_col) -> F.Column:
    return F.to_date(F.regexp_extract(name_col, r"^views_(\d{4}_\d{2}_\d{2})$", 1), "yyyy_MM_dd")


def page_views_long(wide: DataFrame) -> DataFrame:
    """One row per page and day, with the page name split into its parts.

    The name is parsed once per page on the wide table; the parts then ride
    along as id columns of the unpivot, so no regular expression runs per
    (page, day) row.
    """
    days = date_columns(wide)
    parts = page_parts(F.col("page"))
    ids = ["page", "topic", "host", "language", "access", "agent", "agent_class"]
    parsed = wide.select(
        "page", *[parts[k].alias(k) for k in ["topic", "host", "language", "access", "agent"]],
        agent_class(parts["access"], parts["agent"]).alias("agent_class"), *days)
    long = parsed.unpivot(ids, days, "_col", "views")
    return long.select(
        "page", column_date(F.col("_col")).alias("ts"), F.col("views").cast("double"),
        "topic", "host", "language", "access", "agent", "agent_class")


def page_attributes(wide: DataFrame) -> DataFrame:
    """Parsed attributes, one row per page."""
    parts = page_parts(F.col("page"))
    return wide.select("page", *[parts[k].alias(k) for k in
                                 ["topic", "host", "language", "access", "agent"]]).withColumn(
        "agent_class", agent_class(F.col("access"), F.col("agent")))


def parse_page_keys(keys: DataFrame) -> DataFrame:
    """Split each forecast key into its page and date (only the final '_date' counts)."""
    m = F.col("page").rlike(PAGE_KEY_PATTERN)
    return keys.select(
        "id",
        F.when(m, F.regexp_extract("page", PAGE_KEY_PATTERN, 1)).alias("page"),
        F.when(m, F.try_to_date(F.regexp_extract("page", PAGE_KEY_PATTERN, 2), "yyyy-MM-dd")).alias("ts"))


FILES_PER_DAY = 8


def write_long_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long panel partitioned by date and return it from the written copy."""
    out_dir = out_dir or run_dir(spark, "page_views_long")
    long = page_views_long(read_table(spark, data_dir, "page_views"))
    # A few files per date folder: enough that no task holds a whole day of pages.
    part = F.pmod(F.hash("page"), F.lit(FILES_PER_DAY))
    return write_and_read(long.repartition("ts", part), f"{out_dir}/panel", partition_by=["ts"])
