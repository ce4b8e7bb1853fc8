"""Ingest of raw fuel-sales deliveries into the clean long panel.

A delivery row is one day of one product in one district, sent by one
network ("system"). Rows can be repeated exactly, delivered late, or
corrected by a later row for the same cell. The clean panel keeps one
current row per cell ``(system, district, product, sale_date)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import nan_to_null, weekday_flag
from tempora.session import run_dir
from tempora.sources.tables import read_table, write_and_read, write_table

SERIES = ["system", "district", "product"]
CELL = SERIES + ["sale_date"]

#: Rows that one task sorts, about.
TASK_ROWS = 500_000

PANEL_COLUMNS = ["system", "district", "product", "sale_date", "y", "prod_stock", "month",
                 "weekday", "loaded_at", "rec_id", "n_loads"]


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be placed in the panel, each with a reason."""
    return raw.filter(F.col("sale_date").isNull()).withColumn(
        "reason", F.lit("missing sale_date"))


def by_series(rows: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Rows dealt out by series, so many parts that a task sorts about ``TASK_ROWS`` of them however long the table is."""
    spark = rows.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))
    return rows.repartition(parts, *keys)


def build_sales_panel(raw: DataFrame) -> DataFrame:
    """One current row per cell: the latest load wins, ties to the largest rec_id.

    Deliveries are dealt out by series and sorted once by day and load; the last
    of a cell is current. Nearly every delivery is a cell of its own, so
    aggregating before the exchange would hold all rows of a file part in memory
    and save nothing. Later windows over a series need no exchange or sort.
    ``n_loads`` ignores exact repeats (equal rows share a rec_id).
    """
    loads = Window.partitionBy(*CELL).orderBy("loaded_at", "rec_id")
    dealt = by_series(raw).filter(F.col("sale_date").isNotNull())
    marked = dealt.withColumn("_later", F.lead(F.lit(True)).over(loads)).withColumn(
        "n_loads", F.size(F.collect_set("rec_id").over(Window.partitionBy(*CELL))).cast("long"))
    return marked.filter(F.col("_later").isNull()).select(
        *CELL,
        nan_to_null(F.col("prod_sales")).alias("y"),
        "prod_stock",
        F.month("sale_date").alias("month"),
        weekday_flag("sale_date").alias("weekday"),
        "loaded_at",
        "rec_id",
        "n_loads",
    )


def sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel computed from the ``fuel_sales`` table of ``data_dir``."""
    return build_sales_panel(read_table(spark, data_dir, "fuel_sales"))


def first_load_panel(raw: DataFrame) -> DataFrame:
    """The panel as first delivered: earliest load per cell, ties to the smallest rec_id."""
    valid = raw.filter(F.col("sale_date").isNotNull())
    first = F.min_by(F.struct("prod_sales", "loaded_at", "rec_id"), F.struct("loaded_at", "rec_id"))
    return (valid.groupBy(*CELL).agg(first.alias("cur"))
            .select(*CELL, nan_to_null(F.col("cur.prod_sales")).alias("y")))


def ingest_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read deliveries, set aside bad rows, write the clean panel; return it.

    The panel is written as Parquet partitioned by product and the returned
    DataFrame reads the written table, so later jobs start from it rather
    than from the raw deliveries.
    """
    out_dir = out_dir or run_dir(spark, "sales_ingest")
    raw = read_table(spark, data_dir, "fuel_sales")
    write_table(quarantine_rows(raw), f"{out_dir}/quarantine")
    return write_and_read(build_sales_panel(raw), f"{out_dir}/panel", partition_by=["product"])
