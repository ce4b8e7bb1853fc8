"""Order and partitioning do not change results; series do not affect each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from tempora.sources import sales as sales_source
from tempora.sources.sales import build_sales_panel
from tempora.sources.tables import read_table
from tempora.operators import evaluate as ev
from tempora.operators.indicators import indicator_table


def test_panel_ignores_row_order_and_split(spark, odd_dir):
    raw = read_table(spark, odd_dir, "fuel_sales")
    a = build_sales_panel(raw)
    b = build_sales_panel(raw.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_and_one_row_per_cell(spark, odd_dir):
    raw = read_table(spark, odd_dir, "fuel_sales")
    p = build_sales_panel(raw)
    cells = ["system", "district", "product", "sale_date"]
    assert p.groupBy(*cells).count().filter("count > 1").count() == 0
    assert p.filter(F.col("sale_date").isNull()).count() == 0
    assert p.filter(F.isnan("y")).count() == 0


def test_series_do_not_affect_each_other(spark, small_dir):
    raw = read_table(spark, small_dir, "fuel_sales")
    panel = build_sales_panel(raw)
    keys = ["system", "district", "product"]
    one = panel.select(*keys).distinct().orderBy(*keys).first()
    cond = (F.col("system") == one[0]) & (F.col("district") == one[1]) & (F.col("product") == one[2])
    alone = indicator_table(panel.filter(cond), keys, "sale_date", "y")
    together = indicator_table(panel, keys, "sale_date", "y").filter(cond)
    assert alone.exceptAll(together).count() == 0


def test_future_rows_do_not_change_past_features(spark, small_dir):
    panel = build_sales_panel(read_table(spark, small_dir, "fuel_sales"))
    keys = ["system", "district", "product"]
    cut = "2019-06-30"
    past = indicator_table(panel.filter(F.col("sale_date") <= cut), keys, "sale_date", "y")
    full = indicator_table(panel, keys, "sale_date", "y").filter(F.col("sale_date") <= cut)
    assert past.exceptAll(full).count() == 0


def test_split_shares(spark):
    rows = [("a", i) for i in range(1, 36)] + [("b", 1)]
    d = spark.createDataFrame(rows, "k string, t int")
    s = {r["k"]: r["n"] for r in ev.chronological_split(d, ["k"], "t").filter("split = 'test'")
         .groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert s == {"a": 7, "b": 1}


def test_long_tables_are_sorted_in_more_parts(spark, small_dir, monkeypatch):
    raw = read_table(spark, small_dir, "fuel_sales")
    monkeypatch.setattr(sales_source, "TASK_ROWS", raw.count() // 20)
    panel = build_sales_panel(raw)
    assert panel.rdd.getNumPartitions() >= 20
    parts = panel.select(*sales_source.SERIES, F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == panel.select(*sales_source.SERIES).distinct().count()


def test_residuals_of_long_tables_are_sorted_in_more_parts(spark, small_dir, monkeypatch):
    from tempora.plans import sales_reports

    raw = read_table(spark, small_dir, "fuel_sales")
    monkeypatch.setattr(sales_source, "TASK_ROWS", raw.count() // 100)
    assert sales_reports.residual_tables(spark, small_dir).rdd.getNumPartitions() >= 80
