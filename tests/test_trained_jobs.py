"""Jobs that train, save and reload a model, on small tables with a known pattern; CSV trees; residual tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import NormalDist

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.windows import global_rank
from tempora.plans import sales_models, sales_reports, signals
from tempora.sources.tables import FUEL_SALES_SCHEMA, scan_csv_tree


def test_signals_of_clear_frequencies_are_told_apart(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(k, "slow" if k % 3 else "fast", [math.sin(t * (0.1 if k % 3 else 0.4)) + rnd.gauss(0, 0.3) for t in range(256)])
            for k in range(101)]
    spark.createDataFrame(rows, "signal_id long, label string, samples array<double>").write.parquet(
        str(tmp_path / "heart_signals.parquet"))
    got = signals.heart_signal_classify(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert len(got) == 21 and all(0 <= r.probability <= 1 for r in got)
    assert sum(r.label == r.predicted for r in got) >= 20
    assert spark.read.parquet(str(tmp_path / "out/confusion")).agg(F.sum("n")).first()[0] == 21


def test_one_signal_leaves_nothing_to_train_on(spark, tmp_path):
    spark.createDataFrame([(1, "x", [1.0, 2.0])], "signal_id long, label string, samples array<double>").write.parquet(
        str(tmp_path / "heart_signals.parquet"))
    assert [r.predicted for r in signals.heart_signal_classify(spark, str(tmp_path)).collect()] == [None]


def weekly_sales(spark, folder) -> dict:
    """Write made-up sales with a weekly pattern and noise, two series of different size; returns them by day."""
    rnd = random.Random(2)
    day = dt.date(2020, 1, 1)
    rows = [(1000 * s + k, "net", day + dt.timedelta(k), f"d{s}", "DIESEL", 1, s * (100 + 20 * (k % 7) + rnd.gauss(0, 10)), None,
             dt.datetime(2022, 1, 1)) for s in (1, 3) for k in range(300)]
    spark.createDataFrame(rows, FUEL_SALES_SCHEMA).write.parquet(str(folder / "fuel_sales.parquet"))
    names = ["Month_Int", "Weekday", "Prod_Sales_EMA", "Prod_Sales_MA_7", "Prod_Sales_ROC"]
    spark.createDataFrame([(k, "Features", name, "", None, None, "", True, True) for k, name in enumerate(names)],
                          "var_id long, var_group string, var_name string, unit string, min_value double, max_value double,"
                          " impute string, predictive boolean, modelled boolean").write.parquet(
        str(folder / "variable_catalog.parquet"))
    return {(r[3], r[2]): r[6] for r in rows}


def squared_errors(out, y) -> tuple[float, float]:
    """Of the predictions, and of repeating the day before."""
    return (sum((r.y - r.prediction) ** 2 for r in out),
            sum((r.y - y[r.district, r.sale_date - dt.timedelta(1)]) ** 2 for r in out))


def test_pooled_model_beats_the_last_value(spark, tmp_path):
    y = weekly_sales(spark, tmp_path)
    out = sales_models.pooled_sales_model(spark, str(tmp_path), n_trees=5, out_dir=str(tmp_path / "out")).collect()
    assert len(out) == 2 * (15 + 57)
    model, last_value = squared_errors(out, y)
    assert model < 0.5 * last_value
    errors = spark.read.parquet(str(tmp_path / "out/errors")).collect()
    assert len(errors) == 6 and all(e.fitted_until < e.scored_until and e.rmse > 0 for e in errors)


def test_boosted_trees_improve_by_round_and_beat_the_last_value(spark, tmp_path):
    y = weekly_sales(spark, tmp_path)
    out = sales_models.pooled_gradient_boosting(spark, str(tmp_path), rounds=8, out_dir=str(tmp_path / "out")).collect()
    assert len(out) == 2 * (15 + 57)
    model, last_value = squared_errors(out, y)
    assert model < 0.5 * last_value
    errors = {(e.split, e["round"]): e.rmse for e in spark.read.parquet(str(tmp_path / "out/errors")).collect()}
    assert len(errors) == 16 and errors["train", 8] < errors["train", 1]


def test_errors_by_round_are_those_of_the_rows(spark, small_dir, tmp_path):
    out = sales_models.pooled_gradient_boosting(spark, small_dir, rounds=3, out_dir=str(tmp_path / "out"))
    rmse = out.filter("split = 'test'").agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2)))).first()[0]
    errors = {(e.split, e["round"]): e.rmse for e in spark.read.parquet(str(tmp_path / "out/errors")).collect()}
    assert math.isclose(errors["test", 3], rmse, rel_tol=1e-9)


def test_rows_in_the_same_bins_are_added_up_for_trees(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([("a", "b", "c", day + dt.timedelta(days=k), float(k % 3), float(k % 2), float(k)) for k in range(600)],
                                 "system string, district string, product string, sale_date date, u double, v double, y double")
    binned = sales_models.binned_rows(rows, sales_models.binning(rows, ["u", "v"]), "y").collect()
    assert sorted(r.weight for r in binned) == [100.0] * 6
    assert math.isclose(sum(r.weight * r.y for r in binned), sum(range(600)))
    total = sum(r.within + r.weight * (r.y - 299.5) ** 2 for r in binned)
    assert math.isclose(total, sum((k - 299.5) ** 2 for k in range(600)))


def test_csv_files_are_matched_by_column_name(spark, tmp_path):
    texts = ["plain", ' "quoted", with comma ', "two\nlines", "", "back\\slash", "a+b%20"]
    rows = [("net a/b+c", k % 2, str(k), text) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "net string, half int, k string, text string")
    options = dict(header=True, quoteAll=True, escape='"', nullValue=r"\N", emptyValue="", ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False)
    df.where("half = 0").select("net", "half", "text", "k").write.partitionBy("net", "half").csv(str(tmp_path / "t"), **options)
    df.where("half = 1").select("net", "half", "k", F.lit("x").alias("more"), "text").write.mode("append").partitionBy(
        "net", "half").csv(str(tmp_path / "t"), **options)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("more", T.StringType())])
    got = scan_csv_tree(spark, str(tmp_path / "t"), schema, "net", segment=-3).orderBy("k").collect()
    assert [(r.k, r.text, r.more, r.net) for r in got] == [
        (k, text, "x" if k % 2 else None, "net a/b+c") for k, text in enumerate(texts)]


def test_global_rank_orders_the_whole_table(spark):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v"), F.lit("x").alias("w"))
    assert all(r["rank"] == r.v for r in global_rank(rows, ["v"]).collect())


def test_residual_histogram_and_quantiles(spark, small_dir):
    got = sales_reports.residual_tables(spark, small_dir).collect()
    groups: dict = {}
    for r in got:
        groups.setdefault((r.system, r.district, r.product, r.algorithm), {}).setdefault(r.kind, {})[r.i] = r
    assert groups
    for kinds in groups.values():
        n = sum(r.value for r in kinds["histogram"].values())
        assert sorted(kinds["histogram"]) == list(range(1, 31)) and len(kinds["acf"]) == min(51, n)
        q = kinds.get("quantile", {})
        assert len(q) == (n if n > 1 else 0)
        values = [q[i].value for i in sorted(q)]
        assert values == sorted(values)
        for i in list(sorted(q))[1:-1]:
            assert abs(q[i].x - NormalDist().inv_cdf((i - 0.3175) / (n + 0.365))) < 1e-6
