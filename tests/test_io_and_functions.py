"""CSV readers, type coercion, one-hot codes, the momentum forms and value attachment."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.columns import coerce, momentum_difference, momentum_rescaled
from tempora.plans.sales import one_hot_codes
from tempora.sources.tables import scan_csv, scan_csv_tree


def test_csv_tree_tags_rows_with_their_folder(spark):
    root = tempfile.mkdtemp(prefix="csv-tree-")
    for system, rows in {"net_a": ["2020-01-01,5"], "net_b": ["2020-01-02,7", "2020-01-03,x"]}.items():
        os.makedirs(os.path.join(root, system))
        with open(os.path.join(root, system, "part.csv"), "w") as fh:
            fh.write("day,qty\n" + "\n".join(rows) + "\n")
    schema = T.StructType([T.StructField("day", T.StringType()), T.StructField("qty", T.StringType())])
    df = scan_csv_tree(spark, root, schema)
    got = sorted((r["system"], r["day"], r["qty"]) for r in df.collect())
    assert got == [("net_a", "2020-01-01", "5"), ("net_b", "2020-01-02", "7"),
                   ("net_b", "2020-01-03", "x")]
    parsed = df.select(coerce("day", "date").alias("d"), coerce("qty", "double").alias("q"))
    assert sorted((r["q"] is None) for r in parsed.collect()) == [False, False, True]
    flat = scan_csv(spark, os.path.join(root, "net_a"), schema)
    assert flat.count() == 1


def test_one_hot_codes_keep_all_levels(spark):
    d = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "k string")
    out = one_hot_codes(d, "k").orderBy(F.col("k").asc_nulls_first()).collect()
    assert [(r["k_0"], r["k_1"]) for r in out] == [(None, None), (1, 0), (0, 1), (0, 1)]


def test_momentum_forms(spark):
    d = spark.createDataFrame([(1, 100.0), (2, 150.0), (3, 120.0)], "t int, y double")
    w = Window.orderBy("t")
    out = d.select("t", momentum_rescaled("y").alias("m1"),
                   momentum_difference("y", F.lag("y", 1).over(w)).alias("m2")).orderBy("t").collect()
    assert all(abs(a - b) < 1e-12 for a, b in zip([r["m1"] for r in out], [0.0, 0.5, 0.2]))
    assert [r["m2"] for r in out] == [None, 50.0, -30.0]
