"""Resumable training runs, out-of-fold predictions and restriction to listed series, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tempora.operators import forecasting as fc
from tempora.operators.restrict import restrict_to_keys
from tempora.plans import model_runs, sales_models
from tempora.sources.tables import stored
from tests.test_arima import coin_table, simulated
from tests.test_trained_jobs import weekly_sales


@pytest.fixture(scope="module")
def coins_dir(spark, tmp_path_factory):
    return coin_table(spark, tmp_path_factory.mktemp("coins"), {
        "a": np.cumsum(simulated(200, seed=1)) + 50, "b": 20 + simulated(150, [(7, 0.9)], [], 2), "short": np.arange(8.0)})


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_scores_ranks_and_best_models(spark, coins_dir, tmp_path):
    got = model_runs.coin_model_run(spark, coins_dir, str(tmp_path / "run")).collect()
    by = {(r.coin, r.algorithm): r for r in got}
    assert len(got) == 12 and by["a", "naive"].n_test == 40 and by["short", "naive"].n_test == 2
    closes = spark.read.parquet(coins_dir + "/coin_prices.parquet").filter("coin = 'a'").orderBy("price_date").collect()
    steps = np.diff([r.close for r in closes])[-40:]
    assert by["a", "naive"].mae == pytest.approx(np.abs(steps).mean()) and by["a", "naive"].rmse == pytest.approx(np.sqrt((steps**2).mean()))
    assert by["b", "sarima"].rmse < by["b", "naive"].rmse
    assert {a for (c, a), r in by.items() if c == "short" and r.status == "failed"} == {"arima", "sarima", "holt_winters"}
    assert [by["short", a].rank for a in ("naive", "arima", "holt_winters", "sarima")] == [1, 2, 3, 4]
    best = {r.coin: r for r in spark.read.parquet(str(tmp_path / "run/best")).collect()}
    assert {c: r.algorithm for c, r in best.items()} == {c: a for (c, a), r in by.items() if r.rank == 1}


def test_interrupted_run_carries_on(spark, coins_dir, tmp_path):
    whole = rows(model_runs.coin_model_run(spark, coins_dir, str(tmp_path / "whole")))
    calls = []

    def counted(name):
        def train(series):
            calls.append(name)
            if name == "sarima" and calls.count(name) == 1:
                raise KeyboardInterrupt
            return model_runs.ALGORITHMS[name](series)
        return train

    algorithms = {name: counted(name) for name in model_runs.ALGORITHMS}
    with pytest.raises(KeyboardInterrupt):
        model_runs.coin_model_run(spark, coins_dir, str(tmp_path / "cut"), algorithms)
    assert rows(model_runs.coin_model_run(spark, coins_dir, str(tmp_path / "cut"), algorithms)) == whole
    assert calls == ["naive", "arima", "sarima", "sarima", "holt_winters"]
    assert rows(model_runs.coin_model_run(spark, coins_dir, str(tmp_path / "cut"), algorithms)) == whole and len(calls) == 5


def test_failing_algorithm_leaves_status_rows(spark, coins_dir, tmp_path):
    def broken(series):
        raise ValueError("no such model")
    got = model_runs.coin_model_run(spark, coins_dir, str(tmp_path), {"broken": broken, "naive": model_runs.naive}).collect()
    assert {(r.coin, r.status, r.rmse, r.rank) for r in got if r.algorithm == "broken"} == {(c, "failed", None, 2) for c in ("a", "b", "short")}
    errors = spark.read.parquet(str(tmp_path / "scores")).filter("algorithm = 'broken'").select("error").distinct().collect()
    assert [r.error for r in errors] == ["no such model"]


def test_one_step_smoothing_has_the_fitted_error():
    y = 10 + np.tile([0.0, 1, 2, 3, 2, 1, 0], 20) + np.random.default_rng(1).normal(0, 0.3, 140)
    a, b, g, squares, _ = fc.holt_winters_fit(y)
    ahead = fc.holt_winters_one_step(y, a, b, g)
    assert np.isnan(ahead[:7]).all() and ((y - ahead)[7:] ** 2).sum() == pytest.approx(squares)


def test_every_row_is_predicted_once_by_a_model_that_never_saw_it(spark, tmp_path):
    y = weekly_sales(spark, tmp_path)
    got = sales_models.cross_val_predict(spark, str(tmp_path), n_trees=5).collect()
    assert {(r.district, r.sale_date): r.y for r in got} == y and len(got) == len(y)
    for district in ("d1", "d3"):
        folds = [r.fold for r in sorted((r for r in got if r.district == district), key=lambda r: r.sale_date)]
        assert folds == [k for k in range(1, 6) for _ in range(60)]


def test_a_fold_is_not_used_for_its_own_predictions(spark, tmp_path):
    """Rows of one fold are far off all others: a model that had seen them would follow them."""
    from tempora.sources.tables import FUEL_SALES_SCHEMA
    draw = random.Random(3)
    table = [(k, "net", dt.date(2020, 1, 1) + dt.timedelta(k), "d", "DIESEL", 1, (9000.0 if 40 <= k < 60 else 100.0) + draw.random(), None,
              dt.datetime(2022, 1, 1)) for k in range(100)]
    weekly_sales(spark, tmp_path)
    folder = tmp_path / "one"
    spark.createDataFrame(table, FUEL_SALES_SCHEMA).write.parquet(str(folder / "fuel_sales.parquet"))
    spark.read.parquet(str(tmp_path / "variable_catalog.parquet")).write.parquet(str(folder / "variable_catalog.parquet"))
    got = sales_models.cross_val_predict(spark, str(folder), n_trees=5).filter("fold = 3").collect()
    assert len(got) == 20 and all(r.y > 8000 and r.prediction < 1000 for r in got)


def test_listed_series_are_kept_whole(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("a", "X", 2), ("a ", "x", 3), ("b", "y", None), (None, "x", 4)],
                               "s string, p string, _v int")
    listed = spark.createDataFrame([("a", "x", 0), ("a", "x", 1), ("b", "y", 2), ("c", "z", 3), (None, "x", 4)], "s string, p string, n int")
    got = restrict_to_keys(df, listed, ["s", "p"])
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=repr) == [("a", "x", 1), ("a", "x", 1), ("b", "y", None)]


def test_the_list_filters_the_scan(spark):
    numbers = stored(spark.range(1000).selectExpr("id AS k", "id % 7 AS v"), "numbers")
    listed = stored(spark.range(1000).selectExpr("id AS k", "id AS size"), "listed").filter("size < 5")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = restrict_to_keys(numbers, listed, ["k"])
        assert kept.count() == 5
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "might_contain" in plan and "_key" in plan
