"""ARIMA models from sums of lagged products, on seeded series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.operators import arima
from tempora.operators.arima import Order
from tempora.plans import arima_models
from tempora.sources.tables import COIN_PRICES_SCHEMA, FUEL_SALES_SCHEMA

DAY = dt.date(2015, 1, 1)


def simulated(n: int, ar=(), ma=(), seed: int = 0, warm: int = 200) -> np.ndarray:
    """Values with the given coefficients by lag (pairs) and unit shocks."""
    e = np.random.default_rng(seed).normal(size=n + warm)
    y = np.zeros(n + warm)
    for t in range(len(y)):
        y[t] = e[t] + sum(c * y[t - k] for k, c in ar if t >= k) + sum(c * e[t - k] for k, c in ma if t >= k)
    return y[warm:]


def frame(spark, series: dict[str, np.ndarray]):
    rows = [(name, DAY + dt.timedelta(k), float(v)) for name, values in series.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "coin string, price_date date, y double").repartition(3)


def coin_table(spark, folder, series: dict[str, np.ndarray]) -> str:
    rows = [(name, DAY + dt.timedelta(k), float(v), None, None) for name, values in series.items() for k, v in enumerate(values)]
    spark.createDataFrame(rows, COIN_PRICES_SCHEMA).write.parquet(str(folder / "coin_prices.parquet"))
    return str(folder)


def plain_forecast(y: np.ndarray, order: Order, known: int, steps: int) -> np.ndarray:
    """The same two regressions by a least-squares routine on all rows of ``y``; shocks are fitted on the first ``known``."""
    weights = arima.difference_weights(order.d, order.D, order.m)
    gone = len(weights) - 1
    w = np.array([weights @ y[t - np.arange(gone + 1)] for t in range(gone, len(y))])
    lags = list(arima.long_lags(order))

    def design(values, ks, rows):
        return np.array([[1.0] + [values[t - k] for k in ks] for t in rows])

    train = range(lags[-1], known - gone)
    long = np.linalg.lstsq(design(w, lags, train), w[list(train)], rcond=None)[0]
    e = np.full(len(w), np.nan)
    later = range(lags[-1], len(w))
    e[lags[-1]:] = w[list(later)] - design(w, lags, later) @ long
    ar, ma = order.lags(order.p, order.P), order.lags(order.q, order.Q)
    rows = range(max([*ar, *(lags[-1] + k for k in ma)], default=0), len(w))
    x = np.array([([1.0] if order.trend == "c" else []) + [w[t - k] for k in ar] + [e[t - k] for k in ma] for t in rows])
    beta = np.linalg.lstsq(x, w[list(rows)], rcond=None)[0] if x.shape[1] else np.zeros(0)
    w, e, y = list(w), list(e), list(y)
    for _ in range(steps):
        terms = ([1.0] if order.trend == "c" else []) + [w[-k] for k in ar] + [e[-k] for k in ma]
        w.append(float(beta @ terms))
        e.append(0.0)
        y.append(w[-1] - sum(c * y[-k] for k, c in enumerate(weights) if k))
    return np.array(y[-steps:])


def test_known_coefficients_are_found(spark):
    series = {f"s{k}": np.cumsum(simulated(1500, [(1, 0.6)], [(1, 0.4)], k)) for k in range(12)}
    fitted = arima.fit(frame(spark, series), ["coin"], "price_date", "y", Order(1, 1, 1))
    got = fitted.models.select(arima_models.named(fitted.columns, F.col("coefficients")).alias("c"), "variance", "aic", "bic").collect()
    assert np.mean([r.c["ar1"] for r in got]) == pytest.approx(0.6, abs=0.03)
    assert np.mean([r.c["ma1"] for r in got]) == pytest.approx(0.4, abs=0.05)
    assert np.mean([r.variance for r in got]) == pytest.approx(1, abs=0.05)
    assert all(r.bic > r.aic for r in got)


def test_seasonal_polynomials_are_multiplied(spark):
    ar = [(1, 0.5), (7, 0.6), (8, -0.3)]  # (1 - 0.5 B)(1 - 0.6 B^7)
    series = {f"s{k}": simulated(2000, ar, [], k) for k in range(8)}
    fitted = arima.fit(frame(spark, series), ["coin"], "price_date", "y", Order(1, 0, 0, 1, 0, 0, 7, "c"))
    got = [r.c for r in fitted.models.select(arima_models.named(fitted.columns, F.col("coefficients")).alias("c")).collect()]
    assert np.mean([c["ar1"] for c in got]) == pytest.approx(0.5, abs=0.03)
    assert np.mean([c["ar7"] for c in got]) == pytest.approx(0.6, abs=0.03)
    assert all(c["ar8"] == pytest.approx(-c["ar1"] * c["ar7"]) for c in got)


def test_intervals_hold_most_future_values(spark):
    full = {f"s{k}": np.cumsum(simulated(607, [(1, 0.5)], [(1, 0.3)], k)) for k in range(150)}
    fitted = arima.fit(frame(spark, {n: v[:600] for n, v in full.items()}), ["coin"], "price_date", "y", Order(1, 1, 1, trend="n"))
    got = arima.ahead(fitted, ["coin"], "price_date", 7).collect()
    assert len(got) == 150 * 7 and {r.origin for r in got} == {DAY + dt.timedelta(599)}
    inside = [r.lower <= full[r.coin][599 + r.h] <= r.upper for r in got]
    assert 0.91 < np.mean(inside) < 0.98
    assert 0.85 < np.mean([i for i, r in zip(inside, got) if r.h == 7]) <= 1


def test_trend_is_continued(spark):
    line = 5 + 0.25 * np.arange(100) + np.random.default_rng(1).normal(0, 0.01, 100)
    fitted = arima.fit(frame(spark, {"a": line}), ["coin"], "price_date", "y", Order(trend="ct"))
    got = sorted(arima.ahead(fitted, ["coin"], "price_date", 3).collect(), key=lambda r: r.h)
    assert [r.forecast for r in got] == pytest.approx([30, 30.25, 30.5], abs=0.02)


@pytest.mark.parametrize("criterion", ["aic", "bic"])
def test_search_picks_the_true_order(spark, criterion):
    kinds = {"ar2": ([(1, 0.5), (2, 0.3)], []), "noise": ([], [])} | ({"ma1": ([], [(1, 0.7)])} if criterion == "bic" else {})
    series = {f"{name}_{k}": simulated(1200, ar, ma, k) for name, (ar, ma) in kinds.items() for k in range(10)}
    found = arima.search(frame(spark, series), ["coin"], "price_date", "y", Order(1, 0, 1), (3, 3, 0, 0), criterion).models.collect()
    chosen = {name: [(r.p, r.q) for r in found if r.coin.startswith(name)] for name in kinds}
    for name in kinds:
        order = {"ar2": (2, 0), "ma1": (0, 1), "noise": (0, 0)}[name]
        assert max(set(chosen[name]), key=chosen[name].count) == order, chosen


def test_seasonal_search_finds_the_season(spark):
    series = {f"s{k}": simulated(1000, [(7, 0.7)], [], k) for k in range(6)}
    found = arima.search(frame(spark, series), ["coin"], "price_date", "y", Order(1, 0, 1, 1, 0, 1), (2, 2, 2, 2)).models.collect()
    assert len(found) == 6 and all(r.seasonal_p + r.seasonal_q >= 1 for r in found)


@pytest.mark.parametrize("order", [Order(2, 1, 1, trend="n"), Order(1, 0, 0), Order(1, 0, 1, 1, 1, 0, 7, "n"), Order(0, 1, 0, trend="n")],
                         ids=Order.name)
def test_every_origin_equals_a_plain_refit(spark, order):
    series = {"a": np.cumsum(simulated(160, [(1, 0.4)], [(1, 0.3)], 3)), "b": 50 + simulated(130, [(1, 0.8)], [], 4)}
    test, n = F.col("_time") > F.col("_n") - 28, F.col("_n")
    got = arima.walk_forward(frame(spark, series), ["coin"], "price_date", "y", [order], 7, test,
                             (F.col("_time") >= n - 28) & ((F.col("_time") - n) % 7 == 0) & (F.col("_time") < n)).collect()
    assert len(got) == 8
    for r in got:
        y, at = series[r.coin], (r.price_date - DAY).days + 1
        assert r.actual == pytest.approx(list(y[at:at + 7]))
        assert r.forecasts[0] == pytest.approx(list(plain_forecast(y[:at], order, len(y) - 28, 7)), rel=1e-6, abs=1e-6)


def test_order_search_keeps_the_best_three_of_each_coin(spark, tmp_path):
    weekly = simulated(420, [(7, 0.9)], [], 5) + 100
    folder = coin_table(spark, tmp_path, {"weekly": weekly, "walk": np.cumsum(simulated(420, seed=6)) + 500, "short": weekly[:50]})
    orders = [Order(p, d, 0, P, trend="n" if d else "c") for p in (0, 1) for d in (0, 1) for P in (0, 1)]
    got = arima_models.coin_order_search(spark, folder, orders, test_days=140).collect()
    assert sorted((r.coin, r.rank) for r in got if r.rank) == [(c, k) for c in ("walk", "weekly") for k in (1, 2, 3)]
    assert [(r.status, r.model) for r in got if r.coin == "short"] == [("too_short", None)]
    first = {r.coin: r for r in got if r.rank == 1}
    assert "(1,0,0,7)" in first["weekly"].model and first["walk"].model.split(",")[1] == "1" and first["walk"].n_weeks == 20


def test_seasonal_model_beats_the_plain_one_on_weekly_closes(spark, tmp_path):
    full = {f"s{k}": simulated(707, [(7, 0.8)], [], k) + 100 for k in range(10)}
    folder = coin_table(spark, tmp_path, {n: v[:700] for n, v in full.items()})

    def error(order):
        got = arima_models.sarima_forecast(spark, folder, order).collect()
        return np.mean([(r.forecast - full[r.coin][699 + r.h]) ** 2 for r in got])

    assert error(Order(1, 0, 0, 1, 0, 0)) < 0.6 * error(Order(1, 0, 0))


def test_seasonal_differences_by_hand(spark, tmp_path):
    """A pattern that repeats each week but for one jump: only the jump day, and seven days later, are missed."""
    y = np.tile([1.0, 2, 3, 4, 5, 6, 7], 12)
    y[60] += 10
    folder = coin_table(spark, tmp_path, {"a": y, "b": y[:5]})
    got = {r.coin: r for r in arima_models.seasonal_diff_arima(spark, folder, p=0, q=0).collect()}
    assert got["a"].n_test == 42 and got["a"].rmse == pytest.approx(np.sqrt(200 / 42))
    assert got["b"].status == "too_short" and got["b"].rmse is None


def test_fit_stores_fitted_values_and_residuals(spark, tmp_path):
    folder = coin_table(spark, tmp_path, {"a": np.cumsum(simulated(300, seed=1)), "b": np.ones(200), "c": np.ones(4)})
    got = {r.coin: r for r in arima_models.arima_fit(spark, folder, out_dir=str(tmp_path / "out")).collect()}
    assert got["a"].status == got["b"].status == "ok" and got["c"].status == "too_short"
    days = spark.read.parquet(str(tmp_path / "out/fitted"))
    error = days.groupBy("coin").agg(F.avg(F.pow("residual", F.lit(2))).alias("v"), F.max(F.abs("residual")).alias("m")).collect()
    assert {r.coin: r.v for r in error} == pytest.approx({"a": got["a"].variance, "b": 0.0}, abs=1e-9)


def test_feature_is_the_refitted_forecast_of_each_row(spark, tmp_path):
    y = 1000 + 50 * simulated(120, [(1, 0.7)], [], 2)
    rows = [(k, "net", DAY + dt.timedelta(k), "d", "DIESEL", 1, float(v), None, dt.datetime(2022, 1, 1)) for k, v in enumerate(y)]
    rows.append((999, "net", DAY + dt.timedelta(500), "d", "DIESEL", 1, None, None, dt.datetime(2022, 1, 1)))
    spark.createDataFrame(rows, FUEL_SALES_SCHEMA).write.parquet(str(tmp_path / "fuel_sales.parquet"))
    got = sorted(arima_models.arima_feature(spark, str(tmp_path), Order(2, 0, 1)).collect(), key=lambda r: r.sale_date)
    assert [r.arima_forecast is None for r in got] == [True] * 96 + [False] * 24
    for k in (96, 110, 119):
        assert got[k].arima_forecast == pytest.approx(plain_forecast(y[:k], Order(2, 0, 1), 96, 1)[0])


def test_long_page_tables_are_dealt_out_in_more_parts(spark, small_dir, monkeypatch):
    from tempora.sources import sales

    parts, search = [], arima.search

    def watched(rows, *args):
        parts.append(rows.select(F.spark_partition_id().alias("part"), "page").distinct().toPandas())
        return search(rows, *args)

    monkeypatch.setattr(sales, "TASK_ROWS", 200)
    monkeypatch.setattr(arima, "search", watched)
    arima_models.auto_arima(spark, small_dir)
    assert parts[0]["part"].nunique() > 10 and parts[0]["page"].is_unique
