"""Known answers of the window, smoothing, filling and resampling operators.

The series are small hand-made inputs; expected values were worked out
independently (pandas / closed forms) and are given to 6 places.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tempora.operators import day_arrays
from tempora.operators import diagnostics as dg
from tempora.operators import evaluate as ev
from tempora.operators import windows as wn
from tempora.operators.day_arrays import smoothed
from tempora.operators.indicators import ewma_columns, indicator_table
from tempora.plans.sales import resample_panel

Y = [10, 12, 11, 15, 14, 18, 17, 21]
Y_NULL = [None, 2, None, None, 8, None]


def series(spark, values, key="a"):
    start = dt.date(2024, 1, 1)
    rows = [(key, start + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    # shuffled on purpose: operators must order by time themselves
    rows = rows[::2] + rows[1::2]
    return spark.createDataFrame(rows, "k string, ts date, y double")


def column(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def approx(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) < tol, (got, want)


def test_trailing_mean_and_deviation(spark):
    d = series(spark, Y)
    d = d.select("*", wn.trailing_mean("y", ["k"], "ts", 3).alias("m"),
                 wn.trailing_std("y", ["k"], "ts", 3).alias("s"))
    approx(column(d, "m"), [None, None, 11, 12.666667, 13.333333, 15.666667, 16.333333, 18.666667])
    approx(column(d, "s"), [None, None, 1, 2.081666, 2.081666, 2.081666, 2.081666, 2.081666])


def test_ewma_macd_and_rate_of_change(spark):
    d = indicator_table(series(spark, Y).withColumnRenamed("y", "v"), ["k"], "ts", "v")
    approx(column(d, "ema_05"), [10, 11.5, 11.153846, 13.75, 13.917355, 16.642857, 16.881061,
                                 19.627439])
    approx(column(d, "macd"), [0, 0.044872, 0.026166, 0.161435, 0.191747, 0.377407, 0.44467,
                               0.672862])
    approx(column(d, "roc"), [None, 0.2, -0.083333, 0.363636, -0.066667, 0.285714, -0.055556,
                              0.235294])


def test_ewma_and_roc_with_nulls(spark):
    d = indicator_table(series(spark, Y_NULL), ["k"], "ts", "y")
    approx(column(d, "ema_05"), [None, 2, 2, 2, 7.785714, 7.785714])
    approx(column(d, "roc"), [None, None, 0, 0, 3, 0])


def test_simple_exponential_smoothing(spark):
    rows = spark.createDataFrame([([float(v) for v in Y],), ([None, 2.0, None, None, 4.0, None, None, None],)], "y array<double>")
    got, gaps = (r[0] for r in rows.select(smoothed(F.col("y"), 0.3)).collect())
    approx(got, [10, 10.6, 10.72, 12.004, 12.6028, 14.22196, 15.055372, 16.83876])
    approx(gaps, [None, 2, 2, 2, 2.6, 2.6, 2.6, 2.6])


def test_smoothing_of_a_long_series_stays_finite(spark):
    row = spark.createDataFrame([([1.0] * 5000 + [2.0],)], "y array<double>")
    assert abs(row.select(smoothed(F.col("y"), 0.3)).first()[0][-1] - 1.3) < 1e-9


def test_daily_values_stay_in_arrow_columns():
    rows = pa.array([[0.0, 0.0], [1.0, None], [3.0, 4.0]]).slice(1)
    assert day_arrays._arrays(day_arrays._matrix(rows)).to_pylist() == [[1.0, None], [3.0, 4.0]]
    assert len(day_arrays._arrays(day_arrays._matrix(rows.slice(0, 0)))) == 0


def test_fill_and_interpolate(spark):
    d = wn.fill_forward_backward(series(spark, Y_NULL), ["k"], "ts", "y")
    approx(column(d, "filled"), [2, 2, 2, 2, 8, 8])
    d = wn.interpolate_linear(series(spark, Y_NULL), ["k"], "ts", "y")
    approx(column(d, "interp_forward"), [None, 2, 4, 6, 8, 8])
    approx(column(d, "interp_both"), [2, 2, 4, 6, 8, 8])


def test_acf_first_lags(spark):
    a = dg.acf(series(spark, Y), ["k"], "ts", "y", max_lag=3)
    got = [r["acf"] for r in a.orderBy("lag").collect()]
    approx(got, [1, 0.413945, 0.395729, -0.155151])


def test_weekly_resample_keeps_monday_weeks(spark):
    start = dt.date(2024, 1, 3)
    rows = [("a", start + dt.timedelta(days=i), 1.0) for i in range(14)]
    d = spark.createDataFrame(rows, "k string, ts date, y double")
    out = resample_panel(d, ["k"], "ts", "y", "week").orderBy("period_start").collect()
    assert [(r["period_start"], r["y_count"]) for r in out] == [
        (dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 8), 7), (dt.date(2024, 1, 15), 2)]


def test_weekly_resample_keeps_empty_weeks(spark):
    rows = [("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 22), 3.0)]
    d = spark.createDataFrame(rows, "k string, ts date, y double")
    out = resample_panel(d, ["k"], "ts", "y", "week").orderBy("period_start").collect()
    assert [r["y_count"] for r in out] == [1, 0, 0, 1]
    assert out[1]["y_mean"] is None and out[3]["y_first"] == 3.0


def test_inverse_difference_round_trip(spark):
    d = series(spark, Y)
    for k in (1, 3):
        x = d.withColumn("d", wn.lag_difference("y", ["k"], "ts", k))
        out = wn.inverse_difference(x, ["k"], "ts", "d", "y", k)
        approx(column(out, "rebuilt"), [float(v) for v in Y])


def test_ewma_matches_definition_on_random_gaps(spark):
    import random

    rnd = random.Random(7)
    vals = [None if rnd.random() < 0.3 else rnd.uniform(-5, 5) for _ in range(60)]
    d = ewma_columns(series(spark, vals), ["k"], "ts", "y", {"e": {"com": 2.0}})
    got = column(d, "e")
    a = 1 / 3
    want = []
    for t in range(len(vals)):
        num = den = 0.0
        for i in range(t + 1):
            if vals[t - i] is not None:
                w = (1 - a) ** i
                num += w * vals[t - i]
                den += w
        want.append(num / den if den else None)
    approx(got, want, 1e-9)


def test_kernel_density_matches_direct_sum(spark):
    import math

    from tempora.operators.profile import kernel_density

    vals = [1.0, 2.0, 2.5, 4.0, 7.0, 7.5, 9.0]
    d = spark.createDataFrame([("p", v) for v in vals] + [("p", None)], "grp string, y double")
    out = kernel_density(d.repartition(3), ["grp"], "y", points=5).orderBy("g").collect()
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** -0.2
    for r in out:
        x = 1.0 + r["g"] * 2.0
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert abs(r["x"] - x) < 1e-12 and abs(r["density"] - want) < 1e-12


def test_exact_quantiles_with_refinement_and_a_hot_group(spark):
    import random

    from tempora.operators.profile import exact_quantiles

    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]  # many ties, one big group
    rows += [("cold", rnd.uniform(-1, 1)) for _ in range(7)] + [("one", 4.0)]
    d = spark.createDataFrame(rows, "grp string, y double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["grp"]: r for r in exact_quantiles(d, ["grp"], "y", probs, buckets=8).collect()}
    want = {r["grp"]: r for r in d.groupBy("grp").agg(
        *[F.percentile("y", q).alias(f"q{i}") for i, q in enumerate(probs)]).collect()}
    for g, r in want.items():
        for i in range(len(probs)):
            assert abs(got[g][f"q{i}"] - r[f"q{i}"]) < 1e-12, (g, i)


def test_windows_with_a_sequence_as_label(spark):
    got = wn.multivariate_windows(series(spark, [1, 2, None, 4, 5]), ["k"], "ts", ["y"], "y", history=2, horizon=2).collect()
    assert sorted((r.history, r.label) for r in got if None not in r.history[1]) == [([[1.0], [2.0]], [None, 4.0])]
    assert len(got) == 2


def test_shuffled_split_is_repeatable_and_exact(spark):
    rows = series(spark, range(21)).unionByName(series(spark, [1], "b"))

    def test_days(seed, parts):
        split = ev.shuffled_split(rows.repartition(parts), ["k"], "ts", 0.2, seed)
        return sorted((r.k, r.ts) for r in split.where("split = 'test'").collect())

    first = test_days(1, 1)
    assert [s for s, _ in first] == ["a"] * 5 + ["b"] and first == test_days(1, 3) != test_days(2, 1)
    assert first[:5] != sorted((r.k, r.ts) for r in rows.where("k = 'a'").collect())[-5:]


def test_values_between_the_same_bounds_are_counted_once_for_all_quantiles(spark, monkeypatch):
    from tempora.operators import profile as pr

    joined, attach = [], pr.with_group_values

    def watched(rows, spans, keys):
        joined.append(spans.count())
        return attach(rows, spans, keys)

    monkeypatch.setattr(pr, "with_group_values", watched)
    rows = spark.range(300).select((F.col("id") % 3).alias("grp"), F.floor(F.col("id") / 3).cast("double").alias("y"))
    got = pr.exact_quantiles(rows, ["grp"], "y", [0.25, 0.5, 0.75]).collect()
    assert joined[0] == 3
    assert len(got) == 3 and all((r.n, r.q0, r.q1, r.q2) == (100, 24.75, 49.5, 74.25) for r in got)
