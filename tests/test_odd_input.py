"""Small inputs that jobs must survive or must not lose rows of."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from tempora.plans import coin_models, coins, pages, polls, sales_reports
from tempora.sources.pages import parse_page_keys


def write(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_impossible_key_dates_are_null(spark):
    keys = spark.createDataFrame([("a_b_2016-13-45", "1"), ("a_b_2016-07-01", "2")], "page string, id string")
    assert [r.ts for r in parse_page_keys(keys).orderBy("id").collect()] == [None, dt.date(2016, 7, 1)]


def test_every_complete_fuzzy_window_is_scored(spark, tmp_path):
    day = dt.date(2015, 1, 1)
    rows = [(coin, day + dt.timedelta(k), 100.0 + 10 * math.sin(k / 9) + k % 5, 1.0, 1.0)
            for coin, n in (("whole", 1200), ("rest", 1459), ("short", 999)) for k in range(n)]
    folder = write(spark, tmp_path, "coin_prices", rows, "coin string, price_date date, close float, volume float, market_cap float")
    got = coin_models.fuzzy_time_series_backtest(spark, folder).select("coin", "window_id").distinct().collect()
    assert Counter(r.coin for r in got) == {"whole": 2, "rest": 3}


def test_fill_constant_changes_nulls_only(spark, tmp_path):
    rows = [("c", dt.date(2015, 1, k), 1.0, v, v) for k, v in ((1, None), (2, float("nan")), (3, 4.0))]
    folder = write(spark, tmp_path, "coin_prices", rows, "coin string, price_date date, close float, volume float, market_cap float")
    got = [r.volume for r in coins.fill_constant(spark, folder).orderBy("price_date").collect()]
    assert got[0] == 0 and math.isnan(got[1]) and got[2] == 4


def test_unanimous_polls_keep_a_positive_noise(spark, tmp_path):
    day = dt.date(2016, 5, 1)
    rows = [(k, day, day, "X", "firm", 500.0, share, 100 - share, "polls-only") for k, share in enumerate((0.0, 100.0, 40.0))]
    folder = write(spark, tmp_path, "polls", rows, "poll_id long, createddate date, forecastdate date, state string, pollster string,"
                   " samplesize double, rawpoll_a double, rawpoll_b double, forecast_type string")
    assert all(r.noise > 0 for r in polls.poll_points(spark, folder).collect())


def test_every_page_row_gets_a_week_of_forecasts_computed_once(spark, tmp_path):
    days = [dt.date(2016, 1, 1) + dt.timedelta(k) for k in range(30)]
    rows = [(page, *[value] * len(days)) for page, value in (("seen", 3.0), ("twice", 5.0), ("twice", 5.0), ("unseen", None), (None, 2.0))]
    folder = write(spark, tmp_path, "page_views", rows, "page string, " + ", ".join(f"views_{d:%Y_%m_%d} double" for d in days))
    got = pages.page_model_choice(spark, folder)
    assert "Filter" not in got._jdf.queryExecution().optimizedPlan().toString()
    week = [days[-1] + dt.timedelta(k) for k in range(1, 8)]
    assert Counter((r.page, r.ts, r.smape, r.visits) for r in got.collect()) == Counter(
        (page, day, smape, visits) for day in week for page, smape, visits in (
            ("seen", 0.0, 3.0), ("twice", 0.0, 5.0), ("twice", 0.0, 5.0), ("unseen", None, 0.0), (None, 0.0, 2.0)))


def test_daily_totals_read_deliveries_once_and_keep_every_day(spark, tmp_path):
    def day(k):
        return dt.date(2020, 1, k)

    # per system, district and product: the sales of each day
    series = {("A", "North", "GAS"): {1: 1.0, 3: None, 4: 2.0}, ("B", "North", "GAS"): {3: 5.0, 8: 7.0}, (None, "North", "GAS"): {10: 4.0},
              ("A", None, "GAS"): {1: 9.0, 3: 9.0}, ("A", "North", None): {2: 9.0}}
    rows = [(system, district, product, day(k), y) for (system, district, product), sales in series.items() for k, y in sales.items()]
    rows = [(i, *row, dt.datetime(2020, 2, 1)) for i, row in enumerate([*rows, *rows])]
    folder = write(spark, tmp_path, "fuel_sales", rows, "rec_id long, system string, district string, product string, sale_date date,"
                   " prod_sales double, loaded_at timestamp_ntz")
    got = sales_reports.district_daily_totals(spark, folder)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan
    expected = {1: (1, 1, 1.0, 1.0), 2: (1, 0, None, None), 3: (2, 1, 5.0, 5.0), 4: (2, 1, 2.0, 2.0), 5: (1, 0, None, None),
                6: (1, 0, None, None), 7: (1, 0, None, None), 8: (1, 1, 7.0, 7.0), 9: (0, 0, None, None), 10: (1, 1, 4.0, 4.0)}
    unnamed = [(None, "GAS", 1), (None, "GAS", 2), (None, "GAS", 3), ("North", None, 2)]
    assert Counter(map(tuple, got.collect())) == Counter(
        [("North", "GAS", day(k), *row, row[0] == row[1]) for k, row in expected.items()]
        + [(district, product, day(k), 0, 0, None, None, True) for district, product, k in unnamed])
