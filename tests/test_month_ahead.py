"""Month-ahead forecasts use earlier days only, and their ranges widen with earlier misses."""

from __future__ import annotations

import datetime as dt

import pytest

from tempora.plans.month_ahead import FIRST_WIDTH, sales_month_ahead
from tempora.sources.tables import FUEL_SALES_SCHEMA


def forecasts(spark, folder, values: dict) -> dict:
    """Forecast made-up sales of one series, given by day."""
    rows = [(k, "net", day, "here", "DIESEL", day.month, y, None, dt.datetime(2022, 1, 1))
            for k, (day, y) in enumerate(values.items())]
    spark.createDataFrame(rows, FUEL_SALES_SCHEMA).write.parquet(str(folder / "fuel_sales.parquet"))
    return {r.sale_date: r for r in sales_month_ahead(spark, str(folder)).collect()}


def days(first: dt.date, n: int, value) -> dict:
    return {first + dt.timedelta(k): value(k) for k in range(n)}


def test_weekday_means_and_ranges(spark, tmp_path):
    # February repeats one week, March is 30 higher
    week = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0]
    values = days(dt.date(2021, 2, 1), 28, lambda k: week[k % 7]) | days(dt.date(2021, 3, 1), 32, lambda k: week[k % 7] + 30)
    got = forecasts(spark, tmp_path, values)
    assert sorted(got) == [dt.date(2021, 3, 1) + dt.timedelta(k) for k in range(61)]
    spread = (28 * 400 / 27) ** 0.5
    first, later = got[dt.date(2021, 3, 2)], got[dt.date(2021, 4, 6)]
    assert (first.y, first.forecast, later.y, later.forecast) == (50.0, 20.0, None, 50.0)
    assert first.upper - first.forecast == pytest.approx(FIRST_WIDTH * spread)
    assert later.upper - later.forecast == pytest.approx(1.48 * spread)  # 30 / spread, rounded up to hundredths


def test_later_values_change_no_forecast(spark, tmp_path):
    made = []
    for k, factor in enumerate((1, 9)):
        folder = tmp_path / str(k)
        folder.mkdir()
        values = days(dt.date(2021, 1, 5), 56, lambda i: float(100 + i * i % 13)) | days(
            dt.date(2021, 3, 2), 20, lambda i: float(factor * i))
        got = forecasts(spark, folder, values)
        made.append({d: (r.forecast, r.lower, r.upper) for d, r in got.items()})
    assert made[0] == made[1] and len(made[0]) == 28 + 31


def test_series_without_recent_values_and_missing_weekdays(spark, tmp_path):
    values = {dt.date(2021, 1, 1): 5.0, dt.date(2021, 1, 31): 8.0, dt.date(2021, 4, 1): None}
    got = forecasts(spark, tmp_path, values)
    assert sorted(got) == [dt.date(2021, 2, 1) + dt.timedelta(k) for k in range(28)]
    assert {r.forecast for r in got.values()} == {8.0} and all(r.lower < 8 < r.upper for r in got.values())
