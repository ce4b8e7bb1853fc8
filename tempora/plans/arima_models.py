"""ARIMA jobs over coin closes, page views and fuel sales: fits, forecasts, order searches and backtests."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import arima
from tempora.operators.arima import Order
from tempora.plans.coins import KEYS, TS, closes
from tempora.session import run_dir
from tempora.sources.pages import page_views_long
from tempora.sources.sales import SERIES, by_series, sales_panel
from tempora.sources.tables import read_table, write_and_read, write_table

DEFAULT_ORDER = Order(6, 1, 1)
#: Differenced closes with a weekly season.
WEEKLY_ORDER = Order(1, 1, 1, 1, 0, 1, 7, "n")
#: Orders that the weekly backtest of coins compares: ordinary ones, and short ones with a weekly season.
SEARCHED_ORDERS = [Order(p, d, q, trend="n" if d else "c") for p, d, q in product(range(8), range(3), range(2))] + [
    Order(p, d, q, P, D, Q, 7, "n" if d + D else "c")
    for p, d, q, P, D, Q in product(range(3), range(2), range(2), range(2), range(2), range(2)) if P + D + Q]


def with_status(series: DataFrame, results: DataFrame, keys: list[str]) -> DataFrame:
    """All series with their results; those without one have the status ``too_short``."""
    counted = series.groupBy(*keys).agg(F.count("y").alias("n_rows"))
    return counted.join(results.withColumn("status", F.lit("ok")), keys, "left").withColumn(
        "status", F.coalesce("status", F.lit("too_short")))


def named(columns: list[str], coefficients: Column) -> Column:
    """Coefficients other than 0 by name: constant, trend, ar<lag> and ma<lag>."""
    names = {"_one": "constant", "_time": "trend"}
    labels = [names.get(c) or ("ar" if c.startswith("_w") else "ma") + c[2:] for c in columns]
    pairs = F.map_from_arrays(F.array(*map(F.lit, labels)), coefficients)
    return F.map_filter(pairs, lambda _, value: value != 0)


def arima_fit(spark: SparkSession, data_dir: str, order: Order = DEFAULT_ORDER, out_dir: str | None = None) -> DataFrame:
    """ARIMA model of every coin: coefficients by name, shock variance, AIC and BIC.

    Under ``out_dir``, ``fitted`` holds the fitted value and the residual of every
    day that has enough days before it.
    """
    out_dir = out_dir or run_dir(spark, "arima_fit")
    series = closes(spark, data_dir)
    fitted = arima.fit(series, KEYS, TS, "y", order)
    models = write_and_read(fitted.models, f"{out_dir}/models")
    days = fitted.rows.join(models, KEYS).select(*KEYS, TS, "y", fitted.expected().alias("fitted"))
    write_table(days.filter("fitted IS NOT NULL").withColumn("residual", F.col("y") - F.col("fitted")), f"{out_dir}/fitted")
    return with_status(series, models, KEYS).select(
        *KEYS, "status", "n_rows", F.lit(order.name()).alias("model"), named(fitted.columns, F.col("coefficients")).alias("coefficients"),
        "variance", "aic", "bic")


def arima_forecast(spark: SparkSession, data_dir: str, order: Order = DEFAULT_ORDER, steps: int = 7) -> DataFrame:
    """The next closes of every coin with standard errors and 95 % intervals."""
    ahead = arima.ahead(arima.fit(closes(spark, data_dir), KEYS, TS, "y", order), KEYS, TS, steps)
    return ahead.select(*KEYS, F.date_add("origin", F.col("h")).alias(TS), "h", "forecast", "se", "lower", "upper")


def sarima_forecast(spark: SparkSession, data_dir: str, order: Order = WEEKLY_ORDER, steps: int = 7) -> DataFrame:
    """The next week of every coin by a model with a weekly season."""
    return arima_forecast(spark, data_dir, order, steps)


def auto_arima(spark: SparkSession, data_dir: str, most: int = 3, steps: int = 7) -> DataFrame:
    """The next days of every page's views by the ARMA order (up to ``most``) with the lowest AIC.

    Days without views on record are left out. Pages with too few days have one row with the
    status ``too_short``.
    """
    views = page_views_long(read_table(spark, data_dir, "page_views")).select("page", "ts", F.col("views").alias("y"))
    fitted = arima.search(by_series(views, ["page"]), ["page"], "ts", "y", Order(1, 0, 1), (most, most, 0, 0))
    ahead = arima.ahead(fitted, ["page"], "ts", steps).join(fitted.models.select("page", "p", "q", "aic"), "page")
    return with_status(views, ahead, ["page"]).select(
        "page", "status", "n_rows", "p", "q", "aic", F.date_add("origin", F.col("h")).alias("ts"), "h", "forecast", "lower", "upper")


def auto_sarima(spark: SparkSession, data_dir: str, most: int = 5, steps: int = 7) -> DataFrame:
    """The next sales of every series, on a log scale, by the seasonal order with the lowest AIC.

    Orders p, q, P and Q go up to ``most``, with a season of seven rows. Days without positive sales are left out.
    """
    panel = sales_panel(spark, data_dir).select(*SERIES, "sale_date", F.when(F.col("y") > 0, F.log10("y")).alias("y"))
    fitted = arima.search(panel, SERIES, "sale_date", "y", Order(1, 0, 1, 1, 0, 1), (most,) * 4)
    ahead = arima.ahead(fitted, SERIES, "sale_date", steps)
    chosen = ahead.join(fitted.models.select(*SERIES, "p", "q", "seasonal_p", "seasonal_q", "aic"), SERIES)
    original = [F.pow(F.lit(10.0), F.col(c)).alias(c) for c in ("forecast", "lower", "upper")]
    return with_status(panel, chosen, SERIES).select(
        *SERIES, "status", "n_rows", "p", "q", "seasonal_p", "seasonal_q", "aic", F.col("origin").alias("last_date"), "h", *original)


def seasonal_diff_arima(spark: SparkSession, data_dir: str, p: int = 1, q: int = 1, lag: int = 7) -> DataFrame:
    """Error of one-step forecasts of every coin from its lag-7 differences, over the second half of its days.

    Before every day the model is refitted on all earlier days, without a constant; the lag is added back.
    """
    series = closes(spark, data_dir)
    half = F.col("_n") - F.floor(F.col("_n") / 2)
    steps = arima.walk_forward(series, KEYS, TS, "y", [Order(p, 0, q, 0, 1, 0, lag, "n")], 1, F.col("_time") > half,
                               (F.col("_time") >= half) & (F.col("_time") < F.col("_n")))
    error = F.col("actual")[0] - F.col("forecasts")[0][0]
    scores = steps.filter(error.isNotNull() & ~F.isnan(error)).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"))
    return with_status(series, scores, KEYS).select(*KEYS, "status", "n_rows", "n_test", "rmse")


def arima_feature(spark: SparkSession, data_dir: str, order: Order = DEFAULT_ORDER) -> DataFrame:
    """Sales rows with a column of one-step ARIMA forecasts over the last fifth of each series, null before.

    Every forecast is by a model refitted on all rows before it. Rows without sales are left out.
    """
    panel = sales_panel(spark, data_dir)
    train = F.col("_n") - F.ceil(F.col("_n") * 0.2)
    steps = arima.walk_forward(panel, SERIES, "sale_date", "y", [order], 1, F.col("_time") > train,
                               (F.col("_time") >= train) & (F.col("_time") < F.col("_n")))
    forecast = F.col("forecasts")[0][0]
    later = steps.select(*SERIES, F.col("next_ts").alias("sale_date"), F.when(~F.isnan(forecast), forecast).alias("arima_forecast"))
    return panel.filter("y IS NOT NULL").select(*SERIES, "sale_date", "y").join(later, [*SERIES, "sale_date"], "left")


def coin_order_search(spark: SparkSession, data_dir: str, orders: list[Order] | None = None, test_days: int = 714,
                      best: int = 3) -> DataFrame:
    """The three orders with the lowest error in a weekly backtest of every coin.

    Every week of the test days is forecast by models refitted on all days before it. An order that fails in
    any week is left out. Coins with too few days have one row with the status ``too_short``.
    """
    series = closes(spark, data_dir)
    start = F.col("_n") - test_days
    origin = (F.col("_time") >= start) & (F.col("_time") < F.col("_n")) & ((F.col("_time") - start) % 7 == 0) & (start > 0)
    scores = None
    orders = orders or SEARCHED_ORDERS
    for differences in sorted({(o.d, o.D) for o in orders}):
        group = [o for o in orders if (o.d, o.D) == differences]
        weeks = arima.walk_forward(series, KEYS, TS, "y", group, 7, F.col("_time") > start, origin)
        errors = F.transform("forecasts", lambda path: F.aggregate(
            F.zip_with(path, "actual", lambda f, a: (f - a) * (f - a)), F.lit(0.0), lambda total, e: total + e))
        names = F.array(*[F.lit(o.name()) for o in group])
        part = weeks.select(*KEYS, F.explode(F.arrays_zip(names.alias("model"), errors.alias("squares"))).alias("s")).select(
            *KEYS, "s.*").toDF(*KEYS, "model", "squares").groupBy(*KEYS, "model").agg(
            F.sqrt(F.sum("squares") / (7 * F.count(F.lit(1)))).alias("rmse"), F.count(F.lit(1)).alias("n_weeks"),
            F.count("squares").alias("scored"))
        scores = part if scores is None else scores.unionByName(part)
    sound = scores.filter((F.col("scored") == F.col("n_weeks")) & ~F.isnan("rmse") & (F.col("rmse") < float("inf")))
    ranked = sound.withColumn("rank", F.row_number().over(Window.partitionBy(*KEYS).orderBy("rmse", "model")))
    return with_status(series, ranked.filter(F.col("rank") <= best), KEYS).select(*KEYS, "status", "n_rows", "rank", "model", "rmse", "n_weeks")
