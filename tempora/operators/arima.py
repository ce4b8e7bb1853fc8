"""ARIMA models of many series at once, solved from sums of lagged products.

A first regression on many lags gives each series' shocks (what the past did not
foretell). A second regression on lags of the values and of the shocks gives the
model. Both need only sums of products of lagged columns, which Spark adds up per
series, or as running sums up to every row. All orders are then small linear systems
picked from one table of sums, so a search over orders, or a refit at every
row of a backtest, does not read the series again.

Terms are the columns ``_one`` and ``_time`` (row number), ``_w<k>`` (value k rows
before, after differencing) and ``_e<k>`` (shock k rows before).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.windows import series_window
from tempora.session import ship_package
from tempora.sources.tables import stored

#: Lags of the regression that gives the shocks, without and with a season.
LONG_LAGS = tuple(range(1, 11))
TREND = {"n": (), "c": ("_one",), "t": ("_time",), "ct": ("_one", "_time")}


@dataclass(frozen=True)
class Order:
    """Ordinary and seasonal orders, season length and trend (``n``, ``c``, ``t`` or ``ct``)."""

    p: int = 0
    d: int = 0
    q: int = 0
    P: int = 0
    D: int = 0
    Q: int = 0
    m: int = 7
    trend: str = "c"

    def name(self) -> str:
        season = f"({self.P},{self.D},{self.Q},{self.m})" if self.P or self.D or self.Q else ""
        return f"({self.p},{self.d},{self.q}){season}{self.trend}"

    def lags(self, ordinary: int, seasonal: int) -> list[int]:
        """Ordinary lags and multiples of the season, each once."""
        return sorted({*range(1, ordinary + 1), *(self.m * k for k in range(1, seasonal + 1))})

    def terms(self) -> list[str]:
        """Terms of the model in which seasonal lags are simply added to the ordinary ones."""
        return [*TREND[self.trend], *(f"_w{k}" for k in self.lags(self.p, self.P)),
                *(f"_e{k}" for k in self.lags(self.q, self.Q))]


def difference_weights(d: int, seasonal: int = 0, m: int = 7) -> np.ndarray:
    """Weights of the current and earlier values in a value differenced d times, and ``seasonal`` times at lag m."""
    weights = np.ones(1)
    for lag in [1] * d + [m] * seasonal:
        weights = np.convolve(weights, np.r_[1.0, np.zeros(lag - 1), -1.0])
    return weights


# ---------------------------------------------------------------------------
# Columns and sums
# ---------------------------------------------------------------------------

def _lags(column: str, prefix: str, lags: list[int], keys: list[str], ts: str) -> list[Column]:
    w = series_window(keys, ts)
    return [F.lag(column, k).over(w).alias(f"{prefix}{k}") for k in lags]


def _numbers(terms: list[str], prefix: str) -> list[int]:
    return [int(t[2:]) for t in terms if t.startswith(prefix) and t[2:].isdigit()]


def products(columns: list[str]) -> list[Column]:
    """Product of every two columns."""
    return [F.col(a) * F.col(b) for i, a in enumerate(columns) for b in columns[i:]]


def complete(columns: list[str]) -> Column:
    """Whether all columns have a value."""
    return F.array_position(F.array(*[F.col(c).isNull() for c in columns]), True) == 0


def product_sums(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per series the sums of all products of two columns over the rows where every column has a value, as array ``sums``."""
    return rows.dropna(subset=columns).groupBy(*keys).agg(F.array(*[F.sum(c) for c in products(columns)]).alias("sums"))


def with_running_sums(rows: DataFrame, keys: list[str], ts: str, columns: list[str]) -> DataFrame:
    """Add the same sums over each row and all rows before it."""
    upto = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_complete", complete(columns))
    sums = [F.coalesce(F.sum(F.when(F.col("_complete"), c)).over(upto), F.lit(0.0)) for c in products(columns)]
    return rows.withColumn("sums", F.array(*sums)).drop("_complete")


def square(sums: pd.Series, size: int) -> np.ndarray:
    """Symmetric matrices from arrays of sums."""
    out = np.zeros((len(sums), size, size))
    i, j = np.triu_indices(size)
    out[:, i, j] = out[:, j, i] = np.stack(sums.to_numpy()) if len(sums) else 0
    return out


def with_terms(df: DataFrame, keys: list[str], ts: str, y: str, terms: list[str], weights: np.ndarray | None = None,
               known: Column | None = None, long_lags: tuple[int, ...] = LONG_LAGS) -> DataFrame:
    """The rows with a value, with the differenced value ``_w``, the shock ``_e`` and all given terms.

    ``weights`` are those of the differences (none if ``_w`` is there already). Shocks come from a regression of
    ``_w`` on its own ``long_lags``, fitted on the rows for which ``known`` holds. A term is null where its lag
    reaches before the series.
    """
    w = series_window(keys, ts)
    rows = df.filter(F.col(y).isNotNull())
    if weights is not None:
        steps = [F.lag(y, k).over(w) * float(c) if k else F.col(y) for k, c in enumerate(weights) if c]
        rows = rows.withColumn("_w", sum(steps[1:], steps[0]))
    rows = rows.withColumn("_one", F.lit(1.0)).withColumn("_time", F.row_number().over(w).cast("double"))
    values, shocks = _numbers(terms, "_w"), _numbers(terms, "_e")
    before = sorted({*values, *long_lags}) if shocks else values
    rows = rows.select("*", *_lags("_w", "_w", before, keys, ts))
    if not shocks:
        return rows.withColumn("_e", F.lit(None).cast("double"))
    first = ["_one", *(f"_w{k}" for k in long_lags)]
    sums = product_sums(rows if known is None else rows.filter(known), keys, ["_w", *first])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        coefficients, _ = least_squares(square(pdf["sums"], len(first) + 1), list(range(1, len(first) + 1)))
        return pdf[keys].assign(_long=list(coefficients[:, 1:]))

    long = map_series(sums, keys, fit, "_long array<double>")
    expected = sum((F.col("_long")[k] * F.col(c) for k, c in enumerate(first)), F.lit(0.0))
    rows = rows.join(long, keys, "left").withColumn("_e", F.col("_w") - expected)
    extra = [f"_w{k}" for k in before if k not in values]
    return rows.drop("_long", *extra).select("*", *_lags("_e", "_e", shocks, keys, ts))


def map_series(df: DataFrame, keys: list[str], function: Callable[[pd.DataFrame], pd.DataFrame], fields: str) -> DataFrame:
    """Apply a function to batches of rows; it returns the keys and the given fields."""
    ship_package(df.sparkSession)
    by_name = {f.name: f for f in df.schema.fields}
    schema = ", ".join([f"`{k}` {by_name[k].dataType.simpleString()}" for k in keys] + [fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield function(pdf)

    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------------------
# Small linear systems
# ---------------------------------------------------------------------------

def least_squares(sums: np.ndarray, use: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of column 0 on the used columns, and the sum of squared residuals, for every matrix of sums."""
    system, right = sums[:, use][:, :, use], sums[:, use, 0]
    scale = np.sqrt(np.einsum("sii->si", system))
    scale[scale == 0] = 1
    system = system / scale[:, :, None] / scale[:, None, :] + 1e-12 * np.eye(len(use))
    solved = np.linalg.solve(system, (right / scale)[..., None])[..., 0] / scale
    out = np.zeros((len(sums), sums.shape[1]))
    out[:, use] = solved
    return out, np.maximum(sums[:, 0, 0] - (solved * right).sum(axis=1), 0)


def criteria(n: np.ndarray, squares: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shock variance, AIC and BIC of a regression with ``count`` coefficients."""
    n = np.maximum(n, 1)
    variance = squares / n
    likelihood = -0.5 * n * (np.log(2 * np.pi * np.maximum(variance, 1e-300)) + 1)
    return variance, 2 * (count + 1) - 2 * likelihood, np.log(n) * (count + 1) - 2 * likelihood


def product_terms(order: Order) -> list[str]:
    """Terms of the product of the seasonal and the ordinary lag polynomials."""
    def lags(ordinary, seasonal):
        return sorted({i + order.m * j for i in range(ordinary + 1) for j in range(seasonal + 1)} - {0})
    return [*TREND[order.trend], *(f"_w{k}" for k in lags(order.p, order.P)), *(f"_e{k}" for k in lags(order.q, order.Q))]


def fit_product(sums: np.ndarray, columns: list[str], order: Order, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Coefficients and squared residuals of one series when both kinds of lag polynomials are multiplied.

    With the seasonal coefficients fixed the others solve a linear system in the same
    sums, and the other way round; both take turns until the error stops falling.
    """
    at = {c: k for k, c in enumerate(columns)} | {"_w0": 0}

    def column(kind: str, lag: int, other: np.ndarray, spacing: int) -> np.ndarray:
        """A lagged value or shock, seen through the polynomial that is fixed."""
        out = np.zeros(len(columns))
        if f"{kind}{lag}" in at:
            out[at[f"{kind}{lag}"]] = 1
        for k, c in enumerate(other, 1):
            out[at[f"{kind}{lag + k * spacing}"]] += -c if kind == "_w" else c
        return out

    sizes = {1: (order.p, order.q), order.m: (order.P, order.Q)}
    found = {s: [np.zeros(a), np.zeros(b)] for s, (a, b) in sizes.items()}
    trend, least = np.zeros(len(TREND[order.trend])), np.inf
    for k in range(2 * rounds):
        free, fixed = (1, order.m) if k % 2 == 0 else (order.m, 1)
        ar, ma = found[fixed]
        target = column("_w", 0, ar, fixed) - column("_e", 0, ma, fixed)
        design = [np.eye(len(columns))[at[t]] for t in TREND[order.trend]]
        design += [column("_w", free * i, ar, fixed) for i in range(1, sizes[free][0] + 1)]
        design += [column("_e", free * i, ma, fixed) for i in range(1, sizes[free][1] + 1)]
        basis = np.array([target, *design])
        solved, squares = least_squares((basis @ sums @ basis.T)[None], list(range(1, len(basis))))
        solved = solved[0, 1:]
        trend, rest = solved[:len(trend)], solved[len(trend):]
        found[free] = [rest[:sizes[free][0]], rest[sizes[free][0]:]]
        if k % 2 and least - squares[0] <= 1e-10 * max(squares[0], 1e-300):
            least = squares[0]
            break
        least = min(least, squares[0])
    out = np.zeros(len(columns))
    for t, c in zip(TREND[order.trend], trend):
        out[at[t]] = c
    for kind, sign, which in (("_w", -1, 0), ("_e", 1, 1)):
        short, long = np.r_[1, sign * found[1][which]], np.zeros(order.m * sizes[order.m][which] + 1)
        long[0], long[order.m::order.m] = 1, sign * found[order.m][which]
        for lag, c in enumerate(np.convolve(short, long)):
            if lag and c:
                out[at[f"{kind}{lag}"]] = sign * c
    return out, float(least)


def best_order(sums: np.ndarray, columns: list[str], start: Order, limits: tuple[int, int, int, int],
               criterion: str) -> tuple[Order, np.ndarray, float, float, float]:
    """Order with the lowest criterion, its coefficients, shock variance, AIC and BIC.

    All p and q are tried with the seasonal orders as they are, and all P and Q with the
    others as they are, until neither lowers the criterion. Every order is solved from the same sums.
    """
    at = {c: k for k, c in enumerate(columns)}
    n = sums[at["_one"], at["_one"]]
    tried: dict[Order, tuple] = {}

    def value(order: Order) -> float:
        if order not in tried:
            use = [at[t] for t in order.terms()]
            coefficients, squares = least_squares(sums[None], use)
            tried[order] = (coefficients[0], *map(float, criteria(n, squares[0], len(use))))
        return tried[order][2 if criterion == "aic" else 3]

    best = start
    while True:
        near = [replace(best, p=p, q=q) for p in range(limits[0] + 1) for q in range(limits[1] + 1)]
        near += [replace(best, P=p, Q=q) for p in range(limits[2] + 1) for q in range(limits[3] + 1)]
        better = min(near, key=value)
        if value(better) >= value(best) - 1e-9:
            return best, *tried[best]
        best = better


# ---------------------------------------------------------------------------
# Forecasts
# ---------------------------------------------------------------------------

def continue_series(coefficients: np.ndarray, columns: list[str], weights: np.ndarray, past: np.ndarray, shocks: np.ndarray,
                    time: np.ndarray, steps: int) -> np.ndarray:
    """Next values of every series when no further shock comes.

    ``past`` and ``shocks`` hold the latest values and shocks, the last one at the end;
    ``time`` is the row number of the last value. Missing early values count as zeros.
    """
    y = np.concatenate([np.nan_to_num(past), np.zeros((len(past), steps))], axis=1)
    e = np.concatenate([np.nan_to_num(shocks), np.zeros((len(past), steps))], axis=1)
    w = sum(c * np.pad(y, ((0, 0), (k, 0)))[:, :y.shape[1]] for k, c in enumerate(weights))
    parts = [(c, k) for k, c in enumerate(columns) if k]
    for s in range(steps):
        t, u = past.shape[1] + s, shocks.shape[1] + s
        now = np.zeros(len(past))
        for name, k in parts:
            if name == "_one":
                now += coefficients[:, k]
            elif name == "_time":
                now += coefficients[:, k] * (time + s + 1)
            else:
                lag, source, end = int(name[2:]), *((w, t) if name.startswith("_w") else (e, u))
                if lag <= end:
                    now += coefficients[:, k] * source[:, end - lag]
        w[:, t] = now
        y[:, t] = now - sum(c * y[:, t - k] for k, c in enumerate(weights) if k and c)
    return y[:, past.shape[1]:]


def forecast_deviation(coefficients: np.ndarray, columns: list[str], weights: np.ndarray, variance: np.ndarray, steps: int) -> np.ndarray:
    """Standard error of every step: the squared effects of a shock add up over the steps after it."""
    still = coefficients.copy()
    still[:, [k for k, c in enumerate(columns) if c in ("_one", "_time")]] = 0
    length = len(weights) + max([int(c[2:]) for c in columns if c[2:].isdigit()], default=0)
    unit = np.zeros((len(coefficients), length))
    unit[:, -1] = 1
    effect = continue_series(still, columns, weights, unit, unit, np.zeros(len(unit)), steps - 1) if steps > 1 else unit[:, :0]
    effect = np.concatenate([np.ones((len(unit), 1)), effect], axis=1)
    return np.sqrt(np.maximum(variance, 0))[:, None] * np.sqrt(np.cumsum(effect**2, axis=1))


def latest(keys: list[str], ts: str, column: str, count: int) -> Column:
    """The row's value and those of the rows before it, ``count`` in all, the row's own at the end."""
    w = series_window(keys, ts)
    return F.array(*[F.lag(column, k).over(w) for k in range(count - 1, 0, -1)], F.col(column))


def with_state(rows: DataFrame, keys: list[str], ts: str, y: str, columns: list[str], weights: np.ndarray) -> DataFrame:
    """Add the latest values ``_past`` and shocks ``_shocks`` that a forecast from the row needs."""
    values, shocks = max(_numbers(columns, "_w"), default=0), max(_numbers(columns, "_e"), default=0)
    return rows.withColumn("_past", latest(keys, ts, y, values + len(weights))).withColumn(
        "_shocks", latest(keys, ts, "_e", max(shocks, 1)))


def stacked(arrays: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(a, dtype=float) for a in arrays])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

#: Lags of the regression that gives the shocks of seasonal models.
SEASONAL_LAGS = (1, 2, 3, 4, 5, 6, 7, 8, 14, 15, 21)


def long_lags(order: Order) -> tuple[int, ...]:
    return SEASONAL_LAGS if order.P or order.Q or order.D else LONG_LAGS


def table_columns(terms: list[str]) -> list[str]:
    """Columns of a table of sums: the value to explain, a one (which counts rows) and the terms."""
    return ["_w", *dict.fromkeys(["_one", *terms])]


MODEL = ("n long, coefficients array<double>, variance double, aic double, bic double")


@dataclass
class Fitted:
    """Rows with all terms, and one model per series."""

    rows: DataFrame
    models: DataFrame
    columns: list[str]
    weights: np.ndarray

    def expected(self) -> Column:
        """What the model foretells for a row of ``rows`` from the rows before it, in original units."""
        terms = [F.col("coefficients")[k] * F.col(c) for k, c in enumerate(self.columns) if k]
        return F.col("_y") - F.col("_w") + sum(terms[1:], terms[0])


def fit(df: DataFrame, keys: list[str], ts: str, y: str, order: Order, known: Column | None = None) -> Fitted:
    """Fit one order to every series, on the rows for which ``known`` holds.

    Models have the coefficients of all terms (0 for the first column), the number of
    rows they rest on, shock variance, AIC and BIC. Series with no more complete rows than
    coefficients have no model.
    """
    terms, weights = product_terms(order), difference_weights(order.d, order.D, order.m)
    columns = table_columns(terms)
    rows = with_terms(df.withColumn("_y", F.col(y)), keys, ts, "_y", terms, weights, known, long_lags(order))
    sums = product_sums(rows if known is None else rows.filter(known), keys, columns)
    use = [columns.index(t) for t in terms]
    count = order.p + order.q + order.P + order.Q + len(TREND[order.trend])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        table = square(pdf["sums"], len(columns))
        n = table[:, 1, 1]
        if order.P or order.Q:
            solved = [fit_product(t, columns, order) for t in table]
            coefficients, squares = np.stack([c for c, _ in solved]), np.array([s for _, s in solved])
        else:
            coefficients, squares = least_squares(table, use)
        variance, aic, bic = criteria(n, squares, count)
        return pdf[keys].assign(n=n.astype(np.int64), coefficients=list(coefficients), variance=variance, aic=aic,
                                bic=bic)[n > count + 1]

    return Fitted(rows, map_series(sums, keys, solve, MODEL), columns, weights)


def ahead(fitted: Fitted, keys: list[str], ts: str, steps: int) -> DataFrame:
    """Forecasts from the end of every series with a model: ``h``, ``forecast``, ``se``, ``lower`` and ``upper`` (95 %)."""
    columns, weights = fitted.columns, fitted.weights
    last = with_state(fitted.rows, keys, ts, "_y", columns, weights).withColumn(
        "_next", F.lead(ts).over(series_window(keys, ts))).filter(F.col("_next").isNull())
    ends = last.select(*keys, ts, "_time", "_past", "_shocks").join(fitted.models, keys)

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        coefficients = stacked(pdf["coefficients"])
        path = continue_series(coefficients, columns, weights, stacked(pdf["_past"]), stacked(pdf["_shocks"]),
                               pdf["_time"].to_numpy(), steps)
        se = forecast_deviation(coefficients, columns, weights, pdf["variance"].to_numpy(), steps)
        return pdf[[*keys, ts]].assign(path=list(path), se=list(se))

    paths = map_series(ends, [*keys, ts], forecast, "path array<double>, se array<double>")
    return paths.select(*keys, F.col(ts).alias("origin"), F.posexplode(F.arrays_zip("path", "se")).alias("h", "s")).select(
        *keys, "origin", (F.col("h") + 1).alias("h"), F.col("s.path").alias("forecast"), F.col("s.se").alias("se"),
        (F.col("s.path") - 1.96 * F.col("s.se")).alias("lower"), (F.col("s.path") + 1.96 * F.col("s.se")).alias("upper"))


def search(df: DataFrame, keys: list[str], ts: str, y: str, start: Order, limits: tuple[int, int, int, int],
           criterion: str = "aic") -> Fitted:
    """Order with the lowest ``criterion`` for every series, searched from ``start`` up to ``limits`` of p, q, P and Q.

    As the shocks are estimates, ``aic`` tends to add terms to models with few moving-average terms; ``bic`` does so
    less.
    The models also hold the orders chosen: ``p``, ``q``, ``seasonal_p`` and ``seasonal_q``. All orders of a series are
    compared on the same rows. The models are stored, so that the search runs once.
    """
    widest = Order(limits[0], start.d, limits[1], limits[2], start.D, limits[3], start.m, start.trend)
    terms, weights = widest.terms(), difference_weights(start.d, start.D, start.m)
    columns = table_columns(terms)
    rows = with_terms(df.withColumn("_y", F.col(y)), keys, ts, "_y", terms, weights, None, long_lags(widest))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        table = square(pdf["sums"], len(columns))
        n = table[:, 1, 1]
        enough = n > len(columns) + 1
        found = [best_order(t, columns, start, limits, criterion) for t in table[enough]]
        orders, coefficients, variance, aic, bic = zip(*found) if found else [()] * 5
        return pdf[keys][enough].assign(
            n=n[enough].astype(np.int64), coefficients=list(coefficients), variance=variance, aic=aic, bic=bic,
            p=[o.p for o in orders], q=[o.q for o in orders], seasonal_p=[o.P for o in orders], seasonal_q=[o.Q for o in orders])

    models = map_series(product_sums(rows, keys, columns), keys, solve,
                        MODEL + ", p int, q int, seasonal_p int, seasonal_q int")
    return Fitted(rows, stored(models, "orders"), columns, weights)


def walk_forward(df: DataFrame, keys: list[str], ts: str, y: str, orders: list[Order], steps: int, test: Column,
                 origin: Column) -> DataFrame:
    """Forecasts of several orders from many origins, each refitted on all rows up to its origin.

    ``test`` marks the rows to be forecast and ``origin`` the rows from which to forecast; both may use ``_time`` (row
    number from 1) and ``_n`` (rows of the series). Shocks come from the rows before the test. All orders must
    have the same differences; seasonal lags are added to the ordinary ones. Returns per origin ``forecasts``
    (an array of ``steps`` values per order) and what followed: ``next_ts`` and ``actual``, null behind the end.
    """
    first = orders[0]
    terms = list(dict.fromkeys(t for o in orders for t in o.terms()))
    columns, weights = table_columns(terms), difference_weights(first.d, first.D, first.m)
    w = series_window(keys, ts)
    counted = df.filter(F.col(y).isNotNull()).select(*keys, ts, F.col(y).alias("_y")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    rows = with_terms(counted, keys, ts, "_y", terms, weights, ~test, max((long_lags(o) for o in orders), key=len))
    rows = with_state(with_running_sums(rows, keys, ts, columns), keys, ts, "_y", columns, weights)
    rows = rows.withColumn("actual", F.array(*[F.lead("_y", s).over(w) for s in range(1, steps + 1)])).withColumn(
        "next_ts", F.lead(ts).over(w)).filter(origin)
    uses = [[columns.index(t) for t in o.terms()] for o in orders]

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        table, past, shocks = square(pdf["sums"], len(columns)), stacked(pdf["_past"]), stacked(pdf["_shocks"])
        paths = []
        for use in uses:
            coefficients, _ = least_squares(table, use)
            with np.errstate(over="ignore", invalid="ignore"):
                path = continue_series(coefficients, columns, weights, past, shocks, pdf["_time"].to_numpy(), steps)
            path[table[:, 1, 1] <= len(use) + 1] = np.nan
            paths.append(path)
        return pdf[[*keys, ts, "next_ts", "actual"]].assign(forecasts=list(map(list, np.stack(paths, axis=1))))

    kept = rows.select(*keys, ts, "next_ts", "actual", "_time", "_past", "_shocks", "sums")
    return map_series(kept, [*keys, ts, "next_ts", "actual"], refit, "forecasts array<array<double>>")
