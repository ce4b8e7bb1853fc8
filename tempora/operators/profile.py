"""Profiling: summaries, distributions and missing-value structure.

Everything is expressed as Spark aggregates so partial aggregation runs on
the map side; only the tiny per-group results are joined back (Spark picks a
broadcast join from their measured size).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.columns import is_missing
from tempora.operators.attach import with_group_values
from tempora.sources.tables import stored

FLOATING = (T.FloatType, T.DoubleType)


def describe(df: DataFrame, keys: list[str], y: str) -> DataFrame:
    """count, mean, sample sd, min, quartiles and max of non-null values per group."""
    return df.groupBy(*keys).agg(
        F.count(y).alias("count"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("sd"),
        F.min(y).alias("min"),
        F.percentile(y, 0.25).alias("p25"),
        F.percentile(y, 0.5).alias("p50"),
        F.percentile(y, 0.75).alias("p75"),
        F.max(y).alias("max"),
    )


def box_stats(df: DataFrame, keys: list[str], y: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per group.

    Quartiles come from ``exact_quantiles``, so a group holding most of the
    rows never has to fit in one task.
    """
    vals = df.filter(F.col(y).isNotNull())
    q = exact_quantiles(vals, keys, y, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = (q.withColumn("_lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1")))
          .withColumn("_hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1"))))
    q = stored(q, "quartiles")
    joined = with_group_values(vals, q.select(*keys, "_lo", "_hi"), keys)
    fences = joined.groupBy(*keys).agg(
        F.min(F.when(F.col(y) >= F.col("_lo"), F.col(y))).alias("lower_whisker"),
        F.max(F.when(F.col(y) <= F.col("_hi"), F.col(y))).alias("upper_whisker"),
        F.count_if((F.col(y) < F.col("_lo")) | (F.col(y) > F.col("_hi"))).alias("n_outliers"),
    )
    return q.drop("_lo", "_hi").join(fences, keys).select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def histogram(df: DataFrame, keys: list[str], y: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over each group's range; the maximum falls in the last bin."""
    vals = df.filter(F.col(y).isNotNull())
    rng = stored(vals.groupBy(*keys).agg(F.min(y).alias("_lo"), F.max(y).alias("_hi")), "ranges")
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor(F.try_divide(F.col(y) - F.col("_lo"), width)) + 1, F.lit(bins))).cast("int")
    counts = with_group_values(vals, rng, keys).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, [*keys, "bin"], "left")
                 .select(*keys, F.col("bin").cast("int").alias("bin"),
                         (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                         (F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def kernel_density(df: DataFrame, keys: list[str], y: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth sd * n^(-1/5).

    Group statistics (n, deviation, range) come from one aggregate. Then
    every partition adds up its own values' kernel contributions on the
    fixed grid with NumPy (``mapInPandas``), emitting one partial sum per
    (group, grid point); a final sum merges the partials. No group is ever
    gathered into one task, so a group holding most of the rows is fine.
    """
    from tempora.session import ship_package

    ship_package(df.sparkSession)
    vals = df.filter(F.col(y).isNotNull()).select(*keys, F.col(y).cast("double").alias("_v"))
    st = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    st = st.withColumn("bandwidth", F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2)).filter(
        F.col("bandwidth").isNotNull() & (F.col("bandwidth") > 0))
    st = stored(st, "bandwidths")
    joined = with_group_values(vals, st.select(*keys, "_lo", "_hi", "bandwidth"), keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("g", T.IntegerType()),
                                        T.StructField("_s", T.DoubleType())])

    def partial(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for kv, grp in pdf.groupby(keys, sort=False, dropna=False):
                kv = kv if isinstance(kv, tuple) else (kv,)
                lo, hi, h = grp["_lo"].iloc[0], grp["_hi"].iloc[0], grp["bandwidth"].iloc[0]
                grid = np.linspace(lo, hi, points)
                v = grp["_v"].to_numpy()
                acc = np.zeros(points)
                for s in range(0, len(v), 4096):
                    z = (grid[None, :] - v[s:s + 4096, None]) / h
                    acc += np.exp(-0.5 * z * z).sum(axis=0)
                out = pd.DataFrame({"g": np.arange(points, dtype=np.int32), "_s": acc})
                for k, val in zip(keys, kv):
                    out[k] = val
                yield out[[f.name for f in schema.fields]]

    sums = joined.mapInPandas(partial, schema).groupBy(*keys, "g").agg(F.sum("_s").alias("_s"))
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    x = F.when(F.col("g") == points - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("g") * step)
    return sums.join(st, keys).select(
        *keys, F.col("g").cast("int").alias("g"), x.alias("x"), "bandwidth",
        (F.col("_s") / (F.col("_n") * F.col("bandwidth") * math.sqrt(2 * math.pi))).alias("density"))


# Rational approximation of the inverse standard normal CDF (Acklam), relative
# error about 1e-9. Coefficients of the central and tail rational functions.
_ACKLAM_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
             1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_ACKLAM_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
             6.680131188771972e+01, -1.328068155288572e+01]
_ACKLAM_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_ACKLAM_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
             3.754408661907416e+00]
_P_LOW = 0.02425


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def inverse_normal(p: Column) -> Column:
    """Inverse standard normal CDF as a native expression."""
    q = p - 0.5
    r = q * q
    central = _horner(_ACKLAM_A, r) * q / (_horner(_ACKLAM_B, r) * r + 1)
    ql = F.sqrt(-2 * F.log(p))
    low = _horner(_ACKLAM_C, ql) / (_horner(_ACKLAM_D, ql) * ql + 1)
    qu = F.sqrt(-2 * F.log(1 - p))
    high = -_horner(_ACKLAM_C, qu) / (_horner(_ACKLAM_D, qu) * qu + 1)
    return F.when(p < _P_LOW, low).when(p > 1 - _P_LOW, high).otherwise(central)


def normal_positions(df: DataFrame, keys: list[str], y: str) -> DataFrame:
    """Each group's values in order (``i``, ``value``) with Filliben's normal order-statistic medians."""
    vals = df.filter(F.col(y).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(y))
    d = (vals.withColumn("i", F.row_number().over(w))
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
             .filter(F.col("_n") >= 2))
    n = F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("i") == F.col("_n"), mn)
          .when(F.col("i") == 1, 1 - mn)
          .otherwise((F.col("i") - 0.3175) / (n + 0.365)))
    return d.select(*keys, F.col("i").cast("int").alias("i"), inverse_normal(m).alias("theoretical"),
                    F.col(y).alias("value"))


def normal_quantiles(df: DataFrame, keys: list[str], y: str) -> DataFrame:
    """Sorted values against normal order-statistic medians, with a fitted line."""
    d = normal_positions(df, keys, y)
    fit = d.groupBy(*keys).agg(
        F.regr_slope("value", "theoretical").alias("slope"),
        F.regr_intercept("value", "theoretical").alias("intercept"),
        F.corr("value", "theoretical").alias("r"))
    return d.join(fit, keys)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct non-missing values, missing cells and missing fraction per column."""
    fields = [f for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        floating = isinstance(f.dataType, FLOATING)
        miss = is_missing(F.col(f.name), floating)
        aggs.append(F.count_distinct(F.when(~miss, F.col(f.name))).alias(f"d{i}"))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    row = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").alias("n_distinct"),
                 F.col(f"m{i}").alias("n_missing"))
        for i, f in enumerate(fields)])).alias("c")
    return row.select("_rows", rows).select(
        F.lit(table_name).alias("table_name"), "c.column_name",
        F.col("c.n_distinct").cast("long").alias("n_distinct"),
        F.col("c.n_missing").cast("long").alias("n_missing"),
        F.bround(F.try_divide(F.col("c.n_missing").cast("double"), F.col("_rows")), 2)
        .alias("missing_frac"))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of missing-value indicators for each pair of columns.

    One pass computes every pairwise correlation and each indicator's range;
    columns whose indicator never varies are left out.
    """
    fields = [f for f in df.schema.fields]
    names = sorted(f.name for f in fields)
    by_name = {f.name: f for f in fields}
    ind = {n: is_missing(F.col(n), isinstance(by_name[n].dataType, FLOATING)).cast("double")
           for n in names}
    aggs = []
    for n in names:
        aggs.append(F.min(ind[n]).alias(f"lo_{n}"))
        aggs.append(F.max(ind[n]).alias(f"hi_{n}"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    for j, (a, b) in enumerate(pairs):
        aggs.append(F.try_divide(F.covar_pop(ind[a], ind[b]),
                                 F.stddev_pop(ind[a]) * F.stddev_pop(ind[b])).alias(f"c{j}"))
    row = df.agg(*aggs)
    varies = {n: F.col(f"lo_{n}") != F.col(f"hi_{n}") for n in names}
    out = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{j}").alias("corr"),
                 (varies[a] & varies[b]).alias("keep"))
        for j, (a, b) in enumerate(pairs)])).alias("p")
    return row.select(out).filter(F.col("p.keep")).select("p.col_a", "p.col_b", "p.corr")


TYPE_CLASSES = {
    "Float": (T.FloatType, T.DoubleType),
    "Integer": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "Date": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "String": (T.StringType,),
}


def type_class(dt: T.DataType) -> str:
    for name, classes in TYPE_CLASSES.items():
        if isinstance(dt, classes):
            return name
    return "Other"


def dataset_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Columns, rows, distinct first-column values and columns of each broad type."""
    classes = [type_class(f.dataType) for f in df.schema.fields]
    first = df.columns[0]
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(first).alias("n_distinct_first")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.col("n_rows").cast("long"), F.col("n_distinct_first").cast("long"),
        *[F.lit(classes.count(c)).cast("int").alias(f"n_{c.lower()}")
          for c in ["Float", "Integer", "Date", "String", "Other"]])


def value_counts(df: DataFrame, attribute: str) -> DataFrame:
    """Count, share and rank of each non-null value of one column."""
    vals = df.filter(F.col(attribute).isNotNull()).groupBy(
        F.col(attribute).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(attribute)))
    rank = F.row_number().over(Window.partitionBy(F.lit(attribute)).orderBy(
        F.col("count").desc(), F.col("value").asc()))
    return vals.select(F.lit(attribute).alias("attribute"), "value", F.col("count").cast("long"),
                       (F.col("count") / total).alias("share"), rank.cast("int").alias("rank"))


def exact_quantiles(df: DataFrame, keys: list[str], y: str, probs: list[float], buckets: int = 4096) -> DataFrame:
    """Exact quantiles (linear interpolation at q*(n-1)) for groups of any size.

    Each wanted order statistic keeps an interval of values known to contain it.
    A round counts the interval's values in equal-width buckets, with partial
    aggregation before the shuffle, and goes on with the bucket that holds the
    wanted rank, until the interval is a single value. No task ever holds a whole
    group or all copies of a value. ``df`` is read once per round, so pass a stored
    table. Returns the keys, ``n`` and one column ``q<i>`` per probability; values
    beyond half the largest double count as that.
    """
    top = sys.float_info.max / 2
    vals = df.filter(F.col(y).isNotNull()).select(
        *keys, F.greatest(F.least(F.col(y).cast("double"), F.lit(top)), F.lit(-top)).alias("_v"))
    ranks = []
    for i, q in enumerate(probs):
        at = F.lit(float(q)) * (F.col("n") - 1)
        for side in (0, 1):
            ranks.append(F.struct(
                F.lit(i).alias("qi"), F.lit(side).alias("side"), (at - F.floor(at)).alias("frac"),
                F.least(F.floor(at) + side, F.col("n") - 1).cast("long").alias("k")))
    target = [*keys, "qi", "side"]
    targets = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).select(
        *keys, "n", "_lo", "_hi", F.lit(0).cast("long").alias("_below"), F.explode(F.array(*ranks)).alias("t")).select(
        *target[:-2], "t.*", "n", "_lo", "_hi", "_below")
    done = None
    while True:
        targets = stored(targets, "quantile_intervals")
        settled = targets.where("_lo = _hi")
        done = settled if done is None else done.unionByName(settled)
        rest = targets.where("_lo < _hi")
        if rest.isEmpty():
            break
        # order statistics of a group often share an interval, whose values are then counted once
        spans = rest.select(*keys, F.col("_lo").alias("_from"), F.col("_hi").alias("_to")).distinct()
        inside = with_group_values(vals, spans, keys).where("_v between _from and _to")
        bucket = F.floor((F.col("_v") - F.col("_from")) / (F.col("_to") - F.col("_from")) * buckets)
        span = [*keys, "_from", "_to"]
        counts = inside.groupBy(*span, F.least(bucket, F.lit(buckets - 1)).alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        before = Window.partitionBy(*span).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        targets = counts.join(rest.withColumnsRenamed({"_lo": "_from", "_hi": "_to"}), span).where(
            "k >= _below + _before and k < _below + _before + _c").select(
            *target, "frac", "k", "n", "_lo", "_hi", (F.col("_below") + F.col("_before")).alias("_below"))

    def value(i: int, side: int) -> Column:
        return F.max(F.when((F.col("qi") == i) & (F.col("side") == side), F.col("_lo")))

    return done.groupBy(*keys).agg(F.first("n").alias("n"), *[
        (value(i, 0) + F.max(F.when(F.col("qi") == i, F.col("frac"))) * (value(i, 1) - value(i, 0))).alias(f"q{i}")
        for i in range(len(probs))])
