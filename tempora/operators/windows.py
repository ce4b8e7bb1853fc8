"""Window operators over keyed, time-ordered series.

All windows are ``partitionBy(keys).orderBy(ts)`` so one hash exchange on the
series key and one sort serve every window of a job; frames count rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.sources.tables import stored


def series_window(keys: list[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def whole_series(keys: list[str]):
    return Window.partitionBy(*keys)


def global_rank(df: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """0-based position of every row in the order of the given columns, over the whole table.

    The rows are spread by ranges of these columns; a row's position is that in
    its part plus the number of rows in the parts before, so no task sorts all rows.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    here = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return parts.withColumn("_here", here).join(before, "_part").select(
        *df.columns, (F.col("_before") + F.col("_here")).cast("long").alias(out))


def trailing_mean(y: str, keys: list[str], ts: str, k: int) -> Column:
    """Mean of the current and k-1 previous rows; null unless all k are present."""
    f = series_window(keys, ts).rowsBetween(1 - k, 0)
    return F.when(F.count(y).over(f) == k, F.avg(y).over(f))


def trailing_std(y: str, keys: list[str], ts: str, k: int) -> Column:
    """Sample deviation of the current and k-1 previous rows; null unless all k are present."""
    f = series_window(keys, ts).rowsBetween(1 - k, 0)
    return F.when(F.count(y).over(f) == k, F.stddev_samp(y).over(f))


def previous_mean(y: str, keys: list[str], ts: str, k: int) -> Column:
    """Mean of the k rows before the current one; null unless all k are present."""
    f = series_window(keys, ts).rowsBetween(-k, -1)
    return F.when(F.count(y).over(f) == k, F.avg(y).over(f))


def forward_fill(y: str, keys: list[str], ts: str) -> Column:
    """Last non-null value at or before the row."""
    f = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(y, ignorenulls=True).over(f)


def backward_fill(y: str, keys: list[str], ts: str) -> Column:
    """First non-null value at or after the row, as a running frame on the reversed order."""
    f = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return F.last(y, ignorenulls=True).over(f)


def fill_forward_backward(df: DataFrame, keys: list[str], ts: str, y: str,
                          out: str = "filled") -> DataFrame:
    return df.withColumn(out, F.coalesce(forward_fill(y, keys, ts), backward_fill(y, keys, ts)))


def interpolate_linear(df: DataFrame, keys: list[str], ts: str, y: str,
                       forward: str = "interp_forward", both: str = "interp_both") -> DataFrame:
    """Linear interpolation in row position.

    The previous and next non-null (position, value) pairs come from running
    frames in both directions, which keeps the job linear in series length.
    After the last value both variants repeat it; before the first value only
    ``both`` takes it.
    """
    w = series_window(keys, ts)
    d = df.withColumn("_r", F.row_number().over(w))
    pt = F.when(F.col(y).isNotNull(), F.struct(F.col("_r").alias("p"), F.col(y).alias("v")))
    up = w.rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    d = (d.withColumn("_prev", F.last(pt, ignorenulls=True).over(up))
          .withColumn("_next", F.last(pt, ignorenulls=True).over(down)))
    between = (F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v"))
               * (F.col("_r") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p")))
    fwd = (F.when(F.col(y).isNotNull(), F.col(y))
           .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), between)
           .when(F.col("_prev").isNotNull(), F.col("_prev.v")))
    return (d.withColumn(forward, fwd)
             .withColumn(both, F.coalesce(F.col(forward), F.col("_next.v")))
             .drop("_r", "_prev", "_next"))


def lag_difference(y: str, keys: list[str], ts: str, k: int) -> Column:
    return F.col(y) - F.lag(y, k).over(series_window(keys, ts))


def inverse_difference(df: DataFrame, keys: list[str], ts: str, d: str, first: str,
                       k: int, out: str = "rebuilt") -> DataFrame:
    """Undo a lag-k difference.

    ``rebuilt[r] = d[r] + rebuilt[r-k]`` unrolls, within each phase
    ``(r-1) mod k``, to the phase's first observation plus a running sum of
    the differences, so no recursion is needed.
    """
    w = series_window(keys, ts)
    x = df.withColumn("_r", F.row_number().over(w)).withColumn(
        "_phase", F.pmod(F.col("_r") - 1, F.lit(k)))
    wp = Window.partitionBy(*keys, "_phase").orderBy("_r")
    running = wp.rowsBetween(Window.unboundedPreceding, 0)
    seed = F.first(F.when(F.col("_r") <= k, F.col(first)), ignorenulls=True).over(running)
    dsum = F.sum(F.when(F.col("_r") > k, F.col(d)).otherwise(F.lit(0.0))).over(running)
    return x.withColumn(out, F.when(F.col("_r") <= k, F.col(first)).otherwise(seed + dsum)).drop(
        "_r", "_phase")


def lag_pairs(df: DataFrame, keys: list[str], ts: str, y: str, max_lag: int = 8) -> DataFrame:
    """Pairs (y[t], y[t+k]) for k = 1..max_lag."""
    w = series_window(keys, ts)
    # Leads are wrapped in a struct so that a missing row (null struct) is told
    # apart from a row whose value is null.
    leads = F.array(*[F.lead(F.struct(F.col(y).alias("v")), k).over(w)
                      for k in range(1, max_lag + 1)])
    return (df.select(*keys, ts, F.col(y).alias("y_t"), leads.alias("_leads"))
              .select(*keys, ts, "y_t", F.posexplode("_leads").alias("_pos", "_next"))
              .filter(F.col("_next").isNotNull())
              .select(*keys, ts, (F.col("_pos") + 1).cast("int").alias("k"), "y_t",
                      F.col("_next.v").alias("y_tk")))


def last_n_rows(df: DataFrame, keys: list[str], ts: str, n: int, pos: str = "pos") -> DataFrame:
    """The n latest rows of each series; ``pos`` 1 is the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn(pos, F.row_number().over(w)).filter(F.col(pos) <= n)


def sliding_windows(df: DataFrame, keys: list[str], ts: str, y: str, h: int) -> DataFrame:
    """The previous h values as inputs and the current value as label."""
    w = series_window(keys, ts)
    past = F.collect_list(F.col(y)).over(w.rowsBetween(-h, -1))
    return (df.select(*keys, ts, past.alias("inputs"), F.col(y).alias("label"),
                      F.row_number().over(w).alias("_r"))
              .filter(F.col("_r") > h).drop("_r"))


def multivariate_windows(df: DataFrame, keys: list[str], ts: str, features: list[str],
                         target: str, history: int = 4, step: int = 1,
                         offset: int = 0, horizon: int | None = None) -> DataFrame:
    """Samples of ``history`` past rows of all features and a later target value.

    A sample ends at row i; its history is rows i-history+1..i (thinned by
    ``step``) and its label is ``target`` at row i+1+offset or, with ``horizon``,
    the array of that many values from there on. Feature rows are arrays, so nulls
    inside them are kept.
    """
    w = series_window(keys, ts)
    row = F.array(*[F.col(c).cast("double") for c in features])
    frame = w.rowsBetween(1 - history, 0)
    hist = F.collect_list(row).over(frame)
    if step > 1:
        hist = F.filter(hist, lambda x, i: (F.lit(history - 1) - i) % step == 0)
    value = F.struct(F.col(target).cast("double").alias("v"))
    if horizon is None:
        label = F.lead(value, 1 + offset).over(w)
    else:
        ahead = F.collect_list(value).over(w.rowsBetween(1 + offset, offset + horizon))
        label = F.when(F.size(ahead) == horizon, F.struct(F.transform(ahead, lambda x: x["v"]).alias("v")))
    return (df.select(*keys, F.col(ts).alias("end_date"), hist.alias("history"),
                      label.alias("_label"), F.row_number().over(w).alias("_r"))
              .filter((F.col("_r") >= history) & F.col("_label").isNotNull())
              .select(*keys, "end_date", "history", F.col("_label.v").alias("label")))
