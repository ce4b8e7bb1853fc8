"""Poll shares per state: daily standings, and Gaussian-process trends against days to the election."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import gaussian_process as gp
from tempora.operators.attach import with_scalars
from tempora.sources.tables import read_table

ELECTION_DAY = "2016-11-08"
#: Polls with a share of 0 or 100 % have no sampling noise by the formula; no poll is exact.
LEAST_NOISE = 1e-12


def poll_points(spark: SparkSession, data_dir: str, forecast_type: str = "polls-only") -> DataFrame:
    """x = days to the election, y = centred share, noise = (dy / y)^2; y = 0 rows dropped."""
    polls = read_table(spark, data_dir, "polls").filter(
        (F.col("forecast_type") == forecast_type) & F.col("samplesize").isNotNull())
    p = F.col("rawpoll_a") / 100.0
    d = (polls.select("state", F.date_diff(F.col("createddate"), F.lit(ELECTION_DAY).cast("date"))
                      .cast("double").alias("x"), p.alias("p"), "samplesize")
              .withColumn("_m", F.avg("p").over(Window.partitionBy("state")))
              .withColumn("y", F.col("p") - F.col("_m"))
              .withColumn("_dy", F.col("p") * (1 - F.col("p")) / F.col("samplesize"))
              .filter(F.col("y") != 0)
              .withColumn("noise", F.greatest(F.pow(F.try_divide(F.col("_dy"), F.col("y")), 2), F.lit(LEAST_NOISE))))
    return d.select("state", "x", "y", "noise", "_m")


def poll_gp_trend(spark: SparkSession, data_dir: str, length: float = 10.0,
                  signal_var: float = 1.0, points: int = 1000) -> DataFrame:
    d = poll_points(spark, data_dir)
    merged = gp.merge_same_inputs(d, ["state"], "x", "y", "noise")
    centre = d.groupBy("state").agg(F.first("_m").alias("centre"),
                                    F.count(F.lit(1)).cast("double").alias("n_polls"))
    merged = merged.join(centre, "state")
    grid = np.linspace(-250.0, 0.0, points)
    out = gp.gp_grid(merged, ["state"], "x", "y", "noise", grid, length, signal_var,
                     ["centre", "n_polls"])
    level = F.col("mean") + F.col("centre")
    return out.select("state", "grid_id", "x", (100 * level).alias("mean_pct"),
                      (100 * (level - 1.96 * F.col("sd"))).alias("lower_pct"),
                      (100 * (level + 1.96 * F.col("sd"))).alias("upper_pct"),
                      F.col("n_polls").cast("long").alias("n_polls"))


def poll_gp_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    d = poll_points(spark, data_dir)
    merged = gp.merge_same_inputs(d, ["state"], "x", "y", "noise")
    return gp.gp_tune(merged, ["state"], "x", "y", "noise")


def poll_standings(spark: SparkSession, data_dir: str, forecast_type: str = "polls-only") -> DataFrame:
    """Mean shares per state and day, every pollster counting with its latest poll there.

    From a state's first poll to the last day of any. Each poll changes the sums of
    its state by the difference to the pollster's poll before it, so a running sum
    over the days gives the standings, and no poll is repeated for the days it holds.
    """
    polls = read_table(spark, data_dir, "polls").where(
        (F.col("forecast_type") == forecast_type) & F.col("createddate").isNotNull())
    latest = polls.groupBy("state", F.regexp_replace("pollster", r"(?U)^\s+|\s+$", "").alias("pollster"),
                           F.col("createddate").alias("day")).agg(
        F.max_by(F.struct("rawpoll_a", "rawpoll_b"), "poll_id").alias("poll"))
    before = F.lag("poll").over(Window.partitionBy("state", "pollster").orderBy("day"))
    changes = latest.withColumn("before", before).groupBy("state", "day").agg(
        F.count_if(F.col("before").isNull()).alias("joined"),
        *[F.sum(F.col(f"poll.rawpoll_{c}") - F.coalesce(f"before.rawpoll_{c}", F.lit(0.0))).alias(c) for c in "ab"])
    days = with_scalars(changes.groupBy("state").agg(F.min("day").alias("first")), polls.agg(
        F.max("createddate").alias("last"))).select("state", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("state").orderBy("day")
    sums = days.join(changes, ["state", "day"], "left").select(
        "state", "day", *[F.sum(c).over(so_far).alias(c) for c in ("joined", "a", "b")])
    share_a, share_b = F.col("a") / F.col("joined"), F.col("b") / F.col("joined")
    return sums.select("state", "day", F.col("joined").alias("n_pollsters"), share_a.alias("share_a"),
                       share_b.alias("share_b"), (share_a - share_b).alias("lead"))


# DuckDB statement of the result of poll_standings, used by the tests
POLL_STANDINGS_SQL = """
WITH p AS (SELECT state, regexp_replace(pollster, '^\\s+|\\s+$', '', 'g') AS pollster, createddate, poll_id, rawpoll_a, rawpoll_b
           FROM polls WHERE forecast_type = 'polls-only'),
d AS (SELECT state, CAST(unnest(generate_series(min(createddate), (SELECT max(createddate) FROM p), INTERVAL 1 DAY)) AS DATE) AS day
      FROM p GROUP BY state),
c AS (SELECT d.state, d.day, p.rawpoll_a, p.rawpoll_b,
             row_number() OVER (PARTITION BY d.state, d.day, pollster ORDER BY createddate DESC, poll_id DESC) AS rn
      FROM d JOIN p ON p.state = d.state AND p.createddate <= d.day)
SELECT state, day, count(*) AS n_pollsters, avg(rawpoll_a) AS share_a, avg(rawpoll_b) AS share_b,
       avg(rawpoll_a) - avg(rawpoll_b) AS lead
FROM c WHERE rn = 1 GROUP BY state, day"""
