"""Connected components of a link table, computed by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.frames import kept_table


def _smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Star step: link each neighbour of a node (``both_ways``: only larger ones) to the smallest of all."""
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(least, "a").withColumn("low", F.least("a", "low"))
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            joined.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node of each linked node's component: columns ``node``, ``component``.

    Alternates two star steps until nothing changes, which takes a number of
    steps logarithmic in the component size. Neighbour lists are never gathered:
    a node with very many links is aggregated partially and joined back. Links
    with a null end and loops are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"),
                         F.col(b).alias("y")).where("x is not null and y is not null and a > b")
    edges = kept_table(edges.select("a", "b").distinct(), "links")
    summary = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == summary or not state[0]:
            break
        summary = state
        edges = kept_table(_smallest(_smallest(edges, True), False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
