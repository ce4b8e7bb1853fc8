"""Keeping the rows of listed series only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to_keys(df: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys stand on the list, once each, however often they are listed.

    A hash of the whole key joins along. Where the list comes from a filtered table and the rows from a large
    scan, Spark tests that hash against a Bloom filter of the list while it reads, so that
    most rows of other series are never shuffled. Rows with a null key match nothing.
    """
    whole = F.xxhash64(*keys)
    return df.withColumn("_key", whole).join(
        listed.select(*keys).withColumn("_key", whole), [*keys, "_key"], "left_semi").select(*df.columns)
