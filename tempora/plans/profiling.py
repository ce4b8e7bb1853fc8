"""Whole-table profiles of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tempora.operators import profile as pr
from tempora.sources.tables import read_table

LONG_TABLES = ["fuel_sales", "coin_prices", "produce_prices", "polls"]
ALL_TABLES = ["fuel_sales", "page_views", "page_keys", "coin_prices", "produce_prices", "polls",
              "heart_signals", "variable_catalog"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [pr.column_profile(read_table(spark, data_dir, t), t) for t in LONG_TABLES]
    return reduce(DataFrame.unionByName, parts)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [pr.dataset_summary(read_table(spark, data_dir, t), t) for t in ALL_TABLES]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements of the results of the jobs above, used by the tests.

# First column of each summarised table.
FIRST_COLUMNS = {"fuel_sales": "rec_id", "page_views": "page", "page_keys": "page",
                 "coin_prices": "coin", "produce_prices": "row_id", "polls": "poll_id",
                 "heart_signals": "signal_id", "variable_catalog": "var_id"}

DATASET_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns,
       (SELECT count(*) FROM {t}) AS n_rows, (SELECT count(DISTINCT {c}) FROM {t}) AS n_distinct_first,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}'
             AND data_type IN ('DOUBLE', 'FLOAT')) AS INTEGER) AS n_float,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}'
             AND data_type IN ('BIGINT', 'INTEGER')) AS INTEGER) AS n_integer,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}'
             AND data_type IN ('DATE', 'TIMESTAMP')) AS INTEGER) AS n_date,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}'
             AND data_type = 'VARCHAR') AS INTEGER) AS n_string,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}'
             AND data_type NOT IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'DATE', 'TIMESTAMP', 'VARCHAR'))
            AS INTEGER) AS n_other"""
    for t, c in FIRST_COLUMNS.items())

# Columns of the profiled tables; True marks floating columns (NaN counts as missing).
PROFILED_COLUMNS = {
    "fuel_sales": [("rec_id", False), ("system", False), ("sale_date", False), ("district", False),
                   ("product", False), ("month", False), ("prod_sales", True), ("prod_stock", True),
                   ("loaded_at", False)],
    "coin_prices": [("coin", False), ("price_date", False), ("close", True), ("volume", True),
                    ("market_cap", True)],
    "produce_prices": [("row_id", False), ("obs_date", False), ("average_price", True),
                       ("total_volume", True), ("plu_4046", True), ("plu_4225", True),
                       ("plu_4770", True), ("total_bags", True), ("small_bags", True),
                       ("large_bags", True), ("xlarge_bags", True), ("type", False),
                       ("year", False), ("region", False)],
    "polls": [("poll_id", False), ("forecast_type", False), ("createddate", False),
              ("forecastdate", False), ("state", False), ("pollster", False),
              ("samplesize", True), ("rawpoll_a", True), ("rawpoll_b", True)],
}


def _missing(col: str, floating: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if floating else f"({col} IS NULL)"


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(DISTINCT CASE WHEN NOT {_missing(c, fl)} THEN {c} END) AS n_distinct,
       count(*) FILTER (WHERE {_missing(c, fl)}) AS n_missing,
       round_even(count(*) FILTER (WHERE {_missing(c, fl)}) / count(*), 2) AS missing_frac
FROM {t}"""
    for t, cols in PROFILED_COLUMNS.items() for c, fl in cols)
