"""Readers for the input tables, with declared schemas.

Declaring the schema keeps a scan from sampling files to infer types and
makes a delivery with a changed layout fail at read time instead of
silently producing different columns.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import run_dir

FUEL_SALES_SCHEMA = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("system", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("district", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("prod_sales", T.DoubleType()),
    T.StructField("prod_stock", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

COIN_PRICES_SCHEMA = T.StructType([
    T.StructField("coin", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("close", T.FloatType()),
    T.StructField("volume", T.FloatType()),
    T.StructField("market_cap", T.FloatType()),
])

PRODUCE_MEASURES = ["average_price", "total_volume", "plu_4046", "plu_4225", "plu_4770",
                    "total_bags", "small_bags", "large_bags", "xlarge_bags"]

PRODUCE_PRICES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("obs_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRODUCE_MEASURES]
    + [T.StructField("type", T.StringType()), T.StructField("year", T.IntegerType()),
       T.StructField("region", T.StringType())])

POLLS_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("forecast_type", T.StringType()),
    T.StructField("createddate", T.DateType()),
    T.StructField("forecastdate", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("pollster", T.StringType()),
    T.StructField("samplesize", T.DoubleType()),
    T.StructField("rawpoll_a", T.DoubleType()),
    T.StructField("rawpoll_b", T.DoubleType()),
])

HEART_SIGNALS_SCHEMA = T.StructType([
    T.StructField("signal_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
])

VARIABLE_CATALOG_SCHEMA = T.StructType([
    T.StructField("var_id", T.LongType()),
    T.StructField("var_group", T.StringType()),
    T.StructField("var_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("impute", T.StringType()),
    T.StructField("predictive", T.BooleanType()),
    T.StructField("modelled", T.BooleanType()),
])

PAGE_KEYS_SCHEMA = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("id", T.StringType()),
])

SCHEMAS = {
    "fuel_sales": FUEL_SALES_SCHEMA,
    "coin_prices": COIN_PRICES_SCHEMA,
    "produce_prices": PRODUCE_PRICES_SCHEMA,
    "polls": POLLS_SCHEMA,
    "heart_signals": HEART_SIGNALS_SCHEMA,
    "variable_catalog": VARIABLE_CATALOG_SCHEMA,
    "page_keys": PAGE_KEYS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; known tables get their declared schema.

    The wide page-view panel has one column per day, so its width follows
    the data and it is read with the file's own schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             date_format: str | None = None) -> DataFrame:
    """Read CSV files with a header; a declared schema is preferred to inference."""
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


#: Reads text as it was written: quotes are doubled, values may hold line breaks and outer spaces.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": r"\N"}


def folder_name(path: Column, segment: int) -> Column:
    """Name of one folder in a file's path (a URI); of a ``key=value`` folder, the value."""
    def decode(c: Column) -> Column:
        return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))

    name = decode(F.element_at(F.split(path, "/"), F.lit(segment)))
    value = F.regexp_replace(name, "^[^=]*=", "")
    return (F.when(value == "__HIVE_DEFAULT_PARTITION__", F.lit(""))
            .when(name.contains("="), decode(value)).otherwise(name))


def scan_csv_tree(spark: SparkSession, root: str, schema: T.StructType,
                  tag_column: str = "system", segment: int = -2) -> DataFrame:
    """Read every ``.csv`` below ``root`` into one table, matching columns by name.

    The files' header lines name their columns, in any order; a column that a
    file lacks is null in its rows, one that ``schema`` lacks is left out. A first
    pass finds each file's header; files with the same header are then read
    together. ``segment`` indexes the '/'-separated file path (``-2`` is the
    folder holding the file), which is how deliveries name their source network.
    """
    lines = spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv").where(
        "_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("at"))
    layouts = lines.groupBy("path").agg(F.min_by("value", "at").alias("header")).groupBy("header").agg(
        F.collect_list("path").alias("files")).collect()
    out = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(tag_column, T.StringType())]))
    for layout in layouts:
        names = next(csv.reader([layout["header"].strip("\r\ufeff")]))
        raw = spark.read.options(**CSV_TEXT).schema(
            T.StructType([T.StructField(n, T.StringType()) for n in names])).csv([unquote(f) for f in layout["files"]])
        cells = [F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType)
                 for f in schema.fields]
        out = out.unionByName(raw.select(*[c.alias(f.name) for c, f in zip(cells, schema.fields)],
                                         folder_name(F.col("_metadata.file_path"), segment).alias(tag_column)))
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a result table (Parquet by default, CSV with a header on request).

    By default the write fails when ``path`` exists, so existing data is
    never replaced; ``mode="append"`` adds to a table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Write a result table and return it read back with the written schema.

    Reading with the schema of the written DataFrame keeps partition columns
    at their declared types (partition discovery would otherwise guess them),
    and the returned DataFrame starts from the stored table, not from the
    lineage that produced it.
    """
    schema = df.schema
    write_table(df, path, fmt, partition_by)
    reader = df.sparkSession.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path).select(*df.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder; later steps read it instead of repeating its work."""
    return write_and_read(df, f"{run_dir(df.sparkSession, name)}/table")
