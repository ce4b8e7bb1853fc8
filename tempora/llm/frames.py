"""Helpers to run text kernels over DataFrames and to keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tempora.llm.text_arrays import slices
from tempora.session import run_dir, ship_package


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps read the files, so they neither repeat the work nor depend on
    the executors that did it.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, text: str, schema: str | StructType,
              function: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> DataFrame:
    """Apply a function to slices of about equal text size; it may return any number of rows."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                out = function(part)
                if out is not None and out.num_rows:
                    yield out

    return docs.mapInArrow(run, schema)


def add_text_columns(docs: DataFrame, text: str, fields: list[StructField],
                     function: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns computed from whole texts; input columns with the new names are replaced."""
    docs = docs.drop(*(f.name for f in fields if f.name != text))
    names = [f"c{i}" for i in range(len(docs.columns))]
    kept = [f for f in docs.schema.fields]
    source = names[docs.columns.index(text)]
    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, kept)]
                        + [StructField(f"r{i}", f.dataType) for i, f in enumerate(fields)])

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        new = function(part.column(source))
        return pa.RecordBatch.from_arrays([*part.columns, *new],
                                          [*names, *(f"r{i}" for i in range(len(new)))])

    out = map_texts(docs.toDF(*names), source, schema, run)
    fresh = {f.name: f"r{i}" for i, f in enumerate(fields)}
    order = [(n, fresh.pop(f.name, n)) for n, f in zip(names, kept)]
    return out.select(*(F.col(c).alias(f.name) for (_, c), f in zip(order, kept)),
                      *(F.col(c).alias(name) for name, c in fresh.items()))
