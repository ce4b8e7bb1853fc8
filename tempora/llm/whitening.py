"""Whitening of embeddings from exact cross-products of bit planes.

Entries are whole numbers. For a slice of rows each dimension is shifted to start at zero
and split into bit planes, packed across rows into 64-bit words. The cross-product of two dimensions is the sum
of the number of common ones of every pair of their planes, weighted by both bits' values. Shifts are
undone, slices added up and means taken out in whole numbers; only then does the
covariance become floating-point and its eigenvectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.vectors import padded, table_of, usable, whole
from tempora.session import ship_package


def bit_planes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed planes of non-negative columns, with the dimension and the bit of each; empty planes are left out."""
    columns = np.ascontiguousarray(table.T)
    bits = [int(c.max()).bit_length() for c in columns]
    planes, dimensions, places = [], [], []
    for bit in range(max(bits, default=0)):
        used = np.flatnonzero(np.array(bits) > bit)
        packed = np.packbits(((columns[used] >> bit) & 1).astype(np.uint8), axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
        planes.append(packed.view(np.uint64))
        dimensions.append(used)
        places.append(np.full(len(used), bit))
    if not planes:
        return np.zeros((0, 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    dimension, place = np.concatenate(dimensions), np.concatenate(places)
    order = np.argsort(dimension, kind="stable")
    return np.concatenate(planes)[order], dimension[order], place[order]


def cross_products(table: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of every two columns, exact; column 0 stands for a one in every row."""
    n, size = table.shape
    shift = table.min(axis=0)
    planes, dimension, place = bit_planes(table - shift)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for k in range(len(planes)):
        common[k, k:] = common[k:, k] = np.bitwise_count(planes[k:] & planes[k]).sum(axis=1, dtype=np.int64)
    kind = np.int64 if 2 * int(place.max(initial=0)) + 2 + n.bit_length() < 63 else object
    value = np.array([1 << int(p) for p in place], kind)
    out = np.zeros((size + 1, size + 1), object)
    if len(planes):
        used, first = np.unique(dimension, return_index=True)
        sums = np.add.reduceat(np.diag(common) * value, first)
        products = np.add.reduceat(np.add.reduceat(common * value[:, None] * value, first, axis=0), first, axis=1)
        out[np.ix_(used + 1, used + 1)] = products.astype(object)
        out[0, used + 1] = out[used + 1, 0] = sums.astype(object)
    out[0, 0] = n
    # moving the origin back: (u + s)(v + t) = uv + sv + tu + st
    back = np.concatenate([[0], shift]).astype(object)
    ones = out[0].copy()
    return out + np.outer(back, ones) + np.outer(ones, back) + n * np.outer(back, back)


def moments(vectors: DataFrame, vector: str, size: int) -> np.ndarray:
    """Cross-products of all rows, from one small table a task; column 0 stands for a one in every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = cross_products(table_of(batch.column(0), size))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))],
                ["i", "j", "value"])

    parts = vectors.select(vector).mapInArrow(run, "i int, j int, value decimal(38,0)")
    out = np.zeros((size + 1, size + 1), object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = int(value)
    return out


@dataclass
class Whitener:
    """Number and sums of the fitted vectors, projection, share of variance, and deviation from the identity."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, table: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """Squared deviation (times n squared) and whitened components of every row."""
        furthest = max(self.n * int(np.abs(table).max(initial=0)), int(np.abs(self.sums).max(initial=0)))
        kind = np.int64 if 4 * furthest**2 * max(table.shape[1], 1) < 1 << 63 else object
        off = table.astype(kind) * self.n - self.sums.astype(kind)
        squares = (off**2).sum(axis=1).tolist()
        return ([s if s < 1 << 63 else None for s in squares],
                off.astype(np.float64) / max(self.n, 1) @ self.projection)


def whitener(products: np.ndarray, components: int) -> Whitener:
    """The projection on the eigenvectors of the covariance with the largest eigenvalues, each scaled to variance 1."""
    n, sums = int(products[0, 0]), products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / max(n, 1) ** 2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, vectors = values[order], vectors[:, order]
    varies = values > max(values.max(initial=0), 0) * len(covariance) * np.finfo(float).eps
    projection = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0)
    identity = projection.T @ covariance @ projection - np.diag(varies.astype(float))
    total = np.trace(covariance)
    return Whitener(n, sums, projection, np.where(varies, values, 0) / (total if total > 0 else 1), float(np.abs(identity).max(initial=0)))


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Entries are taken times ``scale`` and rounded down; the covariance is that of the distinct vectors, ``n`` of them.
    ``deviation`` is the squared distance from their mean, times n squared, exact; null if it does not fit a long.
    ``explained`` is the component's share of all variance; ``identity_error`` the largest difference between the
    covariance of the whitened vectors and the identity. A direction without variance gives 0 for all rows.
    Null vectors and those with null or non-finite entries are left out. Shorter vectors count as having zeros
    behind them. Repeated rows and rows without an id are returned like all others.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), whole(vector, scale).alias("v"))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    rows = rows.withColumn("v", padded("v", size))
    fitted = whitener(moments(rows.select("v").distinct(), "v", size), components)
    count = fitted.projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, whitened = fitted.project(table_of(batch.column(1), size))
            again = pa.array(np.repeat(np.arange(batch.num_rows), count))
            rows_out = batch.num_rows * count
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(again), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(np.full(rows_out, fitted.n)), pa.array(deviation, pa.int64()).take(again), pa.array(whitened.ravel()),
                 pa.array(np.tile(fitted.explained, batch.num_rows)), pa.array(np.full(rows_out, fitted.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
                           "whitened double, explained double, identity_error double")
