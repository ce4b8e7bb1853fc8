"""Text-quality classifier: a factorisation machine over hashed words and structure statistics.

Every word and every statistic has a weight and a short vector; all pairwise
interactions are scored in linear time, as half the difference between the square
of the sum and the sum of the squares of the weighted vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tempora.llm import text_arrays as ta
from tempora.llm.frames import add_text_columns, map_texts

BUCKETS = 1 << 15
FACTORS = 8
#: The machine is fitted on at most about so many labelled documents.
SAMPLE = 4000
STEPS, RATE, DECAY = 40, 0.08, 1e-4
MARKS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#*$%&<>@=~^", b".,;:", b"\n")
N_STATISTICS = len(MARKS) + 5


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts in a row, their offsets by text, and each text's statistics."""
    data, at = ta.utf8(column)
    n = len(at) - 1
    starts, ends, rows = ta.runs(data, at, ta.NON_SPACE)
    hashes = ta.run_hashes(data, starts, ends, ta.LOWER)
    words = np.bincount(rows, minlength=n)
    size = np.maximum(np.diff(at), 1)
    same = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    again = np.bincount(rows[1:][same], minlength=n)
    repeated = np.bincount(rows[ta.repeated(hashes ^ ta.row_salts(n)[rows])[0]], minlength=n)
    table = np.zeros((n, N_STATISTICS), np.float32)
    for k, marks in enumerate(MARKS):
        member = np.zeros(256, bool)
        member[list(marks)] = True
        table[:, k] = np.sqrt(ta.row_sums(member[data], at) / size)
    some = np.maximum(words, 1)
    table[:, -5:] = np.stack([np.log1p(words) / 10, (ends - starts).sum() and np.bincount(rows, ends - starts, n) / some / 10,
                              again / some, repeated / some, np.ones(n)], 1)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int32), np.searchsorted(rows, np.arange(n + 1)), table


@dataclass
class Machine:
    """Bias, and weight with vector (one row each) of every bucket and statistic."""

    bias: float
    words: np.ndarray
    statistics: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def probability(self, buckets: np.ndarray, at: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each text; a word's value is one over the number of words."""
        n = len(at) - 1
        value = 1 / np.maximum(np.diff(at), 1)
        sums, squares = np.zeros((n, FACTORS + 1)), np.zeros((n, FACTORS))
        filled = np.flatnonzero(np.diff(at))
        if len(filled):
            rows = self.words[buckets]
            sums[filled] = np.add.reduceat(rows, at[filled]) * value[filled, None]
            squares[filled] = np.add.reduceat(rows[:, 1:] ** 2, at[filled]) * value[filled, None] ** 2
        x = (table - self.center) / self.spread
        sums += x @ self.statistics
        squares += x**2 @ self.statistics[:, 1:] ** 2
        z = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(buckets: np.ndarray, at: np.ndarray, table: np.ndarray, label: np.ndarray) -> Machine:
    """Minimise the log loss with Adam over all rows; the result depends on the rows only."""
    n = len(label)
    draw = np.random.default_rng(0)
    center, spread = table.mean(0), table.std(0) + 1e-3
    x = (table - center) / spread
    rows = np.repeat(np.arange(n), np.diff(at))
    order = np.argsort(buckets, kind="stable")
    used, first = np.unique(buckets[order], return_index=True)
    column = np.searchsorted(used, buckets)
    value = (1 / np.maximum(np.diff(at), 1))[:, None].astype(np.float32)
    by_bucket, filled = rows[order], np.flatnonzero(np.diff(at))
    share = label.mean() if n else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    parts = [draw.normal(0, 0.01, (len(used), FACTORS + 1)).astype(np.float32),
             draw.normal(0, 0.01, (table.shape[1], FACTORS + 1)).astype(np.float32)]
    parts[0][:, 0] = parts[1][:, 0] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, STEPS + 1 if n and len(used) else 1):
        words, stats = parts
        sums, squares = x @ stats, x**2 @ stats[:, 1:] ** 2
        gathered = words[column]
        sums[filled] += np.add.reduceat(gathered, at[filled]) * value[filled]
        squares[filled] += np.add.reduceat(gathered[:, 1:] ** 2, at[filled]) * value[filled] ** 2
        z = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
        error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / n).astype(np.float32)
        bias -= RATE * float(error.sum())
        pull = np.concatenate([error[:, None], error[:, None] * sums[:, 1:]], 1).astype(np.float32)
        grad_words = np.add.reduceat((pull * value)[by_bucket], first)
        grad_words[:, 1:] -= words[:, 1:] * np.add.reduceat((error[:, None] * value**2)[by_bucket], first)
        grad_stats = x.T @ pull
        grad_stats[:, 1:] -= stats[:, 1:] * ((x**2).T @ error)[:, None]
        for p, g, (m, v) in zip(parts, (grad_words, grad_stats), moments):
            g = g + DECAY * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    words = np.zeros((BUCKETS, FACTORS + 1), np.float32)
    words[used] = parts[0]
    return Machine(bias, words, parts[1], center, spread)


def learn(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text") -> Machine:
    """Fit on a bounded, reproducible sample of the labelled documents."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("labelled")).agg(F.max(label).cast("double").alias("y"))
    share = min(1.0, SAMPLE / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 50)) < F.lit(int(share * (1 << 50))))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")).select("t", "y")

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        buckets, at, table = features(part.column(0))
        return pa.RecordBatch.from_arrays(
            [part.column(1), pa.array([buckets[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]),
             pa.array([row.tobytes() for row in table])], ["y", "words", "table"])

    got = map_texts(rows, "t", "y double, words binary, table binary", run).toArrow()
    words = [np.frombuffer(w, np.int32) for w in got["words"].to_pylist()]
    at = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    table = np.frombuffer(b"".join(got["table"].to_pylist()), np.float32).reshape(-1, N_STATISTICS)
    if not len(words):
        none = np.zeros(N_STATISTICS)
        return Machine(0.0, np.zeros((BUCKETS, FACTORS + 1)), np.zeros((N_STATISTICS, FACTORS + 1)), none, none + 1)
    return fit(np.concatenate(words), at, table, got["y"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", doc_id: str = "doc_id",
                   text: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (chance of label 1) and ``predicted``.

    Learns from labelled documents that are not held out. Null texts are scored as
    empty ones. Without any label every document scores one half.
    """
    machine = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.where(~held_out), label, doc_id, text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("t"))
    scored = add_text_columns(rows, "t", [StructField("score", DoubleType())],
                              lambda column: [pa.array(machine.value.probability(*features(column)))])
    return scored.drop("t").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
