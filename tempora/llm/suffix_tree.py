"""Language-model scores from a probabilistic suffix tree over words.

The tree is grown level by level: contexts of one more word are counted only where
all their parts are frequent, so each level is exact. How often a sequence must
occur rises more slowly than the corpus, so the tree grows with the cube root of
the number of tokens and fits in memory for any corpus. A context is retained if what follows it diverges
enough from what follows the context without its oldest word. Next-word
distributions are smoothed with those of the shorter context, down to discounted
word frequencies with a share for unseen words. Each word of a text is scored in
the state of the longest retained context before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm import text_arrays as ta
from tempora.llm.frames import kept_table, ship_package

#: Longest context in words.
DEPTH = 3
#: A word sequence belongs to the tree if it occurs this often, times the number of tokens to the power 2/3.
MIN_SEEN = 3e-4
#: Rarer sequences say nothing about what follows, however small the corpus.
LEAST_SEEN = 4
#: Least gain in log likelihood (natural log, over all occurrences, less one per word seen after it) for which a
#: context is retained.
MIN_GAIN = 10.0
#: Distinct codes that a task counts before it passes them on.
COUNTED_AT_ONCE = 1_000_000
END = 0


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lower-cased words, each text closed by ``END``, and their row numbers."""
    data, at = ta.utf8(column)
    starts, ends, rows = ta.runs(data, at, ta.NON_SPACE)
    place = np.arange(len(starts)) + rows
    tokens = np.full(len(starts) + len(column), END, np.uint64)
    tokens[place] = ta.run_hashes(data, starts, ends, ta.LOWER)
    out_rows = np.zeros(len(tokens), np.int64)
    size = np.bincount(rows, minlength=len(column)) + 1
    out_rows[:] = np.repeat(np.arange(len(column)), size)
    return tokens, out_rows


def _find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in a sorted array, -1 if it is not there."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def _sequences(levels: list[np.ndarray], tokens: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """For each level, the number of the sequence of that length that ends at each token, or -1."""
    found = [_find(levels[0], tokens)]
    for codes in levels[1:]:
        candidates, code = _extended(found[-1], found[0], rows)
        here = np.full(len(tokens), -1)
        here[candidates] = _find(codes, code)
        found.append(here)
    return found


def _extended(last: np.ndarray, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a longer sequence could end, and its code: the known sequence before it, then its last word."""
    ends = 1 + np.flatnonzero((last[:-1] >= 0) & (last[1:] >= 0) & (rows[1:] == rows[:-1]))
    return ends, (last[ends - 1].astype(np.uint64) << np.uint64(32)) | words[ends].astype(np.uint64)


def _counted(docs: DataFrame, levels: list[np.ndarray]) -> DataFrame:
    """Count the words of all texts or, given the levels so far, the sequences of the next: ``code``, ``n``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def merged(parts):
        codes, which = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(which, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)

    def batch_of(codes, n):
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for part in ta.slices(batch, "t"):
                codes, rows = _tokens(part.column(0))
                if shared.value:
                    found = _sequences(shared.value, codes, rows)
                    codes = _extended(found[-1], found[0], rows)[1]
                held.append(np.unique(codes, return_counts=True))
                size += len(held[-1][0])
                if size > 2 * COUNTED_AT_ONCE:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > COUNTED_AT_ONCE:
                        yield batch_of(*held.pop())
                        size = 0
        if held:
            yield batch_of(*merged(held))

    return docs.select("t").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.where(F.col("n") >= least).toPandas()
    codes = rows["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], rows["n"].to_numpy(np.int64)[order]


class SuffixTree:
    """Sequences by length with the probability of their last word, and the contexts that are retained."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], discount: float, total: int):
        """``levels``: sorted codes and counts of the sequences of one word, two words and so on."""
        self.codes = [codes for codes, _ in levels]
        self.chance = [np.maximum(levels[0][1] - discount, 1e-9) / max(total, 1)]
        #: By context: share of the shorter context's distribution; 1 for contexts that are not retained.
        self.rest, self.retained = [], []
        shorter = np.full(len(levels[0][0]), -1)  # each sequence without its oldest word
        for k in range(1, len(levels)):
            codes, n = levels[k]
            context, word = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
            without = word if k == 1 else _find(
                levels[k - 1][0], (shorter[context].astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64))
            seen = levels[k - 1][1].astype(float)
            known, kinds = (np.bincount(context, x, len(seen)) for x in (n, np.ones(len(n))))
            rest = (seen - known + kinds) / (seen + kinds)
            below = self.chance[k - 1][without]
            chance = n / (seen + kinds)[context] + rest[context] * below
            gain = np.bincount(context, n * np.log(chance / below), len(seen)) + (seen - known) * np.log(rest)
            retained = (gain - kinds >= MIN_GAIN) & (kinds > 0)
            self.retained.append(retained)
            self.rest.append(np.log10(np.where(retained, rest, 1.0)))
            self.chance.append(np.where(retained[context], chance, below))
            shorter = without
        self.log_chance = [np.log10(c) for c in self.chance]

    def log10_probability(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of every token, and whether the tree knows it.

        For other tokens it is the share that their context leaves to the word
        frequencies, whose own probability has to be added.
        """
        found = _sequences(self.codes, tokens, rows)
        word = found[0]
        out = np.where(word >= 0, self.log_chance[0][word], 0.0) if len(self.codes[0]) else np.zeros(len(tokens))
        inner = rows[1:] == rows[:-1]
        for k in range(1, len(found)):
            context = found[k - 1][:-1]
            at = 1 + np.flatnonzero(inner & (context >= 0) & self.retained[k - 1][context])
            entry = found[k][at]
            out[at] = np.where(entry >= 0, self.log_chance[k][entry] if len(self.log_chance[k]) else 0.0,
                               self.rest[k - 1][found[k - 1][at - 1]] + out[at])
        return out, word >= 0


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all texts with a tree and with word frequencies learnt from those that are not held out.

    One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies) and ``score``
    (by the tree, where all unseen words are one). A null text is an empty one,
    which consists of its end; a null ``held_out`` counts as false. Without
    training texts every token is an unseen one of probability 1.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("t"))
    training = rows.where("not held_out")
    words = kept_table(_counted(training, []), "word_counts")
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    least = max(MIN_SEEN * total ** (2 / 3), LEAST_SEEN)
    levels = [_frequent(words, least)]
    while total and len(levels) <= DEPTH and len(levels[-1][0]):
        levels.append(_frequent(_counted(training, [codes for codes, _ in levels]), least))
    shared = docs.sparkSession.sparkContext.broadcast((SuffixTree(levels, discount, total), levels[0][1]))

    def run(batches):
        tree, seen = shared.value
        for batch in batches:
            for part in ta.slices(batch, "t"):
                n = part.num_rows
                tokens, row = _tokens(part.column(2))
                score, known = tree.log10_probability(tokens, row)
                base = np.log10(seen[_find(tree.codes[0], tokens[known])] + 1)
                rare = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row[~known], np.arange(n + 1)), pa.int32()), pa.array(tokens[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.bincount(row, minlength=n)),
                     pa.array(np.bincount(row[known], minlength=n)), pa.array(np.bincount(row[known], base, n)),
                     pa.array(np.bincount(row, score, n)), rare],
                    ["doc_id", "held_out", "n_tokens", "n_often", "often_base", "tree_score", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = kept_table(rows.mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_often long, often_base double, tree_score double,"
        " rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    found = scored.select("row", F.explode("rare").alias("code")).join(words, "code").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"),
        F.sum(F.log10((F.col("n") - discount) / total)).alias("rare_score"))
    known = F.col("n_often") + F.coalesce("n_rare", F.lit(0))
    unseen = float(np.log10(discount * distinct / total)) if total else 0.0
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("often_base") + F.coalesce("rare_base", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("tree_score") + F.coalesce("rare_score", F.lit(0.0)) + (F.col("n_tokens") - known) * unseen).alias("score"))
