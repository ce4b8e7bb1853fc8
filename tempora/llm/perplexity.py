"""Quality rules: surface counts, a repetition rule, and perplexity bands per language.

A character n-gram model with modified Kneser-Ney smoothing is counted over the
whole corpus and kept as sorted arrays of n-gram codes. A document is rejected
when it is too short, too repetitive, or when its perplexity lies outside the
band of its language, i.e. more than ``WIDTH`` interquartile ranges below the
lower or above the upper quartile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from tempora.llm import text_arrays as ta
from tempora.llm.frames import add_text_columns, kept_table, map_texts
from tempora.session import run_dir

ORDER = 4
#: So many n-grams of each length are held in memory (12 bytes each). Of more, the rarest stay in a table that is
#: joined to the texts which hold them.
MOST_GRAMS = 4_000_000
WIDTH = 4.5
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def _codes(stream: np.ndarray, order: int) -> np.ndarray:
    """Code of the ``order`` symbols that end at each position from ``order - 1`` on."""
    n = len(stream) - order + 1
    codes = np.zeros(max(n, 0), np.uint32)
    for k in range(order):
        codes = (codes << np.uint32(8)) | stream[k:k + n]
    return codes


def _text_codes(column: pa.Array, words=None) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes of all texts, one for each symbol and end, and their offsets by text."""
    data, at = ta.utf8(column)
    _, ends, rows = words or ta.runs(data, at, ta.NON_SPACE)
    stream, begin = ta.symbol_stream(data, at, ends, rows, ta.NON_SPACE, ta.AS_IS, ORDER - 1)
    codes = _codes(stream, ORDER)
    own = np.ones(len(stream), bool)
    for k in range(ORDER - 1):
        own[begin[:-1] + k] = False
    return codes[own[ORDER - 1:]], begin - (ORDER - 1) * np.arange(len(begin))


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every character n-gram in all texts: columns ``gram``, ``n``."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, n = np.unique(_text_codes(part.column(0))[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    counted = map_texts(docs.select(F.col(text).alias("t")), "t", "gram long, n long", run)
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """N-grams of one length that are kept, with their counts, and the sum over all n-grams with the same context."""

    codes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    #: How many of all n-grams of this length have the count 1, 2, 3 and 4.
    rare: list[int]
    #: The smallest count that is kept.
    least: int


def discounts(rare: list[int]) -> list[float]:
    """What is taken from n-grams seen once, twice, and three times or more."""
    y = rare[0] / (rare[0] + 2 * rare[1]) if rare[0] and rare[1] else 0.5
    return [min(max(k - (k + 1) * y * rare[k] / rare[k - 1], 0.1), k - 0.1) if rare[k - 1] and rare[k] else 0.5 * k for k in (1, 2, 3)]


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays, one pair per order."""

    def __init__(self, levels: list[Level]):
        """``levels`` in order of length, the longest last."""
        #: Codes and log probabilities of the most frequent n-grams, and the folder with those of the others. Both are
        #: None if all n-grams are in ``levels``.
        self.frequent: tuple[np.ndarray, np.ndarray] | None = None
        self.others: str | None = None
        self.levels = []
        for level in levels:
            self.levels.append(self._level(level, len(self.levels)))

    def _level(self, level: Level, shorter_by: int):
        codes, n = level.codes, level.counts
        discount = np.choose(np.minimum(n, 3).astype(int) - 1, discounts(level.rare))
        contexts, first = np.unique(codes >> np.uint32(8), return_index=True)
        own = (n - discount) / level.totals
        # what n-grams do not use themselves, left-out ones included, goes to the shorter ones
        rest = np.maximum(1 - np.add.reduceat(own, first), 1e-12)
        shorter = np.exp(self.log_probability(codes & np.uint32((1 << (8 * shorter_by)) - 1)))
        p = own + np.repeat(rest, np.diff(np.append(first, len(codes)))) * shorter
        return codes, np.log(p), contexts, np.log(rest), shorter_by + 1

    def held(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the corpus' n-grams are in memory when others are in a table, and where."""
        at = np.minimum(np.searchsorted(self.frequent[0], codes), len(self.frequent[0]) - 1)
        return self.frequent[0][at] == codes, at

    def share_in_memory(self, codes: np.ndarray) -> np.ndarray:
        """Log probabilities of the corpus' own n-grams; 0 for those that ``with_rare_ngrams`` adds from the table."""
        if self.frequent is None:
            return self.log_probability(codes)
        hit, at = self.held(codes)
        return np.where(hit, self.frequent[1][at], 0.0)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Natural log of each n-gram's last symbol given the others.

        Of n-grams that are not in memory, by shorter ones.
        """
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        for known, logp, contexts, backoff, size in reversed(self.levels):
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hit = known[at] == codes
            out[left[hit]] += logp[at[hit]]
            left, codes = left[~hit], codes[~hit]
            if not len(left):
                return out
            context = codes >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[left] += np.where(contexts[at] == context, backoff[at], 0.0)
            codes = codes & np.uint32((1 << (8 * (size - 1))) - 1)
        out[left] += np.log(1 / 256)
        return out


def fit(docs: DataFrame, text: str = "text") -> KneserNey | None:
    """Count the corpus and build the model; None if there is no text at all."""
    counts = [kept_table(count_ngrams(docs, text), "ngram_counts")]
    for size in range(ORDER - 1, 0, -1):  # shorter ones count the distinct symbols seen before them
        counts.append(kept_table(counts[-1].groupBy(F.col("gram").bitwiseAND((1 << (8 * size)) - 1).alias("gram")).agg(
            F.count("*").alias("n")), "ngram_counts"))
    counts.reverse()
    levels = [_kept_level(grams) for grams in counts]
    if not len(levels[-1].codes):
        return None
    model = KneserNey(levels)
    if any(level.least > 1 for level in levels):
        _add_table(model, counts, levels)
    return model


def _add_table(model: KneserNey, counts: list[DataFrame], levels: list[Level]) -> None:
    """Work out the probabilities of all n-grams of the corpus in Spark; the most frequent ones go to memory."""
    known = None
    for size, (grams, level) in enumerate(zip(counts, levels), 1):
        taken = F.element_at(F.array(*map(F.lit, discounts(level.rare))), F.least("n", F.lit(3)).cast("int"))
        same = Window.partitionBy(F.shiftright("gram", 8))  # 256 n-grams at most
        total = F.sum("n").over(same)
        rows = grams.select("gram", "n", ((F.col("n") - taken) / total).alias("own"), (F.sum(taken).over(same) / total).alias("rest"))
        if known is None:
            rows = rows.withColumn("shorter", F.lit(1 / 256))
        else:
            rows = rows.withColumn("end", F.col("gram").bitwiseAND((1 << (8 * (size - 1))) - 1)).join(
                known.select(F.col("gram").alias("end"), F.col("p").alias("shorter")), "end")
        known = kept_table(rows.select("gram", "n", (F.col("own") + F.greatest("rest", F.lit(1e-12)) * F.col("shorter")).alias("p")), "ngram_chances")
    chances = known.select("gram", F.log("p").alias("log_p"), (F.col("n") >= levels[-1].least).alias("frequent"))
    top = chances.where("frequent").toPandas().sort_values("gram")
    model.frequent = top["gram"].to_numpy().astype(np.uint32), top["log_p"].to_numpy()
    model.others = f"{run_dir(counts[0].sparkSession, 'rare_ngrams')}/table"
    chances.where("NOT frequent").select("gram", "log_p").write.parquet(model.others)


def with_rare_ngrams(measured: DataFrame, docs: DataFrame, model: KneserNey, shared, text: str) -> DataFrame:
    """Add to ``log_perplexity`` the n-grams that are not in memory; equal texts are looked up once."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        codes, begin = _text_codes(part.column("t"))
        rows = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(begin))
        out = ~shared.value.held(codes)[0]
        keys, n = np.unique((rows[out] << np.uint64(32)) | codes[out], return_counts=True)
        rows = (keys >> np.uint64(32)).astype(np.int64)
        return pa.RecordBatch.from_arrays([part.column("text_key").take(pa.array(rows)), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                                           pa.array(n / np.diff(begin)[rows])], ["text_key", "gram", "share"])

    def key(column: str):
        return F.md5(F.coalesce(F.col(column), F.lit("")))

    found = map_texts(docs.select(key(text).alias("text_key"), F.col(text).alias("t")), "t", "text_key string, gram long, share double", run)
    rare = docs.sparkSession.read.schema("gram long, log_p double").parquet(model.others)
    added = found.groupBy("text_key", "gram").agg(F.max("share").alias("share")).join(rare, "gram").groupBy("text_key").agg(
        F.sum(F.col("share") * F.col("log_p")).alias("rare_log_p"))
    return measured.join(added, key(text) == F.col("text_key"), "left").withColumn(
        "log_perplexity", F.col("log_perplexity") - F.coalesce("rare_log_p", F.lit(0.0))).drop("text_key", "rare_log_p")


def _kept_level(grams: DataFrame) -> Level:
    """The most frequent n-grams of one length, up to ``MOST_GRAMS``."""
    known, *rare = grams.agg(F.count("*"), *[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    least = 1
    if known > MOST_GRAMS:
        # steps of a few percent are fine enough to use most of the room; the first always stays
        step = F.floor(F.log("n") * 16)
        steps = sorted(grams.groupBy(step.alias("step")).agg(F.count("*").alias("k"), F.min("n").alias("n")).collect(), key=lambda r: -r.step)
        least, room = steps[0].n, MOST_GRAMS
        for row in steps:
            room -= row.k
            if room < 0:
                break
            least = row.n
    context = F.shiftright("gram", 8)
    totals = grams.groupBy(context.alias("context")).agg(F.sum("n").alias("total"))
    rows = grams.where(F.col("n") >= least).join(totals, context == F.col("context")).select("gram", "n", "total").toPandas().sort_values("gram")
    return Level(rows["gram"].to_numpy().astype(np.uint32), rows["n"].to_numpy(np.float64), rows["total"].to_numpy(np.float64), rare, least)


def text_counts(column: pa.Array, model: KneserNey | None) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated triples, mean log probability."""
    data, at = ta.utf8(column)
    n = len(at) - 1
    starts, ends, rows = ta.runs(data, at, ta.NON_SPACE)
    words = np.bincount(rows, minlength=n)
    word_chars = ta.row_sums(ta.NON_SPACE[data] & ((data & 0xC0) != 0x80), at)
    marks = np.zeros(256, bool)
    marks[list(SYMBOLS)] = True
    symbols = ta.row_sums(marks[data], at)

    line_from, line_to, line_row = ta.runs(data, at, ta.NOT_NEWLINE)
    worded = np.searchsorted(starts, line_to) > np.searchsorted(ends, line_from, "right")
    line_from, line_to, line_row = line_from[worded], line_to[worded], line_row[worded]
    salt = ta.row_salts(n)
    hit, which = ta.repeated(ta.run_hashes(data, line_from, line_to) ^ salt[line_row])
    repeated = np.bincount(line_row[hit], minlength=n)
    distinct = np.zeros(which.max() + 1 if len(which) else 0, np.int64)
    distinct[which] = line_row[hit]
    dup_lines = repeated - np.bincount(distinct, minlength=n)

    triples, first = ta.window_hashes(ta.run_hashes(data, starts, ends), rows, 3)
    hit, _ = ta.repeated(triples ^ salt[rows[first]])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[first[hit] + k] = True
    repeat_words = np.bincount(rows[covered], minlength=n)

    if model is None:
        score = np.zeros(n)
    else:
        codes, begin = _text_codes(column, (starts, ends, rows))
        # sorted by code, each distinct n-gram is looked up once and spread to its rows
        keys = (codes.astype(np.uint64) << np.uint64(32)) | np.repeat(np.arange(n, dtype=np.uint64), np.diff(begin))
        keys.sort()
        grams = (keys >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        each = np.repeat(model.share_in_memory(grams[first]), np.diff(np.append(first, len(grams))))
        score = np.bincount((keys & np.uint64(0xFFFFFFFF)).astype(np.int64), each, n) / np.diff(begin)
    return [words, word_chars, symbols, dup_lines, repeat_words, score]


COUNTS = [StructField(c, LongType()) for c in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def measure(docs: DataFrame, model: KneserNey | None, text: str = "text") -> DataFrame:
    """The documents with their counts, ``base_failed`` and ``log_perplexity``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measured = add_text_columns(
        docs, text, [*COUNTS, StructField("log_perplexity", DoubleType())],
        lambda column: [pa.array(x if x.dtype == np.float64 else x.astype(np.int64)) for x in
                        (lambda *a: [*a[:-1], -a[-1]])(*text_counts(column, shared.value))])
    if model is not None and model.others:
        measured = with_rare_ngrams(measured, docs, model, shared, text)
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def bands(measured: DataFrame, lang: str = "lang", width: float = WIDTH) -> DataFrame:
    """Lowest and highest accepted log perplexity of each language, from documents that pass the base rules."""
    quartiles = measured.where(~F.col("base_failed")).groupBy(F.col(lang).alias("band_lang")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 10000).alias("q"))
    spread = width * (F.col("q")[1] - F.col("q")[0])
    return quartiles.select("band_lang", (F.col("q")[0] - spread).alias("band_low"),
                            (F.col("q")[1] + spread).alias("band_high"))


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang") -> DataFrame:
    """Add ``kept``: false for documents that fail a base rule or lie outside their language's band."""
    inside = F.col("log_perplexity").between(F.col("band_low"), F.col("band_high"))
    return (measured.join(limits, measured[lang].eqNullSafe(limits["band_lang"]), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("band_lang", "band_low", "band_high"))


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang",
                     columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the named columns, the counts, the perplexity and ``kept``.

    Null and empty texts have no words and fail the length rule. A null language
    is a language of its own. An empty table gives an empty result.
    """
    measured = measure(docs.select(*columns, lang, text), fit(docs, text), text).drop(text)
    measured = kept_table(measured, "quality_counts")
    return judge(measured, bands(measured, lang), lang)


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their own columns only.

    The final pass measures texts again instead of joining verdicts to them, so
    no text is shuffled.
    """
    model = fit(docs, text)
    limits = kept_table(bands(measure(docs.select(lang, text), model, text), lang), "quality_bands")
    names = docs.columns
    plain = docs.toDF(*(f"d{i}" for i in range(len(names))))
    at = {c: f"d{names.index(c)}" for c in (text, lang)}
    judged = judge(measure(plain, model, at[text]), limits, at[lang]).where("kept")
    return judged.select(*(F.col(f"d{i}").alias(c) for i, c in enumerate(names)))
