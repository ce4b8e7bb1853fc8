"""Benchmark decontamination by template canonicalisation, in DataFrame operations only.

Words are reduced to templates: numbers, units of measure and capitalised names
become typed placeholders, one for each number (``1,000``) and name (``New York``).
Windows of template words are hash-joined with those of the benchmark items. A
document is contaminated by an item when it holds enough of the item's distinct
windows at neighbouring alignments and the words behind the placeholders are
exchanged consistently: each slot value of the item corresponds to one
value of the document, and the other way round. So an item whose numbers or names were changed throughout,
or that has a word more or less, is found as well as a verbatim copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 5
#: Least share of an item's distinct windows that a document must hold.
COVERAGE = 0.8
#: Alignments belong to one copy if they differ by at most so many words, or this share of the item's windows.
SHIFT, SHIFT_SHARE = 4, 0.2
#: Least share of slot values that must be exchanged consistently.
CONSISTENCY = 0.8
#: Up to so many benchmark windows (24 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr day days week weeks month months year years"
         " hour hours minute minutes second seconds meter meters metre metres mile miles gram grams kilogram kilograms"
         " liter liters litre litres dollar dollars cent cents euro euros percent degrees").split()


def _word_type(word):
    """Hash of a word, or the same small number for all numbers, all names and all units."""
    return (F.when((word >= "0") & (word < ":"), F.lit(1).cast("long"))
            .when((word >= "A") & (word < "["), F.lit(2).cast("long"))
            .when(word.isin(UNITS), F.lit(3).cast("long")).otherwise(F.xxhash64(word)))


def _windows(table: DataFrame, key: str, text: str) -> DataFrame:
    """One row per window of template words: key, position, hash, and hashes of its first and last word if they are slot values.

    A text with fewer words than the window has one window of all its words.
    """
    named = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<![\p{L}\p{N}])([A-Z]\p{Ll}[\p{L}\p{N}]*)\s+(?=[A-Z]\p{Ll})", "$1")
    plain = F.trim(F.regexp_replace(named, r"(?:[^\p{L}\p{N}.,]|[.,](?![0-9])|(?<![0-9])[.,])+", " "))
    words = table.select(F.col(key).alias("key"), F.split(plain, " ").alias("words"))
    words = words.select("key", F.transform("words", lambda w: F.xxhash64(w)).alias("plain"),
                         F.transform("words", _word_type).alias("typed"))
    words = words.withColumn("slots", F.zip_with("plain", "typed", lambda plain, kind: F.when(kind.isin(1, 2, 3), plain)))
    last = F.greatest(F.size("typed") - F.lit(WIDTH), F.lit(0))
    window = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("at"), F.xxhash64(*(F.get("typed", i + k) for k in range(WIDTH))).alias("hash"),
        F.get("slots", i).alias("first"), F.get("slots", i + WIDTH - 1).alias("last")))
    return words.select("key", F.explode(window).alias("w")).select("key", "w.*")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns ``doc_id``, ``item_id``, ``n_windows`` (of the item's distinct windows,
    those found), ``coverage`` (their share, with the windows that an added or
    left-out word breaks), ``consistency`` and ``verbatim`` (no slot value differs). Null and empty texts match nothing; repeated documents or items
    count once under their id; rows with a null id are reported with a null id.
    """
    worded = benchmark.select(item_id, item_text).where(F.col(item_text).rlike(r"[\p{L}\p{N}]"))
    items = _windows(worded, item_id, item_text).groupBy("key", "hash").agg(
        F.min(F.struct("at", "first", "last")).alias("item")).withColumnRenamed("key", "item_id")
    size = items.groupBy("item_id").agg(F.count("*").alias("total"))
    items = items.join(size, items["item_id"].eqNullSafe(size["item_id"])).drop(size["item_id"])
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    hits = _windows(docs.select(doc_id, text), doc_id, text).join(items, "hash")
    window = F.struct("hash", F.col("item.at").alias("at"), (F.col("at") - F.col("item.at")).alias("offset"),
                      F.array(F.struct(F.col("item.first").alias("theirs"), F.col("first").alias("ours")),
                              F.struct(F.col("item.last").alias("theirs"), F.col("last").alias("ours"))).alias("pairs"))
    spots = hits.select(F.col("key").alias("doc_id"), "item_id", "total", window.alias("w")).groupBy(
        "doc_id", "item_id", "w.offset").agg(F.first("total").alias("total"), F.collect_set("w").alias("windows"))
    # by neighbouring alignments: the same window elsewhere in a document belongs to another copy of the passage
    reach = F.greatest(F.lit(SHIFT), F.ceil(SHIFT_SHARE * F.col("total")))
    band = F.floor(F.col("offset") / reach)
    near = spots.withColumn("band", F.explode(F.array(band - 1, band))).groupBy("doc_id", "item_id", "band").agg(
        F.first("total").alias("total"), F.sum(F.size("windows")).alias("hits"),
        F.collect_list(F.struct((-F.size("windows")).alias("order"), "offset", "windows")).alias("spots"))
    near = near.where(2 * F.col("hits") >= COVERAGE * F.col("total"))
    # each window of the item counts once, at the alignment that has the most
    ordered = F.flatten(F.transform(F.sort_array("spots"), lambda s: s["windows"]))
    hashes = F.transform("ordered", lambda w: w["hash"])
    once = F.filter("ordered", lambda w, k: F.array_position("hashes", w["hash"]) == k + 1)
    near = near.withColumn("ordered", ordered).withColumn("hashes", hashes).withColumn(
        "windows", F.array_sort(once, lambda x, y: x["at"] - y["at"])).withColumn("n_windows", F.size("windows"))

    def broken(w, k):
        """Windows between this one and the one before, if only an added or left-out word lies between them."""
        before = F.get("windows", k - 1)
        gap = w["at"] - before["at"] - 1
        return F.when((w["offset"] != before["offset"]) & (gap <= WIDTH), gap).otherwise(0)

    bridged = F.aggregate(F.transform("windows", broken), F.lit(0), lambda x, y: x + y)
    pairs = F.filter(F.array_distinct(F.flatten(F.transform("windows", lambda w: w["pairs"]))),
                     lambda p: p["theirs"].isNotNull() & p["ours"].isNotNull())
    near = near.withColumn("coverage", (F.col("n_windows") + F.least(bridged, "n_windows")) / F.col("total")).where(
        F.col("coverage") >= COVERAGE).withColumn("pairs", pairs)
    values = [F.size(F.array_distinct(F.transform("pairs", lambda p: p[side]))) for side in ("theirs", "ours")]
    found = near.withColumn("consistency", F.coalesce(F.try_divide(F.least(*values), F.size("pairs")), F.lit(1.0))).where(F.col("consistency") >= CONSISTENCY)
    best = F.max(F.struct("coverage", "n_windows", "consistency", F.forall(
        "pairs", lambda p: p["theirs"] == p["ours"]).alias("verbatim"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_windows", "best.coverage", "best.consistency", "best.verbatim")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; all columns stay. Documents with a null id always stay."""
    found = contaminated(docs, benchmark, doc_id, text, item_id, item_text).select(
        F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs[doc_id] == found["found_id"], "left_anti")
