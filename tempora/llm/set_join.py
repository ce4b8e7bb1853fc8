"""Near-duplicate documents by a chosen-path similarity join of word-shingle sets.

Every tree branches the documents by the smallest shingle under a random order:
two similar sets choose the same branch with a probability equal to their
similarity. A node is compared exhaustively, first by sketches, then on full
shingle sets; a larger one as all pairs of its blocks, each in its own group.
Independent trees are repeated so that a link at the threshold is missed with
probability ``(1 - threshold) ** TREES``. Only the sets of very large nodes branch
by more orders at once. As similar sets then part more often, every further depth
has as many more trees as it takes to miss a link no more often than the first.

Equal sets are merged before the trees are built, so any number of copies costs
as much as one, and links are reported as stars inside a node, never as all pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm import text_arrays as ta
from tempora.llm.components import connected_components
from tempora.llm.frames import kept_table, map_texts

TREES, ORDERS = 5, 30
#: Sets branch deeper as long as this takes at most so many trees.
MOST_TREES = 40
#: So many sets of a node are compared at a time.
NODE_SETS = 4096
#: Sets of larger nodes branch deeper; up to this size, comparing all pairs of blocks costs less.
WIDE_SETS = 8 * NODE_SETS
#: Texts with about so many shingles are compared at a time.
NODE_SHINGLES = 1 << 20
#: Up to so many references to texts (32 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_SETS = 1_000_000
_FACTORS = np.random.default_rng(7).integers(1, 2**63, ORDERS, dtype=np.uint64) | np.uint64(1)


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Per document: set size, ``node`` (hash of the set), ``text_key`` and its smallest shingle in each order.

    ``sketch`` holds 16 bits of each of those, enough to estimate similarities.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = ta.shingle_sets(part.column(2), width)
        filled = np.flatnonzero(np.diff(at))
        least = np.zeros((part.num_rows, ORDERS), np.uint64)
        node = np.zeros(part.num_rows, np.uint64)
        if len(filled):
            for k, factor in enumerate(_FACTORS):
                least[filled, k] = np.minimum.reduceat(hashes * factor, at[filled])
            sums = np.add.reduceat(hashes, at[filled]), np.add.reduceat(ta.mixed(hashes + np.uint64(1)), at[filled])
            node[filled] = ta.mixed(sums[0] ^ ta.mixed(sums[1]))
        orders = pa.FixedSizeListArray.from_arrays(pa.array(least.view(np.int64).ravel()), ORDERS)
        sketch = pa.array([row.tobytes() for row in (least >> np.uint64(48)).astype(np.uint16)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(np.diff(at)), pa.array(node.view(np.int64)),
             orders.cast(pa.list_(pa.int64())), sketch],
            ["doc_id", "text_key", "n_shingles", "node", "least", "sketch"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "t", f"doc_id {kind}, text_key long, n_shingles long, node long, least array<long>,"
                     " sketch binary", run)


def _trees(depth: int, percent: int) -> list[np.ndarray]:
    """The orders by which each tree of a depth branches; nothing if that depth would take too many trees."""
    share, trees = percent / 100, TREES
    if depth > 1:
        agree = [comb(ORDERS, k) * share**k * (1 - share)**(ORDERS - k) for k in range(ORDERS + 1)]
        apart = [1 - comb(k, depth) / comb(ORDERS, depth) for k in range(ORDERS + 1)]
        while sum(p * q**trees for p, q in zip(agree, apart)) > (1 - share)**TREES:
            trees += 1
            if trees > MOST_TREES:
                return []
    draw, out = np.random.default_rng(depth), []
    while len(out) < trees:  # trees of one round share no order
        out += list(draw.permutation(ORDERS)[:ORDERS // depth * depth].reshape(-1, depth))
    return out[:trees]


def _block_pairs(key: str, block: Column, blocks: Column) -> Column:
    """Keys of all pairs of blocks that a member of a block belongs to; a single block is its own pair."""
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.xxhash64(key, F.least(other, block), F.greatest(other, block)))
    return F.when(blocks > 1, pairs).otherwise(F.array(F.xxhash64(key)))


def _nodes(sets: DataFrame, percent: int) -> DataFrame:
    """Members of every tree's nodes of two or more sets; large nodes as all pairs of their blocks."""
    done, branching, depth, trees = [], sets.select("node", "least"), 1, _trees(1, percent)
    while True:
        deeper = _trees(depth + 1, percent)
        paths = F.array(*(F.xxhash64(F.lit(depth), F.lit(t), *(F.get("least", F.lit(int(k))) for k in orders))
                          for t, orders in enumerate(trees)))
        members = branching.select("node", F.explode(paths).alias("path"))
        wide = F.col("sets") > WIDE_SETS if deeper else F.lit(False)
        sizes = kept_table(members.groupBy("path").agg(F.count("*").alias("sets")).where("sets > 1").withColumn(
            "wide", wide), "node_sizes")
        blocks = F.ceil(F.when(F.col("sets") > NODE_SETS, 2 * F.col("sets") / NODE_SETS).otherwise(1)).cast("long")
        placed = members.join(sizes.where("not wide").select("path", blocks.alias("blocks")), "path")
        pairs = _block_pairs("path", F.pmod(F.xxhash64("node", "path"), F.col("blocks")), F.col("blocks"))
        done.append(placed.select(F.explode(pairs).alias("path"), "node"))
        again = sizes.where("wide").select("path")
        if again.isEmpty():
            break
        again = members.join(again, "path").select("node").distinct()
        branching, depth, trees = kept_table(branching.join(again, "node"), "branching_sets"), depth + 1, deeper
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.join(sets.select("node", "sketch"), "node")


def _groups(n: int, partners) -> np.ndarray:
    """Smallest index of each item's group, given each item's linked items among later ones."""
    group = np.arange(n)
    for i in range(n - 1):
        other = partners(i, group)
        if len(other):
            ids = np.unique(np.append(group[other], group[i]))
            if len(ids) > 1:
                group[np.isin(group, ids[1:])] = ids[0]
    return group


def _likely_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """Sets of a node whose sketches agree as links could, each such group of sets once."""
    share = percent / 100
    enough = int(ORDERS * share - 4.5 * (ORDERS * share * (1 - share)) ** 0.5)

    def run(batches):
        for batch in batches:
            out = []
            for members in batch.column(0):
                least = np.frombuffer(b"".join(members.values.field("sketch").to_pylist()), np.uint16).reshape(-1, ORDERS)
                ids = members.values.field("node").to_numpy()
                group = _groups(len(ids), lambda i, _: i + 1 + np.flatnonzero(
                    np.count_nonzero(least[i + 1:] == least[i], axis=1) >= enough))
                order = np.argsort(group, kind="stable")
                for part in np.split(ids[order], np.flatnonzero(np.diff(group[order])) + 1):
                    if len(part) > 1:
                        out.append(np.unique(part))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], ["sets"])

    gathered = nodes.groupBy("path").agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
    return gathered.select("members").mapInArrow(run, "sets array<long>").where("size(sets) > 1").groupBy(
        F.xxhash64("sets").alias("likely")).agg(F.first("sets").alias("sets"))


def _in_pieces(wanted: DataFrame) -> DataFrame:
    """Groups with too many shingles for one task as all pairs of their blocks, so that no two sets are left uncompared."""
    group = Window.partitionBy("likely")
    before = F.sum("n_shingles").over(group.orderBy("node")) - F.col("n_shingles")
    placed = wanted.withColumn("block", F.floor(2 * before / NODE_SHINGLES)).withColumn(
        "blocks", F.floor(2 * (F.sum("n_shingles").over(group) - 1) / NODE_SHINGLES) + 1)
    pairs = _block_pairs("likely", F.col("block"), F.col("blocks"))
    return placed.withColumn("likely", F.explode(pairs)).drop("n_shingles", "block", "blocks")


def _confirmed_links(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the sets of each group, checked on full shingle sets; one star per linked part."""
    def linked(ids: np.ndarray, texts: pa.Array) -> list[tuple[int, int]]:
        hashes, at = ta.shingle_sets(texts, width)
        _, token = np.unique(hashes, return_inverse=True)
        size = np.diff(at)
        mark = np.zeros(len(token) + 1, np.int64)

        def partners(i: int, group: np.ndarray) -> np.ndarray:
            if (group[i + 1:] == group[i]).all():
                return np.zeros(0, np.int64)
            mark[:] = 0
            mark[token[at[i]:at[i + 1]]] = 1
            common = np.add.reduceat(mark[token[at[i + 1]:]], at[i + 1:-1] - at[i + 1])
            return i + 1 + np.flatnonzero(100 * common >= percent * (size[i + 1:] + size[i] - common))

        group = _groups(len(ids), partners)
        return [(int(ids[k]), int(ids[g])) for k, g in enumerate(group) if g != k]

    def run(batches):
        for batch in batches:
            out = [pair for members in batch.column(0) for pair in linked(
                members.values.field("node").to_numpy(), members.values.field("t"))]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    gathered = candidates.groupBy("likely").agg(F.collect_list(F.struct("node", "t")).alias("members"))
    return gathered.select("members").mapInArrow(run, "a long, b long")


def _classes(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the hash of each text as ``text_key``."""
    rows = kept_table(signatures(docs, doc_id, text, width), "set_signatures")
    worded = rows.where("n_shingles > 0")
    sets = kept_table(worded.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("own"),
        F.first("n_shingles").alias("n_shingles"), F.first("least").alias("least"),
        F.first("sketch").alias("sketch")), "shingle_sets")
    likely = kept_table(_likely_groups(_nodes(sets, percent), percent), "likely_groups")
    wanted = likely.select("likely", F.explode("sets").alias("node")).join(
        sets.select("node", "n_shingles", F.col("own.doc_id").alias("id"), F.col("own.text_key").alias("key")), "node")
    wanted = kept_table(_in_pieces(wanted), "wanted_texts")
    if wanted.count() <= BROADCAST_SETS:  # then no text is shuffled but those of likely groups
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("t"))
    wanted = wanted.alias("w").join(
        texts.alias("x"), F.col("w.key").eqNullSafe(F.col("x.key")) & F.col("w.id").eqNullSafe(F.col("x.id")))
    labels = connected_components(_confirmed_links(wanted.select("likely", "node", "t"), width, percent))
    named = sets.select("node", F.col("own.doc_id").alias("first_id")).join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.where("component != node").groupBy("component").agg(F.min("first_id").alias("other_id"))
    named = named.join(least, "component", "left").where("component = node").select(
        "component", F.least("first_id", "other_id").alias("component_id"))
    members = sets.select("node").join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")).join(named, "component").drop("component")
    out = rows.select("doc_id", "text_key", "n_shingles", "node").join(members, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` %; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that stays.
    Texts without words are linked with nothing. Repeated rows give repeated
    rows. A null id is never the smallest one, unless its component has no other.
    """
    return _classes(docs, doc_id, text, width, percent).drop("text_key")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """One document of each near-duplicate class, all columns kept.

    The one with the smallest id stays; of repeated rows with that id, one. A document without an id goes only if
    its own text is a copy of one with an id, or repeats that of another without one.
    """
    gone = _classes(docs, doc_id, text, width, percent).where("not kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    same = docs[doc_id].eqNullSafe(gone["gone_id"]) & F.xxhash64(docs[text]).eqNullSafe(gone["gone_key"])
    return docs.join(gone, same, "left_anti").dropDuplicates([doc_id, text])
