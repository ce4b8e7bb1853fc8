"""Byte-level BPE encoding and decoding with contiguous rank arrays.

The words of a batch are encoded together. Each short word holds its parts and
the merge ranks of adjacent parts in one row of a matrix; the smallest rank of
every row is merged at once, its boundary is deleted and the ranks of the two
neighbours are looked up again, until no row has a rank left. Long words, for
which repeated scans would be quadratic, are merged with a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm import text_arrays as ta
from tempora.llm.frames import map_texts

SHORT = 64
#: A process forgets its encoded words when it has more than this.
CACHED_WORDS = 2_000_000
NO_RANK = np.int32(2**31 - 1)


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Token ids, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names, ids = _byte_names(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        size = max([*ids.values(), *special.values()]) + 1
        spelled = [b""] * size
        for token, i in ids.items():
            spelled[i] = bytes(names[c] for c in token)
        for token, i in special.items():
            spelled[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.at = np.concatenate([[0], np.cumsum([len(b) for b in spelled])])
        self.byte_ids = np.zeros(256, np.int32)
        for token, i in ids.items():
            if len(token) == 1:
                self.byte_ids[names[token]] = i
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent parts; ``NO_RANK`` if they never merge."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_RANK)


def _merge_short(parts: np.ndarray, size: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words of a matrix of parts in place; returns it with the parts left in each word."""
    width = parts.shape[1]
    columns = np.arange(width)
    ranks = np.full(parts.shape, NO_RANK, np.int32)
    row, column = np.nonzero(columns < (size - 1)[:, None])
    ranks[row, column] = vocab.rank(parts[row, column], parts[row, column + 1])
    done, left = parts.copy(), size.copy()
    live = np.arange(len(parts))
    while True:
        at = ranks.argmin(1)
        best = ranks[np.arange(len(ranks)), at]
        go = best != NO_RANK
        if not go.all():
            done[live[~go], :width], left[live[~go]] = parts[~go], size[~go]
            parts, ranks, size, live, at, best = parts[go], ranks[go], size[go], live[go], at[go], best[go]
        if not len(live):
            return done, left
        rows = np.arange(len(live))
        parts[rows, at] = vocab.merged[best]
        # delete the boundary: everything behind it moves one place up
        source = np.minimum(columns + (columns > at[:, None]), width - 1)
        parts = np.take_along_axis(parts, source, 1)
        ranks = np.take_along_axis(ranks, source, 1)
        size = size - 1
        ranks[rows, size - 1] = NO_RANK
        for k, has in ((at - 1, at > 0), (at, at < size - 1)):
            r, c = rows[has], k[has]
            ranks[r, c] = vocab.rank(parts[r, c], parts[r, c + 1])


def _merge_long(word: bytes, vocab: Vocabulary) -> list[int]:
    """The same merges for one long word: a heap of ranked boundaries over a linked list of parts."""
    parts = vocab.byte_ids[np.frombuffer(word, np.uint8)]
    n = len(parts)
    heap = [(int(r), i, i + 1) for i, r in enumerate(vocab.rank(parts[:-1], parts[1:])) if r != NO_RANK]
    heapq.heapify(heap)
    ids, before, after = parts.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))

    def push(a: int, b: int) -> None:
        if a >= 0 and b < n:
            r = int(vocab.rank(np.array([ids[a]]), np.array([ids[b]]))[0])
            if r != NO_RANK:
                heapq.heappush(heap, (r, a, b))

    while heap:
        r, a, b = heapq.heappop(heap)
        if ids[a] < 0 or after[a] != b or ids[b] < 0:
            continue
        if vocab.rank(np.array([ids[a]]), np.array([ids[b]]))[0] != r:
            continue  # one of the parts has grown since
        ids[a], ids[b], after[a] = int(vocab.merged[r]), -1, after[b]
        if after[b] < n:
            before[after[b]] = a
        push(before[a], a)
        push(a, after[a])
    return [i for i in ids if i >= 0]


def encode_words(data: np.ndarray, begin: np.ndarray, size: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, in a row, of the words that start at ``begin`` in ``data``, and their offsets by word."""
    lengths = np.zeros(len(begin), np.int64)
    pieces = []
    lower = 0
    for upper in (4, 8, 12, 16, 24, 32, SHORT):
        chosen = np.flatnonzero((size > lower) & (size <= upper))
        lower = upper
        if len(chosen):
            columns = np.arange(upper)
            inside = columns < size[chosen][:, None]
            parts = np.zeros(inside.shape, np.int32)
            parts[inside] = vocab.byte_ids[data[(begin[chosen][:, None] + columns)[inside]]]
            parts, left = _merge_short(parts, size[chosen], vocab)
            lengths[chosen] = left
            pieces.append((chosen, parts[columns < left[:, None]], left))
    for k in np.flatnonzero(size > SHORT):
        ids = _merge_long(data[begin[k]:begin[k] + size[k]].tobytes(), vocab)
        lengths[k] = len(ids)
        pieces.append((np.array([k]), np.array(ids, np.int32), np.array([len(ids)])))
    at = np.concatenate([[0], np.cumsum(lengths)])
    out = np.zeros(at[-1], np.int32)
    for chosen, ids, left in pieces:
        out[_spread(at[chosen], left)] = ids
    return out, at


class WordCache:
    """Encoded words by hash in sorted arrays, so that a word is merged once per process."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.clear()

    def clear(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The number of each of some distinct words within ``ids`` and ``at``; new words are encoded."""
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        number = np.zeros(len(hashes), np.int64)
        number[~new] = self.place[at[~new]]
        if new.any():
            ids, offsets = encode_words(data, begin[new], size[new], self.vocab)
            number[new] = np.arange(new.sum()) + len(self.at) - 1
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.place = np.insert(self.place, at[new], number[new])
            self.at = np.concatenate([self.at, offsets[1:] + self.at[-1]])
            self.ids = np.concatenate([self.ids, ids])
        return number


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _character_classes() -> np.ndarray:
    """Class of every code point: 1 letter, 2 number, 3 white space, 0 other."""
    if not len(_classes[0]):
        table = np.zeros(0x110000, np.uint8)
        every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "." for c in range(0x110000))
        for k, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
            for m in regex.finditer(pattern, every):
                table[m.start():m.end()] = k
        _classes[0] = table
    return _classes[0]


_classes = [np.zeros(0, np.uint8)]


def split_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of all texts start, and each word's row.

    Words are those of the usual byte-level split: a run of letters, of numbers or
    of other characters with one space before it, English contractions, and white
    space that no word takes.
    """
    place = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _character_classes()[points]
    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(place, at)] = True
    start = text_start.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    start[n] = True
    space = kind == 3
    # the last of some white space before a word: a space joins the word, anything else stands alone
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~text_start[1:n])
    start[last] = True
    joins = last[points[last] == 0x20]
    start[joins + 1] = False
    # contractions: an apostrophe that starts a word takes one or two of the letters after it
    quote = np.flatnonzero((points[:-1] == 0x27) & start[:n - 1] & (kind[1:] == 1) & ~text_start[1:n])
    one = np.isin(points[quote + 1], [ord(c) for c in "stmd"])
    second = np.where(quote + 2 < n, points[np.minimum(quote + 2, n - 1)], 0)
    two = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (points[quote + 1] == ord(a)) & (second == ord(b)) & ~text_start[np.minimum(quote + 2, n)]
    start[quote[one | two] + 1] = False
    start[quote[one] + 2] = True
    start[quote[two] + 3] = True
    begin = place[np.flatnonzero(start[:n])]
    return begin, np.searchsorted(at, begin, "right") - 1


def encode(column: pa.Array, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and their offsets by text. Null texts have none.

    Special tokens that stand in a text are encoded as such.
    """
    vocab = cache.vocab
    data, at = ta.utf8(column)
    if vocab.split and vocab.split.search(data.tobytes().decode()):
        pieces, owner, special = [], [], []
        for row, text in enumerate(column.to_pylist()):
            for k, piece in enumerate(vocab.split.split(text or "")):
                pieces.append("" if k % 2 else piece)
                special.append(vocab.special[piece] if k % 2 else -1)
                owner.append(row)
        special = np.array(special)
        ids, ends = _encode_plain(*ta.utf8(pa.array(pieces, pa.string())), cache)
        ids = np.insert(ids, ends[:-1][special >= 0], special[special >= 0])
        sizes = np.bincount(owner, np.diff(ends) + (special >= 0), len(column)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(sizes)])
    return _encode_plain(data, at, cache)


def _encode_plain(data: np.ndarray, at: np.ndarray, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    begin, rows = split_words(data, at)
    ends = np.append(begin[1:], len(data))
    hashes, first, which = np.unique(ta.run_hashes(data, begin, ends), return_index=True, return_inverse=True)
    number = cache.find(hashes, data, begin[first], (ends - begin)[first])[which]
    length = cache.at[number + 1] - cache.at[number]
    offsets = np.concatenate([[0], np.cumsum(length)])
    return (cache.ids[_spread(cache.at[number], length)],
            offsets[np.searchsorted(rows, np.arange(len(at)))])


def decode(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The text of a row of token ids; bytes that are no UTF-8 become replacement characters."""
    return vocab.bytes[_spread(vocab.at[ids], np.diff(vocab.at)[ids])].tobytes().decode("utf-8", "replace")


_loaded: dict[str, WordCache] = {}


def load(path: str) -> WordCache:
    """The vocabulary of a file with its encoded words, read once per process."""
    if path not in _loaded:
        _loaded[path] = WordCache(Vocabulary(path))
    return _loaded[path]


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """One row per document: its tokens and digests of the ids and of the text decoded from them.

    Columns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers), ``decoded_sha256`` (UTF-8) and, if wanted, ``token_ids``.
    Null and empty texts have no tokens. The vocabulary file is read where the
    tasks run and must exist there under the same path.
    """
    path = vocabulary or default_vocabulary()

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        cache = load(path)
        vocab = cache.vocab
        ids, at = encode(part.column(1), cache)
        rows = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        columns = [part.column(0), pa.array(np.diff(at)),
                   pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows]),
                   pa.array([hashlib.sha256(decode(r, vocab).encode()).hexdigest() for r in rows])]
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))
            names.append("token_ids")
        return pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, "t", f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                     + ", token_ids array<int>" * with_ids, run)
