"""Vectorised text kernels over Arrow string columns.

A column of texts is viewed as one UTF-8 byte array with row offsets, without
copying it into Python strings. Words, lines, hashes and symbol streams are then
found for all rows at once with numpy. A null text counts as an empty one.
Words are runs of bytes of a class; since the classes contain every byte of a
multi-byte character, runs never cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 2 << 20

SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
NON_SPACE = np.ones(256, bool)
NON_SPACE[list(SPACE_BYTES)] = False
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[0x0A] = False

AS_IS = np.arange(256, dtype=np.uint8)
#: Bytes with A-Z lower-cased and all others unchanged.
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] += 32

#: Longer runs than this are hashed one by one.
LONG_RUN = 64

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offsets (one more than rows) of each text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` text bytes each."""
    _, at = utf8(batch.column(column))
    row, n = 0, batch.num_rows
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def runs(data: np.ndarray, at: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the longest runs of ``member`` bytes within each text."""
    inside = member[data]
    if not len(inside):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = at[:-1][at[:-1] < at[1:]]
    starts[first] = inside[first]
    last = at[1:][at[:-1] < at[1:]] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(at, starts, "right") - 1


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that every bit of a hash depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = AS_IS) -> np.ndarray:
    """64-bit hash of each run's bytes after ``fold``; equal runs hash alike wherever they stand.

    Polynomials modulo 2^64 have known clashes between long runs, so those are hashed one by one.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold][data] * up[:len(data)], out=sums[1:])
    out = mixed((sums[ends] - sums[starts]) * down[starts])
    for k in np.flatnonzero(ends - starts > LONG_RUN):
        out[k] = xxhash.xxh64_intdigest(fold[data[starts[k]:ends[k]]].tobytes())
    return out


def window_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` consecutive words of a row, and its first word's index."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(_BASE) + words[k:k + n]
    first = np.flatnonzero(rows[:n] == rows[width - 1:])
    return mixed(h[first]), first


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of byte-wise values over each text."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


def symbol_stream(data: np.ndarray, at: np.ndarray, ends: np.ndarray, rows: np.ndarray,
                  member: np.ndarray, fold: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as words joined by one space, each closed by a newline and preceded by ``pad`` newlines.

    ``ends`` and ``rows`` are those of the runs of ``member`` bytes. Returns the symbols of all texts in a row and the offset of each text's
    padding; the newline cannot occur in a word, so it marks begin and end.
    """
    keep = member[data]
    between = ends[:-1][rows[1:] == rows[:-1]]
    keep[between] = True
    symbols = fold[data]
    symbols[between] = 0x20
    kept = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    sizes = kept[at[1:]] - kept[at[:-1]]
    begin = np.zeros(len(at), np.int64)
    np.cumsum(sizes + pad + 1, out=begin[1:])
    out = np.full(begin[-1], 0x0A, np.uint8)
    target = np.arange(sizes.sum()) + np.repeat(begin[:-1] + pad - kept[at[:-1]], sizes)
    out[target] = symbols[keep]
    return out, begin


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and for each of those its number among the repeated keys."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    hit = twice[at] == keys
    return hit, at[hit]


def row_salts(n: int) -> np.ndarray:
    """A random-looking value per row; combined with hashes it keeps equal values of two rows apart."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word shingles in a row, and their offsets by text.

    Words are lower-cased (A-Z). A text with fewer words than ``width`` has its
    whole word sequence as one shingle, a text without words has none.
    """
    data, at = utf8(column)
    n = len(at) - 1
    starts, ends, rows = runs(data, at, NON_SPACE)
    words = run_hashes(data, starts, ends, LOWER)
    hashes, first = window_hashes(words, rows, width)
    rows_of = rows[first]
    size = np.bincount(rows, minlength=n)
    for k in range(1, width):
        short = np.flatnonzero(size == k)
        if len(short):
            begin = np.searchsorted(rows, short)
            h = np.full(len(short), k, np.uint64)
            for j in range(k):
                h = h * np.uint64(_BASE) + words[begin + j]
            hashes, rows_of = np.append(hashes, mixed(h)), np.append(rows_of, short)
    hit, which = repeated(hashes ^ row_salts(n)[rows_of])
    if len(which):
        index = np.flatnonzero(hit)
        keep = ~hit
        keep[index[np.unique(which, return_index=True)[1]]] = True
        hashes, rows_of = hashes[keep], rows_of[keep]
    if len(rows_of) and (np.diff(rows_of) < 0).any():
        order = np.argsort(rows_of, kind="stable")
        hashes, rows_of = hashes[order], rows_of[order]
    return hashes, np.searchsorted(rows_of, np.arange(n + 1))
