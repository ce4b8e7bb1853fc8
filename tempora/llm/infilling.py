"""Fill-in-the-middle examples: whole texts cut in three, their parts exchanged in place.

A text is cut between lines into prefix, middle and suffix. One scan finds the line
ends; a mark is put before each part in a byte array, and neighbouring parts change
places by a rotation made of three reversals. The same rotation with the lengths
exchanged undoes it, so every text can be restored exactly.

In mode ``psm`` the suffix comes before the middle, in mode ``spm`` before both
other parts. Texts that are empty, hold a mark already or are drawn to stay as they are keep
the form ``plain``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.frames import map_texts

#: Marks before the prefix, the middle and the suffix. None ends with a part that another begins with.
MARKS = (b"<P>", b"<M>", b"<S>")


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` and ``buffer[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        part = buffer[a:b]
        part.reverse()
        buffer[a:b] = part


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def characters(part: np.ndarray) -> int:
    """Number of code points of UTF-8 bytes."""
    return int(np.count_nonzero((part & 0xC0) != 0x80))


def transform(text: bytes, numbers: list[int], percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of lines, form, code points of prefix and middle, and the text in its new order."""
    data = np.frombuffer(text, np.uint8)
    cuts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    if cuts[-1] < len(text):
        cuts = np.append(cuts, len(text))
    n = len(cuts) - 1
    if not text or any(mark in text for mark in MARKS) or numbers[2] % 100 >= percent:
        return n, "plain", None, None, text
    first, last = (int(cuts[k]) for k in sorted((numbers[0] % (n + 1), numbers[1] % (n + 1))))
    buffer = bytearray(text)
    for at, mark in ((last, MARKS[2]), (first, MARKS[1]), (0, MARKS[0])):
        buffer[at:at] = mark
    middle, suffix = first + len(MARKS[0]), last + len(MARKS[0]) + len(MARKS[1])
    form = "spm" if numbers[3] % 100 < spm_percent else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return n, form, characters(data[:first]), characters(data[first:last]), bytes(buffer)


def restore(output: bytes, form: str | None) -> bytes:
    """The text from which an output of the given form was made."""
    if form not in ("psm", "spm"):
        return output
    buffer = bytearray(output)
    suffix, middle = buffer.find(MARKS[2]), buffer.find(MARKS[1])
    # the suffix goes back behind what follows it: the middle, or prefix and middle
    after = buffer.find(MARKS[0]) if form == "spm" else middle
    rotate(buffer, suffix, after, len(buffer))
    at = [buffer.find(mark) for mark in MARKS]
    for place, mark in sorted(zip(at, MARKS), reverse=True):
        del buffer[place:place + len(mark)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the texts are transformed, of those ``spm_percent`` in mode ``spm``. Where to
    cut depends on seed and id, so repeated rows give the same output and a lost task gives the same
    result again. A null text counts as an empty one, a null id as an empty id. Other columns are not read.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column(1).cast(pa.large_binary()).to_pylist()
        done = [transform(t or b"", draws(seed, i), percent, spm_percent) for i, t in zip(part.column(0).to_pylist(), texts)]
        n, form, prefix, middle, output = zip(*done)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(output, pa.large_binary()).cast(pa.large_string(), safe=False)],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t"))
    return map_texts(rows, "t", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                     "prefix_chars long, middle_chars long, output string", run)


def restore_texts(examples: DataFrame, output: str = "output", form: str = "form", restored: str = "restored") -> DataFrame:
    """Replace the column of outputs by the texts from which they were made; all other columns stay."""
    others = [c for c in examples.columns if c not in (output, restored)]
    names = [f"c{k}" for k in range(len(others))] + ["t"]
    rows = examples.select(*others, output).toDF(*names)
    which = others.index(form)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        outputs = part.column(part.num_columns - 1).cast(pa.large_binary()).to_pylist()
        texts = [restore(t or b"", f) for t, f in zip(outputs, part.column(which).to_pylist())]
        return pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.large_binary()).cast(pa.large_string(), safe=False)], names)

    return map_texts(rows, "t", rows.schema, run).toDF(*others, restored)
