"""Secret scan with corpus-wide ownership counts.

Three base patterns always report their matches. Further opaque strings (long
mixed runs of letters and digits, key blocks, signed web tokens) are reported only
if few owners have them: a value that many sources share is a published example
or test fixture, a value of one or two sources looks like a live credential.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm import text_arrays as ta
from tempora.llm.frames import kept_table, map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
OPAQUE = re.compile(r"[A-Za-z0-9_-]{24,}(?:\.[A-Za-z0-9_-]{16,}){0,2}")
PRIVATE = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]{64,}")
#: Kinds in the order in which spans that start at the same place are listed.
KINDS = ("assign", "access", "hex", "opaque", "private")
BASE_KINDS = 3
KEYWORDS = ("password", "passwd", "secret", "token", "api")
#: A further candidate is reported while at most so many distinct sources have its value.
MAX_OWNERS = 2

_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[list(b"0123456789abcdef")] = True
_TOKEN_BYTES = ta.ALPHANUMERIC.copy()
_TOKEN_BYTES[list(b"_-")] = True
_TOKEN_BYTES[0x80:] = False


def _rows_with_runs(data, at, member, least) -> np.ndarray:
    """Which texts have a run of ``member`` bytes of at least the given length."""
    starts, ends, rows = ta.runs(data, at, member)
    has = np.zeros(len(at) - 1, bool)
    has[rows[ends - starts >= least]] = True
    return has


def _is_opaque(value: str) -> bool:
    return (sum(c.isdigit() for c in value) >= 4 and any(c.islower() for c in value)
            and any(c.isupper() for c in value))


def find_spans(text: str, hex_runs: bool = True, token_runs: bool = True) -> list[tuple[int, int, int, str]]:
    """Start, kind number, end and secret value of every candidate, in order; the flags rule kinds out."""
    low = text.lower()
    found = []
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if hex_runs:
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= 32]
    if token_runs:
        found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text) if _is_opaque(m[0])]
    if "-----BEGIN" in text:
        found += [(m.start(), 4, m.end(), m[0]) for m in PRIVATE.finditer(text)]
    return sorted(found)


def _listed(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans)


SPAN = "array<struct<start: long, kind: int, end: long, value: long>>"


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """Per document its base counts and digest, and all candidate spans with a hash of their value."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        data, at = ta.utf8(part.column(3))
        hexed, tokened = _rows_with_runs(data, at, _HEX_BYTES, 32), _rows_with_runs(data, at, _TOKEN_BYTES, 24)
        counts, digests, spans = [], [], []
        for text_, h, t in zip(part.column(3).to_pylist(), hexed.tolist(), tokened.tolist()):
            found = find_spans(text_ or "", h, t)
            base = [x for x in found if x[1] < BASE_KINDS]
            counts.append([sum(x[1] == k for x in base) for k in range(BASE_KINDS)])
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            spans.append([{"start": a, "kind": k, "end": b, "value": xxhash.xxh64_intdigest(v) - (1 << 63)}
                          for a, k, b, v in found])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [*part.columns[:3], *(pa.array([c[k] for c in counts], pa.int64()) for k in range(BASE_KINDS)),
             pa.array(digests), pa.array(spans, kind)],
            ["doc_id", "owner", "text_key", "n_assign", "n_access", "n_hex", "base_sha256", "found"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(owner).cast("string").alias("owner"),
                       F.xxhash64(text).alias("text_key"), F.col(text).alias("t"))
    return map_texts(rows, "t", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, owner string, text_key long,"
                     f" n_assign long, n_access long, n_hex long, base_sha256 string, found {SPAN}", run)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """One row per document with the secrets found in its whole text.

    ``secrets`` lists (start, kind, end, owners) in code points, end exclusive;
    ``owners`` counts the distinct sources that hold the same value. Base kinds
    are always listed, further ones only up to ``MAX_OWNERS`` sources. A null
    text has none; a null source counts as one more source.
    """
    rows = kept_table(candidates(docs, doc_id, text, owner).withColumn("row", F.monotonically_increasing_id()),
                      "secret_candidates")
    spans = rows.where("size(found) > 0").select("row", "owner", F.explode("found").alias("s"))
    owners = spans.select(F.col("s.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner")).distinct(
        ).groupBy("value").agg(F.count("*").alias("owners"))
    judged = spans.join(owners, F.col("s.value") == F.col("value")).where(
        (F.col("s.kind") < BASE_KINDS) | (F.col("owners") <= MAX_OWNERS))
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("s.start", "s.kind", "s.end", "owners"))).alias("secrets"))
    return rows.drop("found", "owner").join(listed, "row", "left").drop("row")


def span_text(secrets: str = "secrets"):
    """The spans of a ``secrets`` column as ``kind:start:end``, joined by commas; empty if there are none."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.coalesce(F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))


def redact_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                   mark: str = "[SECRET]", length: str | None = None) -> DataFrame:
    """The documents with every secret replaced by a mark; ``length`` names a column to hold the new length."""
    found = find_secrets(docs, doc_id, text, owner).where("size(secrets) > 0").select(
        F.col("doc_id").alias("secret_doc"), "text_key", "secrets").dropDuplicates(["secret_doc", "text_key"])
    joined = docs.join(found, docs[doc_id].eqNullSafe(found["secret_doc"])
                       & F.xxhash64(docs[text]).eqNullSafe(found["text_key"]), "left")
    # walks over the spans in order, copying what lies between them; overlapping spans share one mark
    walk = F.aggregate(
        found["secrets"], F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["at"], F.concat(
                done["out"], docs[text].substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["out"], docs[text].substr(
            (done["at"] + 1).cast("int"), F.length(docs[text]))))
    clean = F.when(found["secrets"].isNull(), docs[text]).otherwise(walk)
    columns = {text: clean} | ({length: F.length(clean).cast(docs.schema[length].dataType)} if length else {})
    return joined.select(*(columns.get(c, docs[c]).alias(c) for c in docs.columns))
