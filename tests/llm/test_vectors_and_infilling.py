"""Vector search, whitening and fill-in-the-middle examples against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import infilling, inner_product_search, whitening

SCHEMA = "vec_id long, embedding array<double>, score string, rank string, n string"


def made_up_vectors() -> list[tuple[int | None, list[float | None] | None]]:
    """Invented vectors: ties, repeated rows, short, empty and huge ones, null and non-finite entries."""
    draw = random.Random(3)
    rows = [(k, [draw.gauss(0, 0.2) for _ in range(37)]) for k in range(400)]
    rows += [(1000 + k, rows[7][1]) for k in range(30)]
    rows += [rows[20], rows[40], (500, [0.5, 0.25]), (501, []), (502, None), (503, [1.0, None]), (504, [float("nan")] * 37),
             (505, [float("inf")] + [0.0] * 36), (None, [0.1] * 37), (520, [float(k % 2) for k in range(37)])]
    return rows


def whole(vector, size: int, scale: int = 64) -> list[int]:
    return [math.floor(c * scale) for c in vector] + [0] * (size - len(vector))


def usable(vector) -> bool:
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


def frame(spark, rows):
    return spark.createDataFrame([(*r, "extra", "extra", "extra") for r in rows], SCHEMA).repartition(5)


def plain_search(rows, k: int, every: int, size: int) -> list[tuple]:
    rows = [(i, whole(v, size)) for i, v in rows if i is not None and usable(v)]
    out = []
    for at, (query, q) in enumerate(rows):
        if query % every == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(rows) if other != at)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("factor", [1, 3e4, 1e7])
def test_search_equals_all_pairs(spark, monkeypatch, factor):
    """Also where scores need more than single or double precision, over several blocks and shares."""
    for name, value in (("QUERY_BLOCK", 9), ("CANDIDATE_SHARE", 150), ("TILE", 4)):
        monkeypatch.setattr(inner_product_search, name, value)
    rows = made_up_vectors()
    rows = [(i, v and [None if c is None else c * factor for c in v]) for i, v in rows]
    got = inner_product_search.nearest(frame(spark, rows), F.col("vec_id") % 20 == 0, k=6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 6, 20, 37)


def test_search_in_small_tables(spark):
    few = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])]
    got = inner_product_search.nearest(frame(spark, few), F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2, 4096), (0, 2, 1, 0)]
    for rows in ([], few[:1], [(1, None)]):
        assert inner_product_search.nearest(frame(spark, rows), F.col("vec_id") == 0).count() == 0


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for low, high in ((-40, 40), (-(1 << 45), 1 << 45), (5, 6)):
        table = draw.integers(low, high, (100, 5))
        full = np.concatenate([np.ones((100, 1), object), table.astype(object)], axis=1)
        assert (whitening.cross_products(table) == full.T @ full).all()


def test_whitening_equals_a_dense_computation(spark):
    rows = [(i, v) for i, v in made_up_vectors() if i != 501]
    got = whitening.whiten(frame(spark, rows)).collect()
    kept = [(i, whole(v, 37)) for i, v in rows if usable(v)]
    fit = np.array(sorted({tuple(v) for _, v in kept}), float)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 16 * len(kept)
    deviation = {(i, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for i, v in kept}
    assert {(r.vec_id, r.deviation) for r in got} == deviation and {r.n for r in got} == {n}
    expected = {i: (np.array(v) - fit.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1]) for i, v in kept}
    for r in got:
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id][r.component - 1]), abs=1e-6)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = whitening.whiten(frame(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error)
            for r in sorted(same)] == [(i, c, 1, 0, 0, 0, 0) for i in (1, 2) for c in (1, 2)]
    for rows in ([], [(1, None)], [(1, [])]):
        assert whitening.whiten(frame(spark, rows)).count() == 0


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    parts = ["a b\n", "\n", "é漢字 ", "x" * 30, "<P", "S>", "\r\n", "\U0001F600"]
    return [None, "", "\n", "one", "one\n", "with <S> inside\nb", "<", "<\n<\n<"] + [
        "".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(300)] + ["line of text\n" * 100000]


def plain_example(doc_id, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, last), (last, n)))
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_string_slices_and_restores(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, "a\nb\nc"), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "extra", "extra") for i, t in rows], "doc_id long, text string, form string, output string")
    examples = infilling.fill_in_middle(docs.repartition(3))
    got = sorted(map(tuple, examples.collect()), key=repr)
    assert got == sorted(((i, *plain_example(i, t or "")) for i, t in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    restored = infilling.restore_texts(examples).select("doc_id", "restored").collect()
    assert sorted(map(tuple, restored), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)
    assert infilling.restore_texts(infilling.fill_in_middle(docs.limit(0))).count() == 0


def test_share_of_plain_texts(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc\nd' AS text")
    forms = {r.form: r["count"] for r in infilling.fill_in_middle(docs, percent=50, spm_percent=20).groupBy("form").count().collect()}
    assert 900 < forms["plain"] < 1100 and 150 < forms["spm"] < 250
