"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tempora.llm import (bpe, decontaminate, factorization, license_scan, perplexity, secret_scan, set_join, style_tree,
                         suffix_tree, url_templates)
from tempora.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, secrets string"


def sentence(draw: random.Random, n: int, vocabulary: int = 300) -> str:
    return " ".join(f"{draw.choice('abcdefgh')}w{min(int(draw.expovariate(0.02)), vocabulary)}" for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Invented texts: near copies, exact copies, empty, null, very long, unusual characters and white space."""
    draw = random.Random(5)
    texts: list[str | None] = [sentence(draw, draw.randrange(3, 200)) for _ in range(60)]
    base = sentence(draw, 150).split()
    for k in range(12):  # near copies of one text
        copy = list(base)
        for _ in range(k // 2):
            copy[draw.randrange(150)] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [texts[3]] * 4 + [None, "", "   \n\t ", "one", "one two", "ONE  two", "é ñ 漢字\x0bx", "a\nb b\na\n\nb b\n \n a",
                               "x y z " * 40, sentence(draw, 30000), "#tag | <b> 50% $ & *"]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those of results; one row is repeated, one has no id."""
    rows = [(k, t, None if k % 7 == 0 else "en", f"s{k % 5}", "extra", "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[8], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, nothing, texts):
    sets = [shingles(t, 3) for t in texts]
    parent = list(range(len(sets)))
    for _ in parent:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[p] == p for p in parent):
            break
    got = [r for r in set_join.near_duplicates(docs, width=3, percent=85).collect() if r.doc_id is not None]
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), parent[r.doc_id], parent[r.doc_id] == r.doc_id)
    assert set_join.near_duplicates(nothing).count() == 0
    left = set_join.keep_one_of_each(docs, width=3, percent=85)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({p for p in parent})


def test_large_nodes_branch_and_find_the_same_classes(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in set_join.near_duplicates(docs, width=3, percent=85).collect()}
    monkeypatch.setattr(set_join, "NODE_SETS", 6)
    assert {(r.doc_id, r.component_id) for r in set_join.near_duplicates(docs, width=3, percent=85).collect()} == whole


def test_long_texts_are_compared_in_pieces(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in set_join.near_duplicates(docs, width=3, percent=85).collect()}
    monkeypatch.setattr(set_join, "NODE_SHINGLES", 200)  # less than any two of the near copies have
    assert {(r.doc_id, r.component_id) for r in set_join.near_duplicates(docs, width=3, percent=85).collect()} == whole


def test_pairs_in_crowded_nodes_are_found(spark, monkeypatch):
    draw, texts = random.Random(3), []
    passage = [f"shared{k}" for k in range(60)]
    for k in range(300):  # made-up pairs, a little over 80 % similar, that all share a passage
        own = [f"own{k}x{j}" for j in range(60)]
        texts += [" ".join([*passage, *own]), " ".join([*passage, *own[:-12], *(f"new{k}x{j}" for j in range(12))])]
    draw.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in ("NODE_SETS", "WIDE_SETS"):
        monkeypatch.setattr(set_join, limit, 8, raising=False)
    assert set_join.near_duplicates(table, width=1, percent=80).select("component_id").distinct().count() == 300


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_quality_counts_equal_plain_loops(docs, nothing, texts):
    got = {r.doc_id: r for r in perplexity.quality_verdicts(docs).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        words, r = WORD.findall(text), got[k]
        lines = [x for x in text.split("\n") if WORD.search(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {j + i for j in range(len(words) - 2) for i in range(3) if triples[tuple(words[j:j + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert perplexity.quality_verdicts(nothing).count() == 0
    good = perplexity.keep_good_documents(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} - {None} == {k for k, r in got.items() if r.kept and k is not None}


def plain_kneser_ney(texts: list[str | None]):
    """Probability of a symbol after three others, from plain dictionaries of all n-grams."""
    levels = [Counter()]
    for text in texts:
        stream = b"\n\n\n" + " ".join(WORD.findall(text or "")).encode() + b"\n"
        levels[0].update(stream[k:k + 4] for k in range(len(stream) - 3))
    while len(levels) < 4:
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    levels.reverse()
    taken = [perplexity.discounts([sum(n == k for n in level.values()) for k in (1, 2, 3, 4)]) for level in levels]

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        level, cut = levels[len(gram) - 1], taken[len(gram) - 1]
        after = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        own = level[gram] - cut[min(level[gram], 3) - 1] if gram in level else 0
        return (own + sum(cut[min(n, 3) - 1] for n in after.values()) * chance(gram[1:])) / sum(after.values())

    return levels[3], chance


@pytest.mark.parametrize("room", [None, 300])
def test_ngram_model(docs, texts, monkeypatch, room):
    """Equal to plain dictionaries; probabilities sum to one, also when rare n-grams are left to shorter ones."""
    import numpy as np

    if room:
        monkeypatch.setattr(perplexity, "MOST_GRAMS", room)
    model = perplexity.fit(docs)
    for context in ("ab ", " bw", "zzz"):
        code = int.from_bytes(context.encode(), "big") << 8
        assert math.isclose(np.exp(model.log_probability(np.arange(code, code + 256).astype(np.uint32))).sum(), 1, rel_tol=1e-6)
    assert len(model.levels[3][0]) <= (room or 1e9)
    if not room:
        grams, chance = plain_kneser_ney([*texts, texts[5], texts[8]])
        assert len(model.levels[3][0]) == len(grams)
        for gram in [*list(grams)[::40], b"zzzz", b"w1 q", b"\n\n\n\n"]:
            got = model.log_probability(np.array([int.from_bytes(gram, "big")], np.uint32))[0]
            assert math.isclose(math.exp(got), chance(gram), rel_tol=1e-9), gram


@pytest.mark.parametrize("room", [1, 300])
def test_rare_ngrams_count_when_memory_holds_few(docs, monkeypatch, room):
    def verdicts():
        return {(r.doc_id, r.n_words, r.word_chars): (r.log_perplexity, r.kept) for r in perplexity.quality_verdicts(docs).collect()}

    whole, good = verdicts(), perplexity.keep_good_documents(docs).count()
    monkeypatch.setattr(perplexity, "MOST_GRAMS", room)
    assert verdicts() == {k: (pytest.approx(p, rel=1e-9), kept) for k, (p, kept) in whole.items()}
    assert perplexity.keep_good_documents(docs).count() == good


def test_long_words_do_not_clash(spark):
    """Words that are each other's mirror in every power of two: polynomial hashes modulo 2^64 take them for one."""
    signs = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    words = [signs, signs.translate(str.maketrans("ab", "ba"))]
    rest = " one two three four five six"
    table = spark.createDataFrame([(k, w + rest) for k, w in enumerate(words)], "doc_id long, text string")
    library = Tokenizer.from_file(bpe.default_vocabulary())
    assert all(r.token_ids == library.encode(words[r.doc_id] + rest, add_special_tokens=False).ids for r in bpe.encode_documents(table).collect())
    same = [" ".join([w] * 3) for w in words]
    near = set_join.near_duplicates(spark.createDataFrame(list(enumerate(same)), "doc_id long, text string"), width=3, percent=85)
    assert {r.component_id for r in near.collect()} == {0, 1}


def test_documents_without_id_are_not_lost(spark):
    draw = random.Random(9)
    a, b, c = (sentence(draw, 60) for _ in range(3))
    table = spark.createDataFrame([(1, a), (None, a), (None, b), (None, c), (None, c)], "doc_id long, text string")
    left = set_join.keep_one_of_each(table).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(1, a), (0, b), (0, c)])


def test_one_value_for_each_slot(spark):
    """A number of the item that stands for different numbers in a text is no re-parameterised copy."""
    item = "a shop sells 12 pens and 12 books and then 12 bags to people who all pay in cash on the same day"
    texts = [item.replace("12", "45"), item.replace("12", "45", 1).replace("12", "61", 1).replace("12", "77", 1), item]
    found = decontaminate.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.verbatim) for r in found} == {(0, False), (2, True)}


def test_tokens_equal_the_library(spark, docs, nothing, texts):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    draw = random.Random(1)
    signs = " \n\t'stlvemrd .,!aeüé漢字٣½\x1c\x1f\x85  　🎉-_09<|>"
    odd = ["".join(draw.choice(signs) for _ in range(draw.randrange(50))) for _ in range(500)]
    odd += ["a<|endoftext|> b<|endoftext|>", "<|endoftext|>", "they'll I'd 'S'''s", "ab" * 500 + " ", " " * 90 + "x", "=|" * 60]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(odd)], "a long, b string"))
    for r in bpe.encode_documents(table).collect():
        text = (odd[r.doc_id - 1000] if r.doc_id >= 1000 else texts[r.doc_id]) if r.doc_id is not None else texts[8]
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.token_ids) == (len(ids), ids), repr(text)
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_documents(nothing).count() == 0


def test_secrets_and_redaction(spark, nothing):
    # every credential here is made up for the test
    key, shared = "AKIA" + "Q7" * 8, "Zx9Kd83hQp20LmVb7RtYw51e"
    texts = ["é password = 'abcdefgh12' x", "Api_Key:short, token=abc secret=12345678", f"k {key} AKIA12", "f" * 31 + " " + "0a" * 16,
             f"see {shared} here", f"also {shared}", f"and {shared}", "own Yt5Gh77sLp31QwNc8BvXz42r end", None, ""]
    table = spark.createDataFrame([(k, t, f"s{k}", "x") for k, t in enumerate(texts)], "doc_id long, text string, source string, secrets string")
    got = {r.doc_id: r for r in secret_scan.find_secrets(table).withColumn("listed", secret_scan.span_text()).collect()}
    assert [got[k].listed for k in range(10)] == [
        "assign:2:24", "assign:25:40", "access:2:22", "hex:32:64", "", "", "", "opaque:4:28", "", ""]
    assert got[2].base_sha256 == hashlib.sha256(b"access:2:22").hexdigest()
    assert (got[0].n_assign, got[2].n_access, got[3].n_hex) == (1, 1, 1)
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert clean[0] == "é [SECRET]' x" and clean[7] == "own [SECRET] end" and clean[4] == texts[4]
    assert clean[8] is None and clean[9] == ""
    assert secret_scan.find_secrets(nothing).count() == 0


def test_decontamination_finds_copies_with_other_numbers_and_names(spark, docs, nothing):
    item = "Tom buys 12 apples for 3 dollars and later gives 12 apples to Anna who already owns 7 red pears"
    other = item.replace("Tom", "Peter").replace("12", "45").replace("Anna", "Maria")
    mixed = item.replace("12", "45", 1).replace("Tom", "Anna")  # one number stands for two
    rows = [(1, f"so it is. {item} and more"), (2, other), (3, "nothing of it here at all " * 9), (4, None), (5, ""), (2, other), (6, mixed)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontaminate.contaminated(table, items).collect()}
    assert found[1, 10] and found[2, 10] is False and {d for d, _ in found} <= {1, 2, 6}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, items).collect()} >= {3, 4, 5}
    assert decontaminate.contaminated(nothing, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count()


def test_decontamination_finds_longer_values_and_a_word_more_or_less(spark):
    item = "a train leaves the city of Paris with 500 people on board and after 12 hours it reaches the coast where all get off"
    copies = [item.replace("500", "1,000").replace("12", "12.5").replace("Paris", "New York"),
              item.replace("on board", "still on board"), item.replace("and after", "after"),
              " ".join(item.split()[:12]) + " went home", "a train leaves the city " * 5]
    short = "what is the sum of all odd numbers that are below the given limit"
    copies += [short.replace("odd", "the odd"), short.replace("odd ", "")]
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(table, items).collect()}
    assert found == {(0, 10), (1, 10), (2, 10), (5, 11), (6, 11)}


def test_likelihood_counts_and_held_out_gain(docs, nothing, texts):
    held = F.col("doc_id") % 4 == 1
    got = {r.doc_id: r for r in suffix_tree.score_documents(docs, held).collect()}
    tokens = [[*WORD.findall((t or "").lower()), "\n"] for t in texts]
    seen = Counter(w for k, t in enumerate(tokens) if k % 4 != 1 for w in t)
    seen.update(tokens[8])  # the row without an id
    if 5 % 4 != 1:
        seen.update(tokens[5])
    total, distinct = sum(seen.values()), len(seen)
    for k, t in enumerate(tokens):
        r = got[k]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(t), sum(w in seen for w in t), total, k % 4 == 1)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in t), rel_tol=1e-9)
        assert r.score <= 1e-9
    out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)
    assert suffix_tree.score_documents(nothing, held).count() == 0


def test_classifier_on_held_out_rows(spark, nothing):
    draw = random.Random(2)
    rows = [(k, sentence(draw, 60) if k % 2 else " ".join(w.upper() + "!!" for w in sentence(draw, 60).split())) for k in range(400)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, quality int")
    got = factorization.quality_scores(table, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == r.doc_id % 2 for r in got if r.held_out and r.doc_id < 900) >= 78
    assert {r.score for r in factorization.quality_scores(table, labels.limit(0), F.col("doc_id") % 5 == 0).collect()} <= {0.5}
    assert factorization.quality_scores(nothing, labels, F.col("doc_id") % 5 == 0).count() == 0


def test_licenses(spark, nothing):
    gpl = ("This program is free software: you can redistribute it and/or really modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation")
    rows = [(0, "x y. Released under the MIT License."), (1, f"intro {gpl} end mit license"), (2, "Licensed under CC BY-NC 4.0."),
            (3, "a general license for the public"), (4, None), (5, "")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (7, 1, 5, 5, "mit")
    assert (got[1].labels, got[1].n_base, got[1].last_word) == ("gpl,mit", 2, len(re.findall(r"\w+", "intro " + gpl + " end")))
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "cc-by-nc", None)
    assert all(got[k].labels == "" and got[k].score == 0 for k in (3, 4, 5))
    assert license_scan.scan_licenses(nothing).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY 3.0", "cc-by"),
    ("Licensed under CC BY-NC-SA 4.0", "cc-by-nc-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice appears in all copies.", "isc"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed", "mpl"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use, reproduce", "bsl"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including", "mit"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation", "agpl,gpl"),  # it names the general public license
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl"),
    ("you are free to use, copy and modify the licensed recipe under the sink. " * 50, ""),
    ("under the terms of the Eclipse tour, the public may license a hat", ""),
])
def test_one_label_for_each_notice(spark, text, labels):
    docs = spark.createDataFrame([(1, f"Made up for the test. {text}"), (2, text + " tail " * 2000 + text)], "doc_id long, text string")
    got = license_scan.scan_licenses(docs).sort("doc_id").collect()
    assert [r.labels for r in got] == [labels] * 2
    assert len(got[1].spans or []) == 2 * len(got[0].spans or [])


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>"
            "We use</div><article><h1>Title {k}</h1><p>Some <b>bold</b>\n text &amp; more {k}<p>second&nbsp;{k}<br>line</article>"
            "<div>Same words everywhere</div><section class=comments><p>first!</section><footer>&copy;</footer>")
    plain = "<body><div>Same words everywhere</div><p>Own text {k}</p>"
    rows = [(k, f"http://a.example/{k}", (page if k < 15 else plain).replace("{k}", str(k))) for k in range(30)]
    copies = [(100 + k, "http://b.example/x", plain) for k in range(15)]
    table = spark.createDataFrame([*rows, *copies, (40, None, None), (41, "x", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in style_tree.extract_text(table).collect()}
    assert got[3].text == "Title 3\nSome bold text & more 3\nsecond 3 line" and got[3].n_chars == len(got[3].text)
    assert got[20].text == "Own text 20"
    assert got[101].text == "Same words everywhere\nOwn text {k}"  # copies of one page are no frame
    assert got[40].text == got[41].text == ""
    assert style_tree.extract_text(table.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["https://a.EXAMPLE.com/en/1?x=/net/es/", "http://www.example.com/en/7", "http://x.com/fr/", "http://x.com", "http://b.net/es/1",
            "http://b.net/de/1", "ftp://net/fr/#a", "no url", None, "http://evilnet/es/1", "http://a.com?q=http://b.net/es/"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/7", "www.example.com/en/", "allow"),
        ("x.com", "/fr/", "com/", "allow"), ("x.com", "", None, "allow"), ("b.net", "/es/1", "net/es/", "block"),
        ("b.net", "/de/1", None, "allow"), ("net", "/fr/", "net/fr/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("evilnet", "/es/1", None, "allow"), ("a.com", "", None, "allow")]


def test_templates_reject_by_their_own_labels(spark):
    """Blocked names make the template of all names blocked; rare clean branches and other hosts stay."""
    names = [f"{a}{b}" for a in "bcdfghkl" for b in ("alo", "enu", "iri", "oma", "uta")]
    rules = {f"shop.example/user/{n}/": "block" for n in names[:12]} | {"shop.example/help/": "allow", "big.net/es/": "block", "big.net/fr/": "block"}
    urls = [f"https://shop.example/user/{n}/page" for n in names] + ["https://shop.example/help/me", "https://shop.example/about"]
    urls += [f"https://other.example/user/{n}/page" for n in names]
    urls += [f"http://big.net/en/{k}" for k in range(2000)] + [f"http://big.net/{lang}/{k}" for lang in ("es", "fr") for k in range(30)]
    urls += [f"http://big.net/de/{k}" for k in range(5)]
    pages = spark.createDataFrame([(k, u, "x", "x") for k, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    got = {urls[r.page_id]: r.verdict for r in url_templates.judge_urls(pages, rules=rules).collect()}
    blocked = {u for u, verdict in got.items() if verdict == "block"}
    assert blocked == {u for u in urls if u.startswith("https://shop.example/user/") or "/es/" in u or "/fr/" in u}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0


def test_branches_with_other_labels_stay_apart(spark):
    """Among many segments below one parent, a blocked one does not take its siblings along, nor they it."""
    names = [f"{a}{b}" for a in "bcdfghkl" for b in ("alo", "enu", "iri", "oma", "uta")]
    rules = {"a.example/spam/": "block"} | {f"a.example/{n}/": "allow" for n in names[:20]}
    urls = [f"http://a.example/spam/{k}" for k in range(12)] + [f"http://a.example/{n}/x{k}" for n in names for k in range(12)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    templates = {r.template for r in url_templates.path_templates(pages.select(
        url_templates.host_of(F.col("url")).alias("host"), url_templates.path_of(F.col("url")).alias("path"),
        F.when(F.col("page_id") < 12, "block").when(F.col("page_id") < 252, "allow").alias("verdict"))).collect()}
    assert templates == {"/spam/*", "/*/*"}
    got = [r.verdict for r in url_templates.judge_urls(pages, rules=rules).orderBy("page_id").collect()]
    assert got == ["block"] * 12 + ["allow"] * 480


def test_article_text_is_kept_whole(spark):
    """What sites name or repeat inside an article stays, but for what says the same under a telling name."""
    page = ("<nav>Home</nav><article><header class='entry-header'><h1>Title {k}</h1></header><h2>Summary</h2><div class='share-price'>Shares rose"
            " {k} %</div><p>super<wbr>long <math><mi>x</mi><mo>=</mo><mn>{k}</mn></math></p><div class='share-links'>Tell your friends</div>"
            "<div class='comments'>first {k}!</div><form>Name</form><div class='advert'>Buy {k}</div></article><footer>f</footer>")
    table = spark.createDataFrame([(k, f"http://a.example/{k}", page.replace("{k}", str(k)), "x") for k in range(20)],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in style_tree.extract_text(table).collect()}
    assert got == {k: f"Title {k}\nSummary\nShares rose {k} %\nsuperlong x={k}" for k in range(20)}


@pytest.mark.parametrize("part, text", [("<a ", None), ("<div>", ""), ("<div>x", None), ("<p class='", None), ('<a href="x>y', None), ("<!-- ", ""),
                                        ("</b", None), ("<script>", ""), ("&amp", None), ("<td class=\"a'>", "")])
def test_broken_pages_take_linear_time(part, text):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    found = style_tree.blocks(page + " >")
    style_tree.blocks(page)
    assert time.process_time() - start < 8
    assert text is None or "".join(t for *_, t in found).strip(" >") == text


def test_tags_end_where_quotes_allow():
    assert [page_tag[2:] for page_tag in style_tree.tags('a <p class="x>y">b</P> < c <!-- <i> --> 1<2 <br/>')] == [
        ("p", ' class="x>y"'), ("/p", ""), ("", ""), ("br", "/")]
    assert [page_tag[2] for page_tag in style_tree.tags('<p class="x>b</p><i>')] == ["p", "/p", "i"]
