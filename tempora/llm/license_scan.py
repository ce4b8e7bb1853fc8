"""License notices in documents by diagonal voting.

Word triples of each document are joined with their positions in known notices.
Every match votes for the diagonal (position in the document minus position in
the notice); neighbouring diagonals are merged, so a few inserted or missing
words do not split a notice. A span is verified by its words: it must hold enough
of the notice and little else, and of notices that begin at the same place, such as
those of related licenses, only the one that fits best counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm import text_arrays as ta
from tempora.llm.frames import kept_table, map_texts

WIDTH = 3
#: Diagonals of one notice whose distance is at most this belong to one span.
NEIGHBOUR = 3
#: Least share of a notice's word triples that a span must hold, and least share of the notice's words in the span.
COVERAGE = 0.6

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and opening words of common licenses, and their labels.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
             "of the GNU General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("bsl", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
            "and accompanying documentation covered by this license"),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "Licensed under CC0 1.0"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced"),
]
#: Conditions that a Creative Commons license can add to attribution, by abbreviation.
CC_CONDITIONS = {"": "", "-sa": "-ShareAlike", "-nd": "-NoDerivatives", "-nc": "-NonCommercial",
                 "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
for _short, _long in CC_CONDITIONS.items():
    NOTICES += [(f"cc-by{_short}", f"Licensed under CC BY{_short}"),
                (f"cc-by{_short}", f"licensed under a Creative Commons Attribution{_long}")]


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = ta.utf8(column)
    starts, ends, rows = ta.runs(data, at, ta.ALPHANUMERIC)
    return ta.run_hashes(data, starts, ends, ta.LOWER), rows


def _triples(notices: list[tuple[str, str]]) -> list[tuple[str, int, int, int, int]]:
    """Label, notice number, position and hash of each notice's word triples, and their number."""
    out = []
    for number, (label, text) in enumerate(notices):
        hashes, first = ta.window_hashes(*_word_hashes(pa.array([text])), WIDTH)
        out += [(label, number, int(p), int(h), len(hashes)) for h, p in zip(hashes.view(np.int64), first)]
    return out


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document with the licenses it names or quotes.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and
    largest start of the naming phrases; ``base_labels``: their labels; ``spans``:
    label, first and last word and coverage of each notice found; ``labels``: all
    labels; ``score``: 1 if a phrase stands in the text, else the best coverage.
    A null text has no words.
    """
    triples = _triples(notices or NOTICES)
    known = np.unique(np.array([t[3] for t in triples], np.int64).view(np.uint64))
    phrases = [(label, _word_hashes(pa.array([phrase]))[0]) for phrase, label in PHRASES.items()]

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        n = part.num_rows
        words, rows = _word_hashes(part.column(1))
        begin = np.searchsorted(rows, np.arange(n + 1))
        places, labels = [], []
        for k, (_, phrase) in enumerate(phrases):
            m = max(len(words) - len(phrase) + 1, 0)
            hit = rows[:m] == rows[len(words) - m:]
            for j, word in enumerate(phrase):
                hit = hit & (words[j:j + m] == word)
            places.append(np.flatnonzero(hit))
            labels.append(np.bincount(rows[places[-1]], minlength=n) > 0)
        base = np.sort(np.concatenate(places))
        count = np.bincount(rows[base], minlength=n)
        ends = np.cumsum(count)
        has = count > 0
        first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
        first[has] = base[ends[has] - count[has]] - begin[:-1][has]
        last[has] = base[ends[has] - 1] - begin[:-1][has]
        hashes, start = ta.window_hashes(words, rows, WIDTH)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[place] == hashes)
        row = rows[start[hit]]
        matches = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(start[hit] - begin[row]), pa.array(hashes[hit].view(np.int64))], ["at", "hash"]))
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(np.diff(begin)), pa.array(count), pa.array(first, mask=~has), pa.array(last, mask=~has),
             pa.array([[label for (label, _), x in zip(phrases, row) if x] for row in np.stack(labels, 1)], pa.list_(pa.string())),
             matches], ["doc_id", "n_words", "n_base", "first_word", "last_word", "named", "matches"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scanned = kept_table(map_texts(
        rows, "t", f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, named array<string>,"
        " matches array<struct<at: long, hash: long>>", run).withColumn("row", F.monotonically_increasing_id()), "license_matches")
    templates = docs.sparkSession.createDataFrame(triples, "label string, notice int, place int, hash long, size int")
    votes = scanned.select("row", F.explode("matches").alias("m")).select("row", "m.*").join(
        F.broadcast(templates), "hash").groupBy("row", "label", "notice", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    # a gap between diagonals starts a new span; the running number of gaps names the span
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOUR
    spans = votes.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("span", F.sum("gap").over(order)).groupBy(
        "row", "label", "notice", "size", "span").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.min("first").alias("first"),
        (F.max("last") + WIDTH - 1).alias("last"), F.min_by("diagonal", "first").alias("begin"))
    words = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + WIDTH - 1)))))
    verified = spans.withColumn("coverage", F.size("places") / F.col("size")).withColumn("words", words).where(
        (F.col("coverage") >= COVERAGE) & (F.col("words") >= COVERAGE * (F.col("last") - F.col("first") + 1)))
    # words found less words missing
    fit = 2 * F.col("words") - (F.col("size") + WIDTH - 1)
    best = F.max("fit").over(Window.partitionBy("row", "begin"))
    found = verified.withColumn("fit", fit).withColumn("best", best).where("fit = best").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "label", "coverage"))).alias("spans"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed("named").alias("base_labels"),
        listed(F.concat("named", F.coalesce(F.transform("spans", lambda s: s["label"]), none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(
            F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))).alias("score"), "spans")
