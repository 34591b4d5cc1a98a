"""Finding licence statements in texts.

Windows of the text are compared with licence templates by the Dice coefficient of their
word pairs.  Windows of a very different size, or with few pairs of the template, cannot
reach the wanted coefficient, so most texts and templates are ruled out by counting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.llm.common import texts_as_bytes, workers_ready

#: Common statements and notices, as (licence, text).  All BSD licences open with the same sentence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

GNU = [("GPL", "General", "program", ("1", "2", "3")), ("LGPL", "Library General", "library", ("2",)), ("LGPL", "Lesser General", "library", ("2", "2.1", "3")),
       ("AGPL", "Affero General", "program", ("3",))]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NAMED = [("Apache-2.0", "Apache License 2.0"), ("Apache-1.1", "Apache License, Version 1.1"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
         ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
         ("MPL-1.1", "Mozilla Public License, Version 1.1"), ("MPL-2.0", "Mozilla Public License, Version 2.0"),
         ("EPL-1.0", "Eclipse Public License, Version 1.0"), ("EPL-2.0", "Eclipse Public License, Version 2.0")]


def notices() -> Iterator[tuple[str, str]]:
    """Standard notices of the licences that come in versions and variants."""
    for short, title, work, versions in GNU:
        for v in versions:
            name, whole = f"{short}-{v if '.' in v else v + '.0'}", f"GNU {title} Public License"
            free = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {whole} as published by the Free Software Foundation"
            yield name, f"This work is licensed under the {whole}, version {v}."
            yield name, f"{free}; either version {v} of the License, or (at your option) any later version."
            yield name, f"{free}; version {v} of the License."
    for kind, title in CREATIVE_COMMONS.items():
        for v, port in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}."
            yield f"CC-{kind}-{v}", f"This work is licensed under a Creative Commons {title} {v} {port} License."
    for name, title in NAMED:
        yield name, f"Licensed under the {title}."
        yield name, f"Released under the {title}."
    yield "CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    yield "MPL-2.0", ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                      "You can obtain one at https://mozilla.org/MPL/2.0/.")
    yield "MPL-1.1", ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
                      "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/")


def full_texts() -> Iterator[tuple[str, str]]:
    """The whole texts of common licences; those of the BSD family also without their disclaimer."""
    for file in sorted((files("streamtables.llm") / "license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        yield name, text
        if name.startswith("BSD-"):
            yield name, text[: text.index("THIS SOFTWARE IS PROVIDED")]


def standard_templates() -> list[tuple[str, str]]:
    """All templates, read where the job starts."""
    return [*TEMPLATES, *notices(), *full_texts()]


#: ASCII letters in lower case, digits and all bytes above ASCII stay; the rest is space.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
NOTICE = 100  # templates of at most so many words must match in the version they state
FOUND = T.StructType().add("license", "string").add("score", "double").add("begin", "integer").add("end", "integer").add("passage", "binary")


class Templates:
    """Word pairs of all templates, and the least score that counts."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        split = [t.encode().translate(NORMAL).split() for _, t in templates]
        self.names, self.least = [name for name, _ in templates], least
        self.words = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for ws in split for w in ws))}
        self.n = len(self.words) + 1
        codes = [np.array([self.words[a] * self.n + self.words[b] for a, b in zip(ws, ws[1:], strict=False)], np.int64) for ws in split]
        self.codes = np.unique(np.concatenate([*codes, np.zeros(1, np.int64)]))  # 0 is no pair of words
        self.counts = np.zeros((len(self.codes), len(codes)), np.int16)
        for t, own in enumerate(codes):
            np.add.at(self.counts[:, t], np.searchsorted(self.codes, own), 1)
        self.sizes = np.array([len(own) for own in codes], np.int64)
        # a window that reaches the score shares at least so many pairs with the template, and is at most so long
        self.shared = np.maximum(1, np.ceil(self.sizes * least / (2 - least) - 1e-9)).astype(np.int64)
        self.longest = np.floor(self.sizes * (2 - least) / max(least, 1e-9) + 1e-9).astype(np.int64)
        self.versions = [self.version_pairs(ws) if len(ws) <= NOTICE else set() for ws in split]

    def version_pairs(self, words: list[bytes]) -> set[int]:
        """Places in ``codes`` of the pairs that state a version."""
        own = {self.words[a] * self.n + self.words[b] for a, b in zip(words, words[1:], strict=False) if b.isdigit() and (a == b"version" or a[-1:].isdigit())}
        return set(np.searchsorted(self.codes, sorted(own)).tolist())

    def windows(self, t: int, places: np.ndarray, pairs: np.ndarray) -> list[tuple[float, float, int, int, int]]:
        """(lead over the least score, score, template, first pair, last pair) of the best window from each start.

        ``places`` [pairs of the text that occur in a template] are ascending positions, ``pairs`` their places in ``codes``.
        """
        often = self.counts[pairs, t]
        at, own, often = places[often > 0], pairs[often > 0], often[often > 0]
        size, shared = int(self.sizes[t]), int(self.shared[t])
        if len(at) < shared:
            return []
        starts = np.flatnonzero(at[shared - 1 :] - at[: len(at) - shared + 1] < self.longest[t])
        if not len(starts):
            return []
        # a pair counts as often as the template has it: not if that many equal ones lie before it in the window
        order = np.argsort(own, kind="stable")
        rank, back = np.arange(len(order)), often[order].astype(np.int64)
        same = (rank >= back) & (own[order[np.maximum(rank - back, 0)]] == own[order])
        full = np.full(len(at), -1)
        full[order[same]] = order[(rank - back)[same]]
        ends = np.searchsorted(at, at[starts] + self.longest[t])
        out = []
        for a, end in zip(starts.tolist(), ends.tolist(), strict=True):
            both = 2 * np.cumsum(full[a:end] < a)
            sizes = at[a:end] - at[a] + 1 + size
            scores = both / sizes
            k = int(scores.argmax())
            if scores[k] >= self.least and scores[k] > 0:
                out.append((float(both[k] - self.least * sizes[k]), float(scores[k]), t, int(at[a]), int(at[a + k])))
        return out

    def statements(self, places: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int, str, float]]:
        """(first pair, last pair, licence, score) of windows that do not overlap, those with the largest lead first."""
        kinds, often = np.unique(pairs, return_counts=True)
        likely = np.flatnonzero(np.minimum(self.counts[kinds], often[:, None]).sum(axis=0) >= self.shared)
        found = [w for t in likely.tolist() for w in self.windows(t, places, pairs)]
        if not found:
            return []
        out, taken = [], np.zeros(int(places[-1] - places[0]) + 2, bool)
        for _, score, t, a, b in sorted(found, key=lambda w: (-w[0], w[2], w[3])):
            own = slice(a - int(places[0]), b + 2 - int(places[0]))  # its words, one more than its pairs
            inside = pairs[np.searchsorted(places, a) : np.searchsorted(places, b, "right")] if self.versions[t] else ()
            if not taken[own].any() and self.versions[t].issubset(inside):
                taken[own] = True
                out.append((a, b, self.names[t], score))
        return out

    def scan(self, text: bytes) -> list[tuple[str, float, int, int, bytes]]:
        """(licence, score, begin, end, passage) of each statement; begin and end are byte positions."""
        normal = text.translate(NORMAL)
        words = normal.split()
        ids = np.fromiter((self.words.get(w, 0) for w in words), np.int64, len(words))
        places = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        codes = ids[places] * self.n + ids[places + 1]
        pairs = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[pairs] == codes
        places, pairs = places[known], pairs[known]
        found, open_ = [], [(0, len(words))]
        while open_:  # what lies between statements may hold smaller ones
            begin, end = open_.pop()
            own = slice(*np.searchsorted(places, [begin, end - 1]))
            if own.start < own.stop and (new := sorted(self.statements(places[own], pairs[own]))):
                found += new
                open_ += zip([begin, *(b + 2 for _, b, *_ in new)], [*(a for a, *_ in new), end], strict=True)
        if not found:
            return []
        spans = [m.span() for m in re.finditer(rb"[^ ]+", normal)]
        return [(name, score, spans[a][0], spans[b + 1][1], text[spans[a][0] : spans[b + 1][1]]) for a, b, name, score in sorted(found)]


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """A row (key, license, score, begin, end, passage) for each licence statement in the whole texts.

    Case and punctuation do not matter.  Statements never overlap: of several fitting ones
    the one furthest above ``least`` for its length counts, and of equal ones the first.  A
    short notice only fits if the text states the same version.  Null and empty texts have no statements; repeated rows
    are reported as often as they are there.
    """
    workers_ready(docs)
    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("_text"))
    schema = T.StructType([rows.schema[key], *FOUND.fields])
    source = docs.sparkSession.sparkContext.broadcast(Templates(standard_templates() if templates is None else templates, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = source.value
        for batch in batches:
            found = [(i, *f) for i, t in enumerate(texts_as_bytes(batch.column("_text"))) for f in tool.scan(t)]
            columns = list(zip(*found, strict=True)) or [[]] * 6
            kinds = pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(columns[0], pa.int64())), *(pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True))],
                                             names=schema.names)

    return rows.mapInArrow(run, schema)


def license_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence statement in the documents, with the licence it names and the passage itself."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).withColumn("passage", F.col("passage").cast("string"))
