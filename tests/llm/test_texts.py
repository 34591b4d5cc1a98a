"""Text operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtables.llm import bpe, jaccard, language, licenses, packing, quality, substrings

FOLDER = os.environ["TOKENIZER_DIR"]
# made up: empty, null, long, repeated and unusual texts
ODD = ["", None, " \n\t ", "a", "a b", "don't  stop", "x<|endoftext|>y", "é\x1c中文 ñ  z", "12 345", "ab" * 3000, "same text here again", "same text here again"]


def table(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(3)


def test_bpe_agrees_with_the_tokenizers_library(spark):
    path = f"{FOLDER}/byte_bpe_50k.json"
    tool = Tokenizer.from_file(path)
    coded = bpe.encode_texts(table(spark, ODD), path)
    got = {r.doc_id: r for r in coded.withColumn("back", bpe.decode_ids(spark, path)("token_ids")).collect()}
    for i, text in enumerate(ODD):
        want = tool.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == want
        assert got[i].back == tool.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(table(spark, ODD).limit(0), path).count() == 0


def covered(texts, length):
    seen = defaultdict(int)
    data = [(t or "").encode() for t in texts]
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] += 1
    out = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_repeated_passages_agree_with_brute_force(spark, monkeypatch, crowded):
    rng = np.random.default_rng(1)
    base = ["".join(rng.choice(list("abc dé"), int(n))) for n in rng.integers(0, 400, 15)]
    texts = ODD + base + ["b" * 300, "x" * 39, "x" * 39]
    for _ in range(30):
        a, b = rng.choice(base), rng.choice(base)
        texts.append(b[: len(b) // 2] + a[int(rng.integers(len(a) + 1)) :] + b[-20:])
    spans = substrings.repeated_spans
    monkeypatch.setattr(substrings, "repeated_spans", lambda d, k, t, n: spans(d, k, t, n, crowded))
    got = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeated(table(spark, texts), length=40).collect()}
    assert [got[i] for i in range(len(texts))] == covered(texts, 40)


def groups(texts, words=4, percent=85):
    sets, root = {}, list(range(len(texts)))
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_groups_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [*ODD, "One two three FOUR", "one two three four", "É a b c", "é a b c"]
    for _ in range(25):
        words = [f"w{i}" for i in rng.integers(0, 300, int(rng.integers(1, 150)))]
        for _ in range(int(rng.integers(1, 14))):
            copy = list(words)
            for _ in range(int(rng.integers(0, 1 + len(copy) // 30))):
                copy[rng.integers(len(copy))] = "new"
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component) for r in jaccard.similar_groups(table(spark, texts)).collect()}
    assert got == groups(texts)


def test_runs_of_a_text_give_the_ids_of_the_whole_text():
    path = f"{FOLDER}/word_bpe_49k.json"
    tool, coder, pick = Tokenizer.from_file(path), packing.Coder(Path(path).read_text()), random.Random(4)
    # made up for the test: what changes under lower case or composition, white space of all kinds, special tokens
    parts = ["a", "S", "s", "the", "ing", "'", "'s", "'LL", "É", "e\u0301", "\u0130", "ß", "\u212a", "Σ", "я", "中", "1", "٣", ".", ",", "<", "\u0338",
             "<|endoftext|>", "<|EndOfText|>", "<|", " ", "\n", "\x0b", "\x1c", "\x85", "\u3000", "\u200b", "_", "$", "\0", "😀"]
    texts = [None, "", " ", *("".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(20_000))]
    want = [np.array(tool.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert coder.encode(pa.array(texts)) == want
    coder.recent, coder.older = {}, coder.recent
    assert coder.encode(pa.array(texts)) == want


def test_packing_uses_each_token_once_and_keeps_the_mixture(spark):
    tool = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    texts = ODD + [f"number {i} " * (i % 70) for i in range(300)]
    pieces = packing.pack_documents(table(spark, texts), f"{FOLDER}/word_bpe_49k.json", 2, size=256).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        want = tool.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want
    assert pieces.doc_id.nunique() == len(texts)
    places = pieces.sort_values(["sequence_id", "offset"])
    sizes = places.groupby("sequence_id").length.sum()
    assert (places.offset == places.groupby("sequence_id").length.cumsum() - places.length).all()
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes) and (sizes != 256).sum() <= 8
    assert packing.pack_documents(table(spark, texts).limit(0), f"{FOLDER}/word_bpe_49k.json", 2).count() == 0


def test_windows_follow_the_targets():
    plan = packing.plan_windows(np.array([400_000, 300_000, 50]), np.array([0.75, 0.25, 0.0]), size=1000)
    assert (np.abs(plan[0].takes[:, 0] - 750) <= 1).all() and (plan[0].takes.sum(axis=1) == 1000).all()
    assert (sum(s.takes.sum(axis=0) * s.repeats for s in plan) == [400_000, 300_000, 50]).all()


def test_each_of_many_sources_keeps_its_share(spark):
    path, sources = f"{FOLDER}/word_bpe_49k.json", 100
    rows = [(i, "word " * 99, f"s{i // 20:03}") for i in range(20 * sources)]  # 2000 tokens of each source, one source after the other
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(4, "doc_id")
    pieces = packing.pack_documents(docs, path, 2, size=1024).toPandas().sort_values(["doc_id", "start"])
    assert (pieces.start == pieces.groupby("doc_id").length.cumsum() - pieces.length).all()
    assert (pieces.groupby("doc_id").length.sum() == 100).all() and len(set(pieces.doc_id)) == len(rows)
    places = pieces.sort_values(["sequence_id", "offset"])
    assert (places.offset == places.groupby("sequence_id").length.cumsum() - places.length).all()
    early = pieces[pieces.sequence_id < pieces.sequence_id.max() // 2].groupby(pieces.doc_id // 20).length.sum()
    assert len(early) == sources and early.between(900, 1100).all()

    targets = {f"s{i:03}": 2.0 if i == 99 else 1.0 for i in range(20, sources)}
    pieces = packing.pack_documents(docs, path, 2, size=1024, targets=targets).toPandas()
    early = pieces[pieces.sequence_id < 50].groupby(pieces.doc_id // 20).length.sum()
    assert set(early.index) == set(range(20, sources))
    assert abs(early[99] - 50 * 1024 * 2 / 81) < 20 and (early.drop(99) - 50 * 1024 / 81).abs().max() < 20


def test_licences_are_found_whatever_their_case_and_punctuation(spark):
    texts = [*ODD, "Some words.\nRELEASED under the MIT license!\nMore words.", "of the work under the version", licenses.TEMPLATES[2][1] + " more"]
    found = {r.doc_id: (r.license, bytes(r.passage)) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert found[len(ODD)] == ("MIT", b"RELEASED under the MIT license")
    assert set(found) == {len(ODD), len(ODD) + 2}


def test_neighbouring_licence_statements_do_not_hide_each_other():
    tool = licenses.Templates(licenses.TEMPLATES, 0.8)
    names = lambda text: [(name, passage) for name, _, _, _, passage in tool.scan(text)]
    assert names(b"Released under the MIT License. Licensed under the Apache License, Version 2.0.") == [
        ("MIT", b"Released under the MIT License"), ("Apache-2.0", b"Licensed under the Apache License, Version 2.0")]
    assert names(b"This work is licensed under CC BY 4.0.") == [("CC-BY-4.0", b"licensed under CC BY 4.0")]
    assert names(b"Licensed under CC BY 4.0. " * 50) == [("CC-BY-4.0", b"Licensed under CC BY 4.0")] * 50


def test_licences_are_told_apart_from_their_neighbours(spark):
    notice = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    whole = dict(reversed([t for t in licenses.full_texts() if len(t[1]) > 500]))
    opening = whole["BSD-2-Clause"].partition(":")[0]
    want = {notice.format("program", "General", "2"): "GPL-2.0", notice.format("program", "General", "3"): "GPL-3.0",
            notice.format("library", "Lesser General", "2.1"): "LGPL-2.1", notice.format("library", "Lesser General", "3"): "LGPL-3.0",
            opening: "BSD", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", notice.format("program", "General", "9"): None,
            **{text: name for name, text in whole.items()}}
    found = licenses.find_licenses(table(spark, list(want))).groupBy("doc_id").agg(F.collect_list("license").alias("names")).collect()
    got = {r.doc_id: r.names for r in found}
    assert [got.get(i) for i in range(len(want))] == [name and [name] for name in want.values()]
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "Apache-2.0", "ISC", "BSD-2-Clause", "BSD-3-Clause"} <= set(whole)


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language.language_job(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language.GruModel(["en"], language.fit(["abc"], ["en"]).params)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(table(spark, ODD), model).collect()}
    assert odd[0] == odd[1] == odd[2] == odd[8] == ("und", 0.0) and odd[4][0] == "en"


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = quality.quality_scores_job(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.9
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in got)


def test_long_texts_score_alike_in_pieces():
    model = quality.fit([b"good text", b"bad $$$ text"] * 20, np.array([1.0, 0.0] * 20, np.float32), rounds=1)
    text = bytes(np.random.default_rng(2).integers(32, 127, 5000).astype(np.uint8))
    texts = [text, b"", b"abc"]
    assert np.allclose(quality.Scorer(model, 1 << 10).score(texts), quality.Scorer(model, 1 << 16).score(texts), atol=1e-6)
