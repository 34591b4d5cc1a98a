"""Importance resampling against a plain fold over small texts made up here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from streamtables.llm.resampling import resample

# made up: empty, null, punctuation only, repeated, other scripts
ODD = [None, "", " .,! ", "Été à Paris, 2024!", "a-b a_b A\x00b", "中文 words中", "same words here " * 9, "same words here " * 9]


def expected(docs, target, share, seed, least, longest, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    here = Counter(b for _, t in docs for b in features(t)[1])
    there = Counter(b for t in target for b in features(t)[1])
    s, t = sum(here.values()), sum(there.values())
    gain = {b: math.floor(1000 * math.log((there[b] + 1) * (s + buckets) / ((here[b] + 1) * (t + buckets)))) for b in here}
    out = {}
    for i, text in docs:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in out if out[i][0] >= least), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[: share * len(order) // 100], 1):
        out[i][4] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_agrees_with_a_plain_fold(spark, longest):
    texts = ODD + [" ".join(f"w{i * j % 13}" for j in range(i % 40)) for i in range(80)]
    docs, target = list(enumerate(texts)), ["w1 w2 w3 w1 w2", None, "same w5"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, rank string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(table, wanted, share=30, least_words=6, longest=longest, buckets=50).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in got} == \
        expected(docs, target, 30, 2024, 6, longest, 50)


def test_empty_tables_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b")], "doc_id long, text string")
    none = table.limit(0).select("text")
    assert resample(table.limit(0), none).count() == 0
    got = resample(table, none, share=100, least_words=3).collect()
    assert sorted((r.doc_id, r["rank"]) for r in got if r["rank"]) == [(1, 1), (1, 2)]
    assert len(got) == 3
