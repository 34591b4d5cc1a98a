"""Secret scans: a plain scan of each pattern, and which parts are linked. All credentials here are made up for the test."""

import re

from streamtables.llm.secrets import scan_secrets

KEY_ID, BARE = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"


def found(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)
    got = {r.doc_id: r for r in scan_secrets(table).collect()}
    assert len(got) == len(texts)
    return [got[i] for i in range(len(texts))]


def plain(text):
    out = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, (kind, pattern, least) in enumerate([("assign", assign, 6), ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)]):
        for m in re.finditer(pattern, text or "", re.I | re.A if i == 0 else 0):
            if len(m[m.lastindex]) >= least:
                out.append((m.start(), i, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_certain_parts_agree_with_plain_patterns(spark):
    texts = [None, "", "nothing here", 'token = "' + "0a" * 20 + '"', "API_KEY:abc secret:token:abcdefgh", "ſecret=abcdefg toKen=abcdefg",
             "é\U0001F642 passwd='hunter2-x'", "AKIA short AKIA" + "B" * 15, "xAKIA" + "B" * 40 + "a", "0a" * 5000, KEY_ID + " " + KEY_ID,
             "secret = a password = bbbbbbb", "pass " * 3000 + "secret : 1234567"]
    for text, row in zip(texts, found(spark, texts), strict=True):
        assert [tuple(s) for s in row.found if s.kind in ("assign", "access", "hex")] == plain(text), text


def test_weak_parts_need_their_complement(spark):
    near = f"url https://db.example.com/x\nuser = ann\nid {KEY_ID}\n{BARE}\n"
    texts = [near, BARE, "user = ann at https://db.example.com", f"user = ann\n\n{BARE}", f"user = ann {'word ' * 100}{BARE}",
             f"user: ann, password: hunter22"]
    kinds = [[s.kind for s in r.found] for r in found(spark, texts)]
    assert kinds == [["address", "account", "access", "key"], [], [], [], [], ["account", "assign"]]
    first = found(spark, texts)[0].credentials
    assert [(c.identifier.kind, c.secret.kind, c.address.kind) for c in first] == [("account", "key", "address"), ("access", "key", "address")]
    assert near[first[0].secret.start : first[0].secret.end] == BARE


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
