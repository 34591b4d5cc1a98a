"""Token alignment of whole texts, made up here, against a plain alignment by the bytes of the tokens."""

import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtables.llm import alignment, bpe

TOKENIZER, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    left, right = Tokenizer.from_file(TOKENIZER), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    left.encode_special_tokens = True
    chars = bpe.byte_characters()

    def ends(pieces):
        out, at = {}, 0
        for k, piece in enumerate(pieces, 1):
            at += len(piece)
            out[at] = k
        return out

    rows, links = [], []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        left_bytes = [bytes(chars[c] for c in left.id_to_token(i)) for i in a]
        right_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(left_bytes) == b"".join(right_bytes) == (" " + text).encode():
            a, b, left_bytes, right_bytes = [], [], [], []
        x, y = ends(left_bytes), ends(right_bytes)
        groups, i, j = [], 0, 0
        for end in sorted(x.keys() & y.keys()):
            groups.append((a[i : x[end]], b[j : y[end]]))
            i, j = x[end], y[end]
        links.append([(g[0][-1], g[1][-1]) for g in groups])
        rows.append((len(a), len(b), ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)))
    count = Counter(pair for found in links for pair in found)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    return [(*row[:2], len(found), len(found), sum(count[p] == top[p[1]] for p in found), sum(count[p] for p in found), row[2])
            for row, found in zip(rows, links, strict=True)]


def test_alignment_agrees_with_whole_texts(spark):
    odd = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b\t\tc", "x<|endoftext|>y <s> </s>", "▁x", "b ▁", "<0x41>", "don't I'll ' s",
           "naïve café 中文字符 \U0001F642\U0001F468‍\U0001F469 ߷", "a b \x85 c　 d\x1c e", "\x00 \x01", "ab" * 3000, "中" * 500, "é é ﬁ"]
    rng = random.Random(3)
    letters = "ab e  \n\t.,'s09é中\U0001F642 \x1c"
    texts = odd + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(300)] + ["the cat sat"] * 3
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(table, TOKENIZER, MODEL).collect()}
    for i, want in enumerate(plain(texts)):
        assert got[i] == want, texts[i]


def test_only_what_is_asked_of_the_groups_is_kept(spark):
    table = spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id long, text string")
    got = alignment.align_tokens(table, TOKENIZER, MODEL, keep=lambda groups: F.length(groups)).collect()
    assert {r.doc_id: r.groups for r in got} == {i + 1: len(row[6]) for i, row in enumerate(plain(["the cat", None]))}


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_WORDS", 4)
    files = [open(f, "rb").read() for f in (TOKENIZER, MODEL)]
    small, large = alignment.WordAligner(*files), alignment.WordAligner(*files)
    for text in ["one two three", "four five six seven", "three eight one", "nine é ten six", "one nine"]:
        if small.full():
            small.shrink()
        found = [[[getattr(a, f)[i] for f in ("groups", "n_left", "n_right")] + [list(a.links[a.link_ends[i] : a.link_ends[i + 1]])]
                  for i in a.read([text])[0]] for a in (small, large)]
        assert found[0] == found[1]
    assert len(small.index) < len(large.index)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(none, TOKENIZER, MODEL).count() == 0
