"""The tokenizer of the packing job holds no words between tasks."""

import pyarrow as pa

from streamtables.llm.common import tokenizer_file
from streamtables.llm.packing import Coder


def test_known_runs_are_forgotten():
    with open(tokenizer_file("word_bpe_49k.json")) as f:
        coder = Coder(f.read())
    texts = pa.array(["Some words, some more", None])
    first = coder.encode(texts)
    assert coder.recent
    coder.forget()
    assert not coder.recent and not coder.older and coder.encode(texts) == first
