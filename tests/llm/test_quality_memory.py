"""The quality scorer unpacks few texts at a time."""

import numpy as np
import pyarrow as pa

from streamtables.llm import quality


class Lengths:
    """Stands in for the scorer: a text's score is its length."""

    def __init__(self):
        self.held = []

    def score(self, texts):
        self.held.append(sum(map(len, texts)))
        return np.array([float(len(t)) for t in texts])


def test_texts_are_unpacked_in_slices():
    texts = [None, "", *("x" * (500_000 + i) for i in range(40)), "é"]  # made up
    scorer = Lengths()
    assert quality.score_column(scorer, pa.array(texts)).tolist() == [len((t or "").encode()) for t in texts]
    assert max(scorer.held) <= 4 << 20 and len(scorer.held) > 4
    assert quality.score_column(scorer, pa.array([], pa.string())).tolist() == []
