"""Choosing the classes of rare words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from vitalake.llm import class_ngrams
from vitalake.llm.class_ngrams import CELLS, CLASSES, best_classes, class_gains


def test_rare_words_get_their_best_class_at_little_cost(monkeypatch):
    # made-up counts: each word was seen a few times, some twice in a row
    rng = np.random.default_rng(5)
    words, old = 1500, rng.integers(0, CLASSES, 1500)
    counts = np.zeros((words, CELLS))
    for word, home in enumerate(old):
        for _ in range(rng.integers(1, 4)):
            counts[word, rng.integers(0, CLASSES)] += 1
            counts[word, CLASSES + rng.integers(0, CLASSES)] += 1
        if word % 7 == 0:
            counts[word, [home, CLASSES + home, 2 * CLASSES]] += 1
    table = rng.integers(0, 1000, (CLASSES, CLASSES)).astype(float)
    for row, home in zip(counts, old, strict=True):
        table[:, home] += row[:CLASSES]
        table[home] += row[CLASSES:-1]
    expected = []
    for row, home in zip(counts, old, strict=True):
        left, right, twice, rest = row[:CLASSES].copy(), row[CLASSES:-1].copy(), row[-1], table.copy()
        left[home] -= twice
        right[home] -= twice
        rest[home] -= right
        rest[:, home] -= left
        rest[home, home] -= twice
        expected.append(class_gains(rest, right, left, twice).argmax())

    worked_out, plogp = [], class_ngrams._plogp
    monkeypatch.setattr(class_ngrams, "_plogp", lambda x: worked_out.append(np.size(x)) or plogp(x))
    near = pa.array([[{"cell": int(c), "n": int(row[c])} for c in np.flatnonzero(row)] for row in counts], pa.list_(pa.struct([("cell", pa.int32()), ("n", pa.int64())])))
    assert best_classes(near, old, table).tolist() == expected
    assert sum(worked_out) < words * CLASSES * CLASSES  # less than one table of class pairs a word
