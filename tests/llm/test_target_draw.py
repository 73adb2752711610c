"""The draw of documents that resemble a target, against the same rules in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from vitalake.llm import target_draw

SCHEMA = "doc_id long, text string, weight string, part string"


def plain_features(text: str | None, max_words: int) -> tuple[int, list[int]]:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 500 for run in runs]


def plain_draw(docs, target, max_words, percent):
    features = {i: plain_features(text, max_words) for i, text, *_ in docs}
    s, t = Counter(), Counter()
    for _, buckets in features.values():
        s.update(buckets)
    for text in target:
        t.update(plain_features(text, max_words)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)}
    rows = {}
    for i, (_, buckets) in features.items():
        u = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in buckets)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    fit = sorted((i for i in rows if features[i][0] >= 5), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("max_words", [1, 2, 3])
def test_the_draw_follows_the_rules(spark, max_words, monkeypatch):
    monkeypatch.setattr(target_draw, "HEAD_RUNS", 9)
    rng = random.Random(4)
    words = ["The", "of", "año", "x1", "--", "Éa", "tea\x00cup", "día", "b"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \t", "a", "The of " * 4000] + [" ".join(rng.choices(words, [9] * 9 + [1] * 40, k=rng.randint(0, 30))) for _ in range(200)]
    docs = [(i, text, "clash", None) for i, text in enumerate(texts)]
    target = ["The of año", None, "w1 w2 w3 The of"]
    found = target_draw.draw_like_target(
        spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, max_words, 500
    )
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_draw(docs, target, max_words, 30)


def test_missing_keys_repeated_rows_and_empty_tables(spark):
    long_text = "one two three four five"
    docs = spark.createDataFrame([(1, long_text, None, None)] * 4 + [(None, long_text, None, None)] * 2, SCHEMA)
    target = spark.createDataFrame([("one",)], "text string")
    rows = target_draw.draw_like_target(docs, target, 50, 5).collect()
    assert len(rows) == 6 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3]
    assert target_draw.draw_like_target(docs.limit(0), target).count() == 0
    assert target_draw.draw_like_target(docs, target.limit(0), 100, 5).filter("rank IS NULL").count() == 0
