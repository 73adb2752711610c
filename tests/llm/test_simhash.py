"""SimHash fingerprints and links against a plain, quadratic version."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from vitalake.llm.simhash import _spanning, close_fingerprints, drop_near_duplicates, near_duplicates
from vitalake.llm.source_mix import take_mix

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def sample_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"wort{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(200, 400))) for _ in range(12)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one\ttwo", 5: "ONE TWO", 6: "x " * 20_000}
    for text in base:
        for _ in range(4):
            edited = text.split(" ")
            edited[rng.randrange(len(edited))] = "changed"
            texts[len(texts)] = " ".join(edited)
    return texts


@pytest.mark.parametrize("group_fingerprints", [100_000, 2])
def test_components_equal_the_quadratic_version(spark, group_fingerprints):
    texts = sample_texts()
    # Columns whose names the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    rows = near_duplicates(docs, group_fingerprints=group_fingerprints).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{v:016x}" for i, v in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, 3)


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d", "", ""), (7, "a b c d", "", ""), (None, "a b c d", "", ""), (9, "a b c d", "", "")], SCHEMA)
    assert sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect()) == [(-1, 7), (7, 7), (7, 7), (9, 7)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 7, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_chain_of_close_fingerprints_is_one_component(spark):
    chain = [(1 << (2 * i)) - 1 for i in range(20)]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in chain], "bits long"), 3).collect()
    assert {(min(r), max(r)) for r in links} == {(a, b) for a, b in zip(chain, chain[1:], strict=False)}


def test_spanning_links_connect_what_all_links_connect():
    rng = np.random.default_rng(3)
    for density in (0.2, 0.5, 1.0):
        close = np.triu(rng.random((60, 60)) < density, 1)
        close[:, 30:40] = close[30:40] = False

        def classes(pairs):
            root = list(range(120))
            for a, b in pairs:
                low, high = sorted((root[a], root[b + 60]))
                root = [low if r == high else r for r in root]
            return root

        few = _spanning(close)
        assert len(few) <= min(close.sum(), 480) and (density < 0.5 or len(few) < 120)
        assert classes(few) == classes(np.argwhere(close))


def test_columns_may_have_any_name(spark):
    columns = "doc_id long, source string, text string, repeated_id long, mix_row string, Mix_Copies int, row int, copies string, document int"
    rows = [(i, "a", f"one two three {i // 2}", i, "mine", i, 1, "x", 2) for i in range(8)]
    docs = spark.createDataFrame(rows, columns)
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == rows[::2]
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
