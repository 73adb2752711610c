"""Language profiles on made-up languages, and bundles against a plain sum."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from vitalake.llm.language_profiles import LetterRuns, language_of, learn_languages, letter_vectors

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_bundle(text: str, dimensions: int) -> np.ndarray:
    total = np.zeros(dimensions)
    letters = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    vector = {c: letter_vectors(np.array([ord(c)]), dimensions)[0].astype(float) for c in set(letters)}
    for a, b, c in zip(letters, letters[1:], letters[2:], strict=False):
        if b != " ":
            total += np.roll(vector[a], 2) * np.roll(vector[b], 1) * vector[c]
    return total


def test_bundles_equal_a_plain_sum():
    texts = ["A", "", None, "Straße, ÉTÉ", "the cat the cat", "12 %", "日本語 のテキスト"] + ["abc " * 99] * 70
    runs = LetterRuns(pa.array(texts), 128)
    assert np.array_equal(runs.bundles(np.arange(len(texts)), len(texts)), [plain_bundle(t or "", 128) for t in texts])
    assert np.array_equal(runs.bundles(np.zeros(len(texts), int), 1)[0], sum(plain_bundle(t or "", 128) for t in texts))


def test_letters_have_nearly_orthogonal_vectors():
    vectors = letter_vectors(np.arange(97, 123)).astype(float)
    cosines = vectors @ vectors.T / vectors.shape[1] - np.eye(26)
    assert np.abs(cosines).max() < 0.15


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(6)
    syllables = {"north": ["ska", "vik", "jor", "å", "den"], "south": ["lla", "ción", "que", "o", "den"], "east": ["цва", "пол", "ный", "ю", "ка"]}
    rows = []
    for i in range(300):
        language = rng.choice(list(syllables))
        words = ["".join(rng.choices(syllables[language], k=3)) for _ in range(rng.randint(5, 40))]
        rows.append((i, " ".join(words).title(), language, None))
    return spark.createDataFrame([*rows, (900, "unlabelled", None, None), (901, None, "north", None), (902, "123", "digits", None)], SCHEMA)


def test_unseen_texts_get_their_language(spark, spoken):
    languages, profiles = learn_languages(spoken.filter("doc_id % 3 <> 1").repartition(7))
    assert languages == ["east", "north", "south"]
    rows = spoken.select("doc_id", "lang", language_of("text", languages, profiles).alias("p")).select("*", "p.*").collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in rows if r.doc_id < 300)
    assert {r.doc_id: (r.lang_pred, r.score) for r in rows if r.doc_id > 900} == {901: ("und", 0), 902: ("und", 0)}


def test_without_training_texts_no_language_is_named(spark, spoken):
    languages, profiles = learn_languages(spoken.limit(0))
    assert languages == []
    found = spoken.select(language_of("text", languages, profiles).alias("p")).select("p.*").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0)]
