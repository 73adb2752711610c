"""Text statistics, learned rules and the classifier, on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitalake.llm import factorisation, quality_rules
from vitalake.llm.text_stats import labelled_sample, text_statistics

SCHEMA = "doc_id long, text string, n_chars long, n_words string"


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", "\n \n", "a b", "a b a b a b", "x\nx\n x\nx", "é# *|" * 9, "w " * 30_000]
    texts += ["".join(rng.choices(["a", "B", "é", "#", " ", "\n", "\t", "\xa0"], k=rng.randint(0, 60))) for _ in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_statistics("text").alias("s")).collect()
    for row in rows:
        assert (row.s.n_words, row.s.word_chars, row.s.n_symbols, row.s.n_dup_lines, row.s.n_repeat_words) == plain_statistics(row.text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Half plain prose, half prose strewn with symbols; labels for the first 400."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfghklm" for b in ("ana", "ero", "ilu", "ota")]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(60, 120))
        rows.append((i, " ".join(w + ("###" if i % 2 else "") for w in text), None, "clash"))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", 5, None)], SCHEMA)
    return docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, quality int")


def test_rules_learned_from_labels_judge_other_documents(corpus):
    docs, labels = corpus
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(judged[i].kept == (i % 2 == 0) for i in range(600))
    assert judged[900].base_failed and judged[901].base_failed and not judged[900].kept
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 300
    assert quality_rules.fit_quality_rules(docs, labels.limit(0)) == []
    assert quality_rules.judge_quality(docs.limit(0), labels).count() == 0


def test_the_classifier_tells_held_out_documents_apart(corpus):
    docs, labels = corpus
    model = factorisation.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", factorisation.quality_score(model).alias("score")).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(400, 600))
    assert all(0 <= scores[i] <= 1 for i in (900, 901))
    unlabelled = factorisation.fit_quality_model(docs, labels.limit(0))
    assert docs.select(factorisation.quality_score(unlabelled).alias("s")).agg(F.min("s"), F.max("s")).first() == (0.5, 0.5)
    assert factorisation.keep_likely_good(docs.limit(0), model, 0.7).count() == 0


def test_a_labelled_sample_takes_one_row_of_each_document(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(1, "b"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    rows = labelled_sample(docs, labels, "quality", 10).collect()
    assert sorted((r.labelled_id, r.label_value) for r in rows) == [(1, 0), (2, 1)]
    assert rows == labelled_sample(docs.repartition(7), labels, "quality", 10).collect()
