"""The audit of filters against a plain simulation of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from vitalake.llm.filter_audit import audit_filters

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_failures(docs) -> list[set[str]]:
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        found.append({name for name, failed in fails.items() if failed})
    return found


def plain_audit(docs, good, toxic) -> dict[tuple, tuple]:
    failures, rows, totals = plain_failures(docs), {}, Counter()
    for part in {source or "" for *_, source in docs}:
        inside = [(i, fails) for (i, _, source), fails in zip(docs, failures, strict=True) if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                totals[part, name] += len(gone)
                failing = sum(name in fails for _, fails in inside)
                unique = sum(fails == {name} for _, fails in inside)
                rows[part, order, step] = (len(left), len(gone), failing - len(gone), unique, sum(i in good for i in gone), sum(i in toxic for i in gone))
    return {(part, order, step): (*row, totals[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def test_every_order_agrees_with_a_plain_simulation(spark):
    rng = random.Random(5)
    words = [f"wort{i}" for i in range(90)] + ["é", "Groß", "LOUD", "a|b"]
    texts = [None, "", " ", "#", "same text"] + [" ".join(rng.choices(words[: rng.choice([30, 90, 94])], k=rng.randint(45, 80))) for _ in range(120)]
    docs = [(i, text, rng.choice(["a", "b", None, ""])) for i, text in enumerate(texts + texts[:40])]
    docs += [(3, "#", "a"), (3, "same text", "a"), (None, "same text", "a"), (None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(100)] + [(7, 1, 1), (7, 1, 1), (None, 1, 1)]
    good, toxic = ({row[0] for row in labels if row[0] is not None and row[at] == 1} for at in (1, 2))
    found = audit_filters(
        spark.createDataFrame([(*row, "clash", 0) for row in docs], "doc_id long, text string, source string, part string, row int").repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert found.columns == ["part", "filter_order", "step", *COLUMNS]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(docs, good, toxic)


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
