"""What each text filter removes, alone and behind the others, in every order of applying them.

Each filter has a relation of the documents that fail it. What a filter removes
after some others have run are its own documents without theirs (left-anti
joins); what it costs in labelled documents are those among them that carry the
label (left-semi joins). This depends on which filters ran before, not on
their order, so one chain of joins per set of filters serves all orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import stage
from vitalake.llm.words import split_words, text_slices, word_codes

FILTERS = "ABCDE"
#: What is counted of a filter's documents, and the label that makes a document count.
LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}
_COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_marks", "n_chars")


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CAPITAL, _MARK = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_set("#$%&*|")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # every byte but those that continue a character


def text_counts(text: str) -> Column:
    """Words, different words, letters A-Z, marks among ``#$%&*|`` and characters of a text column; 0 for a null."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        parts = [_count(part) for _, _, part in text_slices(texts)]
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(_COUNTS)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(_COUNTS))

    return counts(F.col(text).cast("string"))


def _count(texts: pa.Array) -> list[np.ndarray]:
    texts = pc.fill_null(texts, "").cast(pa.string())
    words, flat = split_words(texts)
    codes, distinct = word_codes(flat)
    own = np.repeat(np.arange(len(texts)), words) * (len(distinct) + 1) + codes
    different = np.bincount(np.unique(own) // (len(distinct) + 1), minlength=len(texts))
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(data, np.uint8)[places[0] : places[-1]] if data is not None else np.zeros(0, np.uint8)
    sums = [np.concatenate([[0], np.cumsum(of[letters])])[places - places[0]] for of in (_CAPITAL, _MARK, _CHARACTER)]
    return [words, different, *(np.diff(total) for total in sums)]


def failing_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> tuple[DataFrame, DataFrame]:
    """All documents as (row, doc_id, part), and per failed filter one (filter, row, doc_id, part), stored by filter.

    A: under 50 words. B: under 65% different words. C: over 5% letters A-Z. D: a
    mark among ``#$%&*|``. E: the same text as a document with a smaller key.
    """
    measured = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)).alias("digest"),
        text_counts(text).alias("n"),
    )
    fails = {
        "A": F.col("n.n_words") < 50,
        "B": 100 * F.col("n.n_distinct_words") < 65 * F.col("n.n_words"),
        "C": 100 * F.col("n.n_capitals") > 5 * F.col("n.n_chars"),
        "D": F.col("n.n_marks") > 0,
    }
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in fails.items()]))
    # Row numbers are fixed once written.
    rows = stage(measured.select("row", "doc_id", "part", "digest", failed.alias("failed")), "documents")
    columns = ["row", "doc_id", "part"]
    by_text = rows.select(F.explode("failed").alias("filter"), *columns)
    # Joined by key and text, so that a text which very many documents share is spread over the tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copies = rows.filter("doc_id IS NOT NULL").join(first, ["doc_id", "digest"], "left_anti").select(F.lit("E").alias("filter"), *columns)
    return rows.select(*columns), stage(by_text.unionByName(copies), "failing-documents", partition_by="filter")


def removals(failing: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, before, filter, measure, n): what each filter removes once the filters in ``before`` have run.

    ``measure`` is ``removed``, or one of :data:`LOSSES` for the removed documents with that label.
    """
    counted = [failing.withColumn("measure", F.lit("removed"))]
    counted += [failing.join(labels.filter(label), "doc_id", "left_semi").withColumn("measure", F.lit(name)) for name, label in LOSSES.items()]
    relation = stage(reduce(DataFrame.unionByName, counted).select("row", "filter", "part", "measure"), "labelled-failures")
    # The relation also holds the rows of filters that ran before; their own ids take them out.
    left = {"": relation}
    for size in range(1, len(FILTERS)):
        for before in map("".join, combinations(FILTERS, size)):
            ids = failing.filter(F.col("filter") == before[-1]).select("row")
            left[before] = left[before[:-1]].join(ids, "row", "left_anti")
    return reduce(
        DataFrame.unionByName,
        [rows.groupBy("part", "filter", "measure").agg(F.count("*").alias("n")).withColumn("before", F.lit(before)) for before, rows in left.items()],
    )


def audit_filters(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """One row per part of the corpus, order of the five filters and step in it.

    ``kept``: documents left after the step. ``removed``: taken out by it.
    ``redundant``: failing its filter, but removed earlier. ``unique_fails``:
    failing no other filter. ``good_lost``, ``toxic_lost``: removed documents
    with that label. ``shapley``: what the filter removes, summed over all orders.

    A null part counts as the empty one, a null text as empty; repeated rows count
    each. A document without a key has no labels and is nobody's copy. An empty
    table has no parts, so no rows.
    """
    rows, failing = failing_documents(docs, text, key, part)
    counts = stage(removals(failing, labels), "removals")
    by_step = counts.groupBy("part", "before", "filter").agg(
        *[F.sum(F.when(F.col("measure") == name, F.col("n"))).alias(name) for name in ("removed", *LOSSES)]
    )
    orders = [(order, i + 1, order[i], "".join(sorted(order[:i]))) for order in map("".join, permutations(FILTERS)) for i in range(len(FILTERS))]
    steps = docs.sparkSession.createDataFrame([(place, *step) for place, step in enumerate(orders)], "place int, filter_order string, step int, filter string, before string")
    parts = rows.groupBy("part").agg(F.count("*").alias("documents"))
    every_step = parts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))).join(F.broadcast(steps), "place")
    filled = every_step.join(by_step, ["part", "before", "filter"], "left").fillna(0, ["removed", *LOSSES])

    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    same_filter = Window.partitionBy("part", "filter")

    def removed_behind(filters: int) -> Column:
        return F.max(F.when(F.length("before") == filters, F.col("removed"))).over(same_filter)

    return filled.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (removed_behind(0) - F.col("removed")).alias("redundant"),
        removed_behind(len(FILTERS) - 1).alias("unique_fails"),
        *LOSSES,
        F.sum("removed").over(same_filter).alias("shapley"),
    )
