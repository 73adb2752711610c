"""Draws the documents that most resemble a target corpus, by importance resampling.

Every run of one to ``max_words`` words is a feature and falls into a hash
bucket. A bucket gains as much as it is commoner in the target than in the
corpus; a document weighs the sum of its features' gains. Weights plus Gumbel
noise, highest first, are a sample without replacement in proportion to the
importance weights.

Hashing uses a head-tail vocabulary: for words that are frequent somewhere in
the corpus the workers hold the CRC state, for frequent pairs the bucket; all
other features are hashed where they stand. Either way gives the same buckets,
so the totals are exact and the vocabulary only saves work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import stage
from vitalake.llm.words import split_words, text_slices, word_codes
from vitalake.operators.numbering import rank_within_groups

#: Words and pairs the workers remember, each. A bound on what is sent to them; it never changes a result.
HEAD_RUNS = 20_000
#: A run is frequent if it makes up this share of the runs of some slice of text.
HEAD_SHARE = 1 / 20_000
#: Letters become lower case; every other ASCII character but a digit separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Head:
    """CRC states of frequent words, and of frequent pairs by the places of their two words."""

    words: pa.Array
    word_states: np.ndarray
    pairs: np.ndarray
    pair_states: np.ndarray


EMPTY_HEAD = Head(pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.uint32))


def fold_text(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and a space for every ASCII character that belongs to no word."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    places = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    folded = data[places[0] : places[-1]].to_pybytes().translate(_FOLD)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(places - places[0]), pa.py_buffer(folded))


def _runs(texts: pa.Array, max_words: int):
    """For each run length: the text of every run, its code, and per code the code of the run before its last word, and that word."""
    counts, words = split_words(fold_text(texts))
    codes, distinct = word_codes(words)
    of_text = np.repeat(np.arange(len(texts)), counts)
    single = np.arange(len(distinct))
    found = [(of_text, codes.astype(np.int64), single, single)]
    for length in range(2, max_words + 1):
        before = found[-1][1][:-1]
        last = codes[length - 1 :].astype(np.int64)
        inside = of_text[: len(last)] == of_text[length - 1 :]
        pairs, keys = pd.factorize(np.where(inside, before * len(distinct) + last, -1))
        found.append((np.where(inside, of_text[: len(last)], -1), pairs, keys // max(len(distinct), 1), keys % max(len(distinct), 1)))
    return counts, distinct, found


def _states(distinct: pa.Array, found: list, head: Head) -> list[np.ndarray]:
    """The CRC of every distinct run: remembered for the head, computed for the tail."""
    places = pc.fill_null(pc.index_in(distinct, head.words), -1).to_numpy(zero_copy_only=False)
    states = np.zeros(len(distinct), np.uint32)
    states[places >= 0] = head.word_states[places[places >= 0]]
    texts = [word.encode() for word in distinct.to_pylist()]
    for word in np.flatnonzero(places < 0):
        states[word] = crc32(texts[word])
    every = [states]
    for length, (_, _, before, last) in enumerate(found[1:], 2):
        real = before >= 0
        longer = np.zeros(len(before), np.uint32)
        known = np.zeros(len(before), bool)
        if length == 2 and len(head.pairs):
            first, second = places[before], places[last]
            keys = first.astype(np.int64) * len(head.words) + second
            spots = np.minimum(np.searchsorted(head.pairs, keys), len(head.pairs) - 1)
            known = real & (first >= 0) & (second >= 0) & (head.pairs[spots] == keys)
            longer[known] = head.pair_states[spots[known]]
        for run in np.flatnonzero(real & ~known):
            longer[run] = crc32(b" " + texts[last[run]], int(every[-1][before[run]]))
        every.append(longer)
    return every


def frequent_runs(docs: DataFrame, text: str, max_words: int) -> Head:
    """The runs of one and two words that are frequent in any slice of the whole corpus.

    A run with a share of all text has at least that share of some slice, so no
    frequent one is missed; the :data:`HEAD_RUNS` most frequent words and pairs return.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, part in text_slices(batch.column(0)):
                _, distinct, found = _runs(part, min(max_words, 2))
                for of_text, codes, before, last in found:
                    times = np.bincount(codes[of_text >= 0], minlength=len(before))
                    often = np.flatnonzero((times > 1) & (times >= HEAD_SHARE * len(codes)))
                    first, second = distinct.take(pa.array(before[often])), distinct.take(pa.array(last[often]))
                    single = pa.nulls(len(often), pa.string()) if before is last else second
                    yield pa.RecordBatch.from_arrays([first, single, pa.array(times[often])], ["word", "next_word", "times"])

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(frequent, "word string, next_word string, times long")
    totals = stage(found.groupBy("word", "next_word").agg(F.sum("times").alias("times")), "frequent-runs")
    most = [F.desc("times"), "word", "next_word"]
    words = [r.word for r in totals.filter("next_word IS NULL").orderBy(*most).limit(HEAD_RUNS).collect()]
    place = {word: i for i, word in enumerate(words)}
    pairs = totals.filter("next_word IS NOT NULL").orderBy(*most).limit(HEAD_RUNS).collect() if max_words > 1 else []
    keyed = sorted((place[r.word] * len(words) + place[r.next_word], crc32(f"{r.word} {r.next_word}".encode())) for r in pairs if r.word in place and r.next_word in place)
    return Head(
        pa.array(words, pa.string()),
        np.array([crc32(word.encode()) for word in words], np.uint32),
        np.array([key for key, _ in keyed], np.int64),
        np.array([state for _, state in keyed], np.uint32),
    )


def feature_buckets(text: str, head: Head, max_words: int, buckets: int) -> Column:
    """A text column's number of words and the buckets of its features, as packed whole numbers."""
    packed = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, buckets: binary>")
    def hashed(texts: pa.Array) -> pa.Array:
        words, sizes, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for _, _, part in text_slices(texts):
            counts, distinct, found = _runs(part, max_words)
            places = [(states % buckets).astype(packed)[codes[of_text >= 0]] for states, (of_text, codes, _, _) in zip(_states(distinct, found, head), found, strict=True)]
            owners = np.concatenate([of_text[of_text >= 0] for of_text, *_ in found])
            placed = np.concatenate(places)[np.argsort(owners, kind="stable")] if max_words > 1 else places[0]
            words.append(counts)
            sizes.append(np.bincount(owners, minlength=len(part)))
            values.append(placed.tobytes())
        sizes = np.concatenate(sizes)
        ends = np.concatenate([[0], np.cumsum(sizes * packed.itemsize)]).astype(np.int32)
        binary = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(values))])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(sizes), binary], ["n_words", "n_features", "buckets"])

    return hashed(F.col(text).cast("string"))


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table each bucket holds."""
    packed = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                totals += np.bincount(np.frombuffer(value.as_buffer(), packed), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "times"])

    totals = np.zeros(buckets, np.int64)
    for row in features.select("buckets").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        totals[row.bucket] = row.times
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's share of the target and of the corpus, one added to every count."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (all_corpus + size) / ((corpus + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    max_words: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties to the smaller key. ``rank``
    counts them from 1 and is null for all others. A null or empty text has no
    features and weight 0; a null key takes the noise of an empty one and ranks
    last among equal scores; repeated rows are drawn each for itself. Of an empty
    table nothing is drawn, and an empty target makes rare features heavy.
    """
    head = frequent_runs(docs, text, max_words)
    hashed = docs.select(F.col(key).cast("long").alias("doc_id"), feature_buckets(text, head, max_words, buckets).alias("features"))
    features = stage(hashed.select("doc_id", "features.*"), "features")
    wanted = target.select(feature_buckets("text", EMPTY_HEAD, max_words, buckets).alias("features")).select("features.*")
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    packed = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("long")
    def weight(values: pa.Array) -> pa.Array:
        return pa.array([int(gains[np.frombuffer(value.as_buffer(), packed)].sum()) for value in values], pa.int64())

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    weighed = features.select("doc_id", "n_words", "n_features", weight("buckets").alias("weight"))
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))

    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    fit = scored.filter(F.col("n_words") >= least_words).repartitionByRange(*order)
    # Partitions follow the order, so each is ranked in a task of its own.
    fit = stage(fit.withColumn("part", F.spark_partition_id()), "scores")
    drawn = fit.count() * percent // 100
    ranked = rank_within_groups(fit, [], F.col("part"), order).withColumn("rank", F.expr(f"IF(rank <= {drawn}, rank, NULL)"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    short = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns).unionByName(short.select(*columns))
