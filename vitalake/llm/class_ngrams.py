"""A class-based bigram language model of a whole corpus.

The probability of a word is that of its class after the previous word's class
times that of the word within its class. Exchange clustering finds the
classes: words move one at a time to the class that raises the likelihood of
the corpus most. The most frequent words come first, with the rarer ones in
groups by their ending, so the table of neighbour counts has a fixed size. Then
every rarer word leaves its group for the class that suits its own neighbours
best. These words are handled in Spark, as their number has no bound.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import stage
from vitalake.llm.words import split_words, text_slices, word_codes

#: Words that are clustered by themselves, the most frequent ones.
OWN_KEYS = 1536
#: Groups that rarer words start in, by a hash of their last three characters.
ENDING_KEYS = 512
KEYS = OWN_KEYS + ENDING_KEYS
CLASSES = 48
#: Counts of a word's neighbours: the classes before it, those after it, and itself after itself.
CELLS = 2 * CLASSES + 1
ROUNDS = 5
#: Text of one block; larger blocks repeat fewer words, smaller ones take less memory.
BLOCK_BYTES = 16 << 20
#: Added to each count: of words (and one unknown word), and of class pairs.
WORD_SMOOTHING, CLASS_SMOOTHING = 0.1, 0.5
#: The token after a text's last word; no word is empty.
END = ""
_BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, words array<string>, counts array<long>, codes binary"


def encode_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as rows of about 16 MB, each with its own word list, training counts and word codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in text_slices(batch.column("text"), BLOCK_BYTES):
                counts, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
                codes, distinct = word_codes(words)
                codes = np.insert(codes, np.cumsum(counts), len(distinct)).astype("<i4")
                held = batch.column("held_out").slice(start, stop - start)
                trains = np.repeat(~held.to_numpy(zero_copy_only=False).astype(bool), counts + 1)
                row = [
                    pa.array([uuid.uuid4().int >> 65]),
                    *(_one(a) for a in (batch.column("doc_id").slice(start, stop - start), held, pa.array(counts + 1))),
                    _one(pa.concat_arrays([distinct, pa.array([END], distinct.type)])),
                    _one(pa.array(np.bincount(codes[trains], minlength=len(distinct) + 1))),
                    pa.array([zstandard.ZstdCompressor(level=1).compress(codes.tobytes())]),
                ]
                yield pa.RecordBatch.from_arrays(row, ["block", "doc_ids", "held_out", "n_tokens", "words", "counts", "codes"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return columns.mapInArrow(encode, _BLOCK)


def _one(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _codes(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i4")


def word_keys(words: pa.Array, own: dict[str, int]) -> np.ndarray:
    """The clustering key of each word: its own, or that of its ending."""
    endings, distinct = word_codes(pc.utf8_slice_codeunits(words, -3))
    keys = OWN_KEYS + np.array([crc32(ending.encode()) % ENDING_KEYS for ending in distinct.to_pylist()], np.int64)[endings]
    found = pc.index_in(words, pa.array(list(own), words.type))
    return np.where(found.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(found, 0).to_numpy(zero_copy_only=False), keys)


def neighbour_counts(blocks: DataFrame, own: dict[str, int]) -> np.ndarray:
    """How often a training token of key j follows one of key i, over the whole corpus (a table of fixed size)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(KEYS * KEYS, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                keys = word_keys(batch.column("words")[row].values, own)[_codes(batch.column("codes")[row].as_py())]
                held = batch.column("held_out")[row].values.to_numpy(zero_copy_only=False).astype(bool)
                trains = np.repeat(~held, batch.column("n_tokens")[row].values.to_numpy())
                # Every text ends with END, so the token before a text's first word is one too.
                before = np.concatenate([[own[END]], keys[:-1]])
                total += np.bincount((before * KEYS + keys)[trains], minlength=KEYS * KEYS)
        rows = total.reshape(KEYS, KEYS)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["key", "following"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, following in zip(batch.column("key").to_pylist(), batch.column("following").to_pylist(), strict=True):
                sums[key] = sums.get(key, 0) + np.frombuffer(following, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["key", "following"])

    schema = "key long, following binary"
    counted = blocks.select("words", "codes", "held_out", "n_tokens").mapInArrow(count, schema).repartition("key").mapInArrow(add, schema)
    table = np.zeros((KEYS, KEYS), np.int64)
    for row in counted.toLocalIterator():  # at most one row per key
        table[row.key] = np.frombuffer(row.following, np.int64)
    return table


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def class_gains(table: np.ndarray, right: np.ndarray, left: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """What the log-likelihood gains in each class that a word may join.

    ``table`` counts class pairs without the word, ``right`` and ``left`` the
    classes after and before it, ``twice`` the word after itself. Leading axes
    stand for several words, each with its own table.
    """
    own, alone = np.diagonal(table, axis1=-2, axis2=-1), _plogp(table)
    rows, columns = _plogp(table + right[..., None, :]) - alone, _plogp(table + left[..., None]) - alone
    gain = rows.sum(axis=-1) - np.diagonal(rows, axis1=-2, axis2=-1) + columns.sum(axis=-2) - np.diagonal(columns, axis1=-2, axis2=-1)
    twice = np.asarray(twice)[..., None]
    gain += _plogp(own + right + left + twice) - _plogp(own)
    for totals, added in ((table.sum(axis=-1), right), (table.sum(axis=-2), left)):
        gain -= _plogp(totals + added.sum(axis=-1, keepdims=True) + twice) - _plogp(totals)
    return gain


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each key, from counts of neighbouring keys.

    Keys start in turn in every class, most frequent first. Each round takes
    every key out of its class and puts it where the likelihood of the class
    bigrams is largest; it ends early when no key moves.
    """

    pairs = pairs.astype(np.float64)
    order = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    member = np.empty(len(pairs), np.int64)
    member[order] = np.arange(len(pairs)) % classes
    chosen = np.eye(classes)[member]
    after, before = pairs @ chosen, pairs.T @ chosen  # per key: counts of the classes that follow and precede it
    table = chosen.T @ after
    for _ in range(rounds):
        moved = 0
        for key in order:
            if not after[key].any() and not before[key].any():
                continue
            old, twice = member[key], pairs[key, key]
            right, left = after[key].copy(), before[key].copy()
            right[old] -= twice
            left[old] -= twice
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= twice
            new = int(class_gains(table, right, left, twice).argmax())
            table[new] += right
            table[:, new] += left
            table[new, new] += twice
            if new != old:
                moved += 1
                member[key] = new
                for counts, line in ((after, pairs[:, key]), (before, pairs[key])):
                    counts[:, old] -= line
                    counts[:, new] += line
        if not moved:
            break
    return member


def neighbour_classes(blocks: DataFrame, own: dict[str, int], member: np.ndarray) -> DataFrame:
    """(word, near): for every training word that is not in ``own``, how often each class stands before and after it."""
    end_class = member[own[END]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, codes = batch.column("words")[row].values, _codes(batch.column("codes")[row].as_py())
                keys = word_keys(words, own)
                held = batch.column("held_out")[row].values.to_numpy(zero_copy_only=False).astype(bool)
                trains = np.repeat(~held, batch.column("n_tokens")[row].values.to_numpy())
                classes = member[keys][codes]
                # A text's last token is END, which has a key of its own, so each of these has a next one.
                at = np.flatnonzero(trains & (keys >= OWN_KEYS)[codes])
                first = codes[at].astype(np.int64) * CELLS
                before = np.where(at > 0, classes[at - 1], end_class)
                doubled = first[codes[at + 1] == codes[at]] + 2 * CLASSES
                cells, n = np.unique(np.concatenate([first + before, first + CLASSES + classes[at + 1], doubled]), return_counts=True)
                found, starts = np.unique(cells // CELLS, return_index=True)
                near = pa.StructArray.from_arrays([pa.array((cells % CELLS).astype(np.int32)), pa.array(n.astype(np.int64))], ["cell", "n"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(cells)).astype(np.int32)), near)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), lists], ["word", "near"])

    near_type = "array<struct<cell: int, n: long>>"
    counted = blocks.select("words", "codes", "held_out", "n_tokens").mapInArrow(count, f"word string, near {near_type}")
    cells = counted.repartition("word").select("word", F.inline("near")).groupBy("word", "cell").agg(F.sum("n").alias("n"))
    return cells.groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("near"))


def best_classes(near: pa.Array, old: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word that raises the likelihood most, once the word has left its ``old`` one.

    The same gains as :func:`class_gains` gives, but only for the classes that
    stand beside a word: most words have few of them.
    """
    chosen = np.empty(len(near), np.int32)
    for start in range(0, len(near), 1024):
        part, was = near.slice(start, 1024), old[start : start + 1024]
        each, cells = np.arange(len(part)), part.flatten()
        counts = np.zeros((len(part), CELLS))
        counts[np.repeat(each, pc.list_value_length(part).to_numpy()), cells.field("cell").to_numpy()] = cells.field("n").to_numpy()
        left, right, twice = counts[:, :CLASSES], counts[:, CLASSES:-1], counts[:, -1]
        left[each, was] -= twice
        right[each, was] -= twice
        gain = _side_gains(right, left, twice, was, table) + _side_gains(left, right, twice, was, table.T)
        own = np.repeat(np.diagonal(table)[None], len(part), axis=0)
        own[each, was] -= right[each, was] + left[each, was] + twice
        gain += _rise(own, right + left + twice[:, None])
        chosen[start : start + 1024] = gain.argmax(axis=1)
    return chosen


def _side_gains(beside: np.ndarray, opposite: np.ndarray, twice: np.ndarray, was: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Per word and class, what the pairs with other classes on one side gain, less what the class total on that side does.

    ``table`` has the words' own side first. A word's counts are taken out of it at the word's old class.
    """
    each, added = np.arange(len(was)), beside.sum(axis=1) + twice
    # Most words are rare, so few different counts occur: their gains are worked out once and then corrected.
    sums, same = np.unique(added, return_inverse=True)
    totals = table.sum(axis=1)
    gain = -_rise(totals, sums[:, None])[same]
    word, own = np.nonzero(opposite)
    gain[word, own] = -_rise(totals[own] - opposite[word, own], added[word])
    gain[each, was] = -_rise(totals[was] - opposite[each, was] - added, added)

    word, other = np.nonzero(beside)
    n, home, at = beside[word, other], was[word], np.arange(len(word))
    kinds, same = np.unique(n * CLASSES + other, return_inverse=True)
    pairs = _rise(table.T[kinds.astype(np.int64) % CLASSES], kinds[:, None] // CLASSES)[same]
    pairs[at, home] = _rise(table[home, other] - n, n)
    back = np.flatnonzero(other == home)
    pairs[back] = _rise(table.T[home[back]] - opposite[word[back]], n[back, None])
    pairs[at, other] = 0  # a class beside itself is counted once, for both sides
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    if len(word):
        gain[word[starts]] += np.add.reduceat(pairs, starts)
    return gain


def _rise(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _plogp(counts + added) - _plogp(counts)


@dataclass(frozen=True)
class WordModel:
    """What scoring words needs besides their own counts."""

    n_tokens: int
    n_words: int
    class_totals: np.ndarray  # denominators of the words' probabilities in their class
    end_class: int


def score_corpus(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows that ``held_out`` does not select. Scores
    are log10 probabilities of the whole text with its end token; ``base_score``
    is that of smoothed single words. Words unknown to the training texts share
    one unknown word (per class for ``score``). A null or empty text is its end
    token alone. Words are A-Z lower-cased. An empty table gives an empty result.
    """
    blocks = stage(encode_blocks(docs, held_out), "blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "at")).select("block", "place", "at.*")
    vocabulary = stage(listed.groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "words")
    frequent = vocabulary.filter((F.col("n") > 0) & (F.col("word") != END)).orderBy(F.desc("n"), "word").limit(OWN_KEYS - 1)
    own = {word: i for i, word in enumerate([END, *(row.word for row in frequent.collect())])}
    classed = stage(classify_words(blocks, vocabulary, own), "classes")
    totals = {row["class"]: row for row in classed.groupBy("class").agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("words")).collect()}
    end = classed.filter(F.col("word") == END).first()
    model = WordModel(
        n_tokens=sum(t.n for t in totals.values()),
        n_words=sum(t.words for t in totals.values()),
        class_totals=np.array([totals[c].n + WORD_SMOOTHING * (totals[c].words + 1) if c in totals else 1.0 for c in range(CLASSES)]),
        end_class=end["class"] if end else 0,
    )
    # Each block gets the counts of its own words only, so no task or executor holds the vocabulary.
    known = listed.select("block", "place", "words").join(classed, F.col("words") == F.col("word")).select(F.col("block").alias("in_block"), "place", "n", "class")
    texts = blocks.select("block", "doc_ids", "held_out", "n_tokens", "codes")
    scored = texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(lambda block, words: _score_words(block, words, model), _SCORED)
    scored = stage(scored, "scored-words")
    table = np.full(CLASSES * CLASSES, CLASS_SMOOTHING)
    for row in scored.select(F.posexplode("pairs").alias("pair", "n")).groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row.pair] += row.n
    table = table.reshape(CLASSES, CLASSES)
    return _add_transitions(scored, np.log10(table / table.sum(axis=1, keepdims=True)), model)


def classify_words(blocks: DataFrame, vocabulary: DataFrame, own: dict[str, int]) -> DataFrame:
    """``vocabulary`` with each word's ``class``; words without training counts keep that of their ending."""
    pairs = neighbour_counts(blocks, own)
    member = exchange_clusters(pairs)
    chosen = np.eye(CLASSES)[member]
    table = chosen.T @ pairs @ chosen

    @F.arrow_udf("int")
    def first_class(words: pa.Array) -> pa.Array:
        return pa.array(member[word_keys(words, own)].astype(np.int32))

    @F.arrow_udf("int")
    def best_class(words: pa.Array, near: pa.Array) -> pa.Array:
        return pa.array(best_classes(near, member[word_keys(words, own)], table))

    moved = neighbour_classes(blocks, own, member).select("word", best_class("word", "near").alias("best"))
    started = vocabulary.withColumn("first", first_class("word"))
    return started.join(moved, "word", "left").select("word", "n", F.coalesce("best", "first").alias("class"))


_SCORED = "doc_ids array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, base array<double>, inside array<double>, classes binary, pairs array<long>"


def _score_words(block: pa.Table, words: pa.Table, model: WordModel) -> pa.Table:
    """A block's scores of words alone and within their classes, with its tokens' classes and training class pairs."""
    counts, classes = np.zeros(words.num_rows), np.zeros(words.num_rows, np.uint8)
    place = words["place"].to_numpy()
    counts[place], classes[place] = words["n"].to_numpy(), words["class"].to_numpy()
    codes = _codes(block["codes"][0].as_py())
    lengths = block["n_tokens"][0].values.to_numpy()
    held = block["held_out"][0].values
    starts = np.cumsum(lengths) - lengths
    base = np.log10((counts + WORD_SMOOTHING) / (model.n_tokens + WORD_SMOOTHING * (model.n_words + 1)))
    inside = np.log10((counts + WORD_SMOOTHING) / model.class_totals[classes])
    token_class = classes[codes]
    trains = np.repeat(~held.to_numpy(zero_copy_only=False).astype(bool), lengths)
    pairs = np.bincount(_class_pairs(token_class, model.end_class)[trains], minlength=CLASSES * CLASSES)
    columns = {
        "doc_ids": block["doc_ids"][0].values,
        "held_out": held,
        "n_tokens": pa.array(lengths),
        "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64)[codes], starts)),
        "base": pa.array(np.add.reduceat(base[codes], starts)),
        "inside": pa.array(np.add.reduceat(inside[codes], starts)),
    }
    packed = pa.array([zstandard.ZstdCompressor(level=1).compress(token_class.tobytes())], pa.binary())
    return pa.table({name: _one(values) for name, values in columns.items()} | {"classes": packed, "pairs": _one(pa.array(pairs))})


def _class_pairs(token_class: np.ndarray, end_class: int) -> np.ndarray:
    """For each token the number of the pair of classes that it ends; every text follows an END."""
    return np.concatenate([[end_class], token_class[:-1]]).astype(np.int64) * CLASSES + token_class


def _add_transitions(scored: DataFrame, transitions: np.ndarray, model: WordModel) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, held, lengths, known, base, inside = (batch.column(i)[row].values for i in range(6))
                token_class = np.frombuffer(zstandard.ZstdDecompressor().decompress(batch.column("classes")[row].as_py()), np.uint8)
                starts = np.cumsum(lengths.to_numpy()) - lengths.to_numpy()
                moves = np.add.reduceat(transitions.ravel()[_class_pairs(token_class, model.end_class)], starts)
                columns = [doc_ids, held, lengths, known, pa.array(np.full(len(lengths), model.n_tokens)), base, pa.array(inside.to_numpy() + moves)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scored.drop("pairs").mapInArrow(add, schema)
