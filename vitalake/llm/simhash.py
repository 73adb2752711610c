"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every pair of distinct fingerprints within the radius is found. Two
fingerprints that differ in at most ``radius`` bits agree on one of
``radius + 1`` segments, so each is compared only with those sharing a
segment. Fingerprints of a segment are sorted by how many bits they have set,
cut into tiles, and tiles compared whole (exclusive-or and bit count); a pair
of tiles whose bit counts differ by more than the radius is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.components import connected_components
from vitalake.llm.staging import held_if_small, stage
from vitalake.llm.words import text_slices

SEED = 42
TILE = 256
#: Fingerprints sharing a segment that one task compares; larger segments are dealt to several tasks.
GROUP_FINGERPRINTS = 100_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text column, as a (signed) long.

    A-Z count as lower case. Each run of ``shingle_words`` words, joined by
    spaces, is hashed with XXH64; a bit is set if more than half of the hashes
    have it. A shorter text is one shingle; a text without words, and a null,
    have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [_simhash(value or b"", shingle_words) for _, _, part in text_slices(texts) for value in pc.ascii_lower(part).cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(F.col(text).cast("string"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[begin:stop], SEED) for begin, stop in zip(begins, stops, strict=False)], np.uint64)
    # How often each value stands at each of the eight byte places, then bits from byte values.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits((2 * set_bits > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, radius: int = 3, group_fingerprints: int = GROUP_FINGERPRINTS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key among all documents reachable over
    links of at most ``radius`` differing bits, itself included. Documents
    with equal fingerprints are linked whatever their texts, documents without
    words too. Rows with a null key belong to their component without naming
    it. An empty table gives an empty result.
    """
    marked = stage(docs.select(F.col(key).cast("long").alias("doc_id"), simhash(text, shingle_words).alias("bits")), "fingerprints")
    classes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(close_fingerprints(classes.select("bits"), radius, group_fingerprints)).withColumnRenamed("node", "bits")
    grouped = classes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("bits", "root").join(named, "root").select("bits", "component_id")
    return marked.join(members, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each component, all its columns unchanged.

    Rows with a null ``doc_id`` cannot be told apart and stay. The texts stay where
    they are unless there are very many copies.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, radius=radius)
    repeats = held_if_small(found.filter("doc_id <> component_id").select("doc_id").distinct(), "repeats")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def close_fingerprints(distinct: DataFrame, radius: int, group_fingerprints: int = GROUP_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``radius`` bits of each other.

    Fingerprints all close to one another get links that connect them, not
    every pair.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    segments = [
        F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    keyed = distinct.select("bits", F.explode(F.array(*segments)).alias("at")).select("bits", "at.*")
    sizes = keyed.groupBy("segment", "value").count().filter(F.col("count") > group_fingerprints)
    # A large segment is dealt into parts; each pair of parts is compared in a task of its own.
    parts = keyed.join(sizes, ["segment", "value"], "left").withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / group_fingerprints))
    part = F.pmod(F.xxhash64("bits"), "parts")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    dealt = parts.select("bits", "segment", "value", F.explode(pairs).alias("pair")).select("bits", F.xxhash64("segment", "value", "pair").alias("group"))
    return (
        dealt.repartition("group")
        .sortWithinPartitions("group", F.bit_count("bits"), "bits")
        .mapInArrow(lambda batches: _links(batches, radius), "a long, b long")
    )


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compares sorted rows, cutting only between groups."""
    groups, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        groups = np.concatenate([groups, batch.column("group").to_numpy()])
        bits = np.concatenate([bits, batch.column("bits").to_numpy()])
        cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if cut >= 1 << 16:
            yield _tiled_links(groups[:cut], bits[:cut], radius)
            groups, bits = groups[cut:], bits[cut:]
    yield _tiled_links(groups, bits, radius)


def _tiled_links(groups: np.ndarray, bits: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links between rows of one group, tile by tile; ``groups`` ascend."""
    values, counts = bits.view(np.uint64), np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
    starts = np.arange(0, len(bits), TILE)
    least = np.minimum.reduceat(counts, starts) if len(bits) else counts
    most = np.maximum.reduceat(counts, starts) if len(bits) else counts
    found: list[np.ndarray] = []
    for i, start in enumerate(starts.tolist()):
        left = values[start : start + TILE]
        last = int(np.searchsorted(groups, groups[min(start + TILE, len(groups)) - 1], side="right"))
        for j in range(i, -(-last // TILE)):
            if least[j] - most[i] > radius or least[i] - most[j] > radius:
                continue
            right = values[j * TILE : (j + 1) * TILE]
            close = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
            if i == j:
                close = np.triu(close, 1)
            if close.any():
                found.append(_spanning(close) + np.array([start, j * TILE]))
    links = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    links = links[bits[links[:, 0]] != bits[links[:, 1]]]  # a fingerprint stands once for each of its segments
    return pa.RecordBatch.from_arrays([pa.array(bits[links[:, 0]]), pa.array(bits[links[:, 1]])], ["a", "b"])


def _spanning(close: np.ndarray) -> np.ndarray:
    """Pairs (row, column) that connect all that the true cells connect, at most one per row and column if many are true."""
    pairs = np.argwhere(close)
    if len(pairs) <= 4 * sum(close.shape):
        return pairs
    kept, left = [], close.copy()
    while (rows := np.flatnonzero(left.any(axis=1))).size:
        reached_rows, reached_columns = rows[:1], np.zeros(0, np.int64)
        while reached_rows.size:  # spread from row to columns to rows; each new one keeps the cell that reached it
            part = left[reached_rows]
            columns = np.setdiff1d(np.flatnonzero(part.any(axis=0)), reached_columns)
            kept.append(np.stack([reached_rows[part[:, columns].argmax(axis=0)], columns], axis=1))
            reached_columns = np.union1d(reached_columns, columns)
            left[reached_rows] = False
            part = left[:, columns]
            fresh = np.flatnonzero(part.any(axis=1))
            kept.append(np.stack([fresh, columns[part[fresh].argmax(axis=1)]], axis=1) if columns.size else np.zeros((0, 2), np.int64))
            reached_rows = fresh
    return np.concatenate(kept)
