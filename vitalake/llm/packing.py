"""Packing documents into as few fixed-length training sequences as possible.

Pieces are placed best fit, longest first. A local search then exchanges
pieces between sequences that are not full (one for one, two for one) or moves
one, each time raising the sum of squared fills, until sequences run empty.
Sequences with the same lengths in them are handled as one.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.byte_pairs import encoded_documents
from vitalake.llm.staging import stage

#: Pieces packed together in one task; more waste less room, fewer spread the work wider.
GROUP_PIECES = 100_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's ids (with ``end_id`` appended) into pieces of at most ``capacity``.

    Only documents longer than that are cut; their first piece takes the
    remainder. A null or empty text is one piece holding the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoded_documents(batch.column(1), tokenizer_file, end_id), strict=True):
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Offsets of a sequence start at 0 and leave no gap. Pieces are dealt evenly
    into groups by their place in the written table, so repeated rows and null
    keys spread like any others, and each group is packed by itself; each wastes
    about one sequence at most. An empty table stays empty.
    """
    pieces = stage(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    keyed = pieces.withColumn("sequence_id", F.monotonically_increasing_id() % groups)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        bins = pack_lengths(group["length"].tolist(), capacity)
        group["sequence_id"] += groups * bins
        group = group.sort_values("sequence_id", kind="stable", ignore_index=True)
        ends = group.groupby("sequence_id", sort=False)["length"].cumsum()
        return group.assign(offset=ends - group["length"])

    return keyed.groupBy("sequence_id").applyInPandas(pack, f"{_PIECES}, sequence_id long, offset long")


def pack_lengths(lengths: list[int], capacity: int) -> np.ndarray:
    """A bin number for each length; ``lengths`` come longest first."""
    contents: list[list[int]] = []  # per bin, the items in it
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room that is left
    open_rooms = 0  # bit r is set if a bin with room r is left
    for item, length in enumerate(lengths):
        fitting = open_rooms >> length
        if length and fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, target = capacity, len(contents)
            contents.append([])
        contents[target].append(item)
        if room > length:
            by_room[room - length].append(target)
            open_rooms |= 1 << (room - length)
    kinds = Counter(tuple([lengths[i] for i in items]) for items in contents)
    improved = improve_bins(kinds, capacity)
    # Items of one length stand together, as the lengths are sorted.
    following = {length: item for item, length in reversed(list(enumerate(lengths)))}
    bins, number = np.empty(len(lengths), np.int64), 0
    for kind, count in improved.items():
        for number in range(number, number + count):
            for length in kind:
                bins[following[length]] = number
                following[length] += 1
        number += 1
    return bins


def improve_bins(kinds: Counter, capacity: int) -> Counter:
    """Empty the least filled bins into others while the sum of squared fills rises.

    ``kinds`` counts the bins by the lengths in them, longest first. Ends when
    no exchange is left or no packing could use fewer bins.
    """
    kinds = Counter(kinds)
    used, fewest = kinds.total(), fewest_bins(kinds, capacity)
    places: dict[tuple, slice] = {}  # per kind with room, its lines in the table of what bins can give back
    table, end = np.zeros((4, 1024), np.int64), 0  # length given back (0: none), room, fill, number of the kind
    numbered: list[tuple] = []

    def put(kind: tuple, change: int) -> None:
        nonlocal table, end
        kinds[kind] += change
        fill = sum(kind)
        if fill == capacity:
            return
        if kind not in places:
            takes = [0, *sorted(set(kind))]
            while end + len(takes) > table.shape[1]:
                table = np.concatenate([table, np.zeros_like(table)], axis=1)
            places[kind] = slice(end, end + len(takes))
            table[0, places[kind]], table[2, places[kind]], table[3, places[kind]] = takes, fill, len(numbered)
            numbered.append(kind)
            end += len(takes)
        table[1, places[kind]] = capacity - fill if kinds[kind] else 0

    for kind in list(kinds):
        put(kind, 0)
    changed = True
    while changed:
        changed = False
        for source in sorted((kind for kind in places if kinds[kind]), key=sum):
            while kinds[source] and used > fewest:
                put(source, -1)  # a bin exchanges nothing with itself
                found = _best_exchange(source, table[:, :end])
                put(source, 1)
                if found is None:
                    break
                give, take, number = found
                target, changed = numbered[number], True
                times = kinds[source] // 2 if target == source else min(kinds[source], kinds[target])
                left, filled = _exchanged(source, give, take), _exchanged(target, take, give)
                for kind, change in ((source, -times), (target, -times), (filled, times), (left, times)):
                    if kind:
                        put(kind, change)
                if not left:
                    used -= times
    return +kinds


def fewest_bins(kinds: Counter, capacity: int) -> int:
    """A number of bins that no packing can go below, by volume and by how many long pieces fit together."""
    pieces = Counter()
    for kind, count in kinds.items():
        for length in kind:
            pieces[length] += count
    fewest, longer = -(-sum(length * n for length, n in pieces.items()) // capacity), 0
    for length in sorted(pieces, reverse=True):
        longer += pieces[length]
        if length:
            fewest = max(fewest, -(-longer // (capacity // length)))
    return fewest


def _exchanged(kind: tuple, out: tuple, into: tuple) -> tuple:
    lengths = list(kind)
    for length in out:
        lengths.remove(length)
    return tuple(sorted([*lengths, *into], reverse=True))


def _best_exchange(source: tuple, table: np.ndarray):
    """The move or exchange that raises the sum of squared fills most: (lengths given, lengths taken back, kind of the other bin)."""
    takes, rooms, fills, numbers = table
    fill, best, most = sum(source), None, 0
    for give in {(length,) for length in source} | set(combinations(source, 2)):
        gains = sum(give) - takes
        fits = (gains > 0) & (gains <= rooms) & (fills >= fill)
        if len(give) == 2:
            fits &= takes > 0  # two single moves do the same
        rises = np.where(fits, gains * (fills - fill + gains), 0)
        at = int(rises.argmax())
        if rises[at] > most or (rises[at] == most > 0 and give > best[0]):
            most, best = rises[at], (give, (int(takes[at]),) if takes[at] else (), int(numbers[at]))
    return best
