"""Bringing tables of a lake up to date from what is new or changed in their source.

There are four ways, each of which writes nothing if nothing changed:

* :func:`append_new_rows` for event tables, which only grow: rows stored after
  the table's mark are added as a piece of their own.
* :func:`merge_changed_keys` for keyed tables, whose rows change: the table is cut
  into parts by key, and only parts that hold a changed key are written again.
* :func:`merge_into_parts` for keyed tables whose changes arrive by themselves.
* :func:`derive` for tables made from another table of the lake: only the pieces
  of that table which are new since the last time are read.

Each table's version names what it was made from, so a run that died half-way
is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from vitalake.session import remove_folder
from vitalake.sources.lake import Lake, Piece, Version

#: Parts of a keyed table. A change to one key costs one part's rows; tables of many gigabytes want more.
PARTS = 16
_PART = "part"


def key_part(key: str, parts: int = PARTS) -> Column:
    """The number of the part that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def append_new_rows(lake: Lake, source: DataFrame, layer: str, name: str, progress: str, stamp: Callable[[DataFrame], DataFrame]) -> bool:
    """Add the rows of ``source`` that the table lacks; returns whether there were any.

    ``progress`` is a column that is never smaller in later rows, such as the time
    of storing. Only rows at or after the greatest value seen so far are read,
    and rows without one; of these, as many copies are added as the source has
    more than the table. ``stamp`` adds columns that say when and whence a row came.
    """
    known = lake.newest(layer, name)
    new = source
    if known is not None:
        stored = lake.read_pieces(known.schema, known.pieces).select(*source.columns)
        if known.mark is None:
            new = source.exceptAll(stored)
        else:
            column, mark = F.col(progress), F.lit(known.mark).cast(source.schema[progress].dataType)
            # The table has no row after its mark, so only rows at it and those without a value are compared.
            compared = column.isNull() | (column == mark)
            new = source.where(column > mark).union(source.where(compared).exceptAll(stored.where(compared)))
    written, reached = Observation(), F.max(progress)
    if isinstance(source.schema[progress].dataType, TimestampType):
        reached = F.date_format(reached, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")  # with its offset: the same moment in every session
    rows = stamp(new).observe(written, F.count("*").alias("rows"), reached.cast("string").alias("mark"))
    path = lake.new_folder(layer, name)
    rows.write.parquet(path)
    if known is not None and not written.get["rows"]:
        remove_folder(lake.spark, path)
        return False
    pieces = known.pieces if known else ()
    lake.commit(layer, name, Version(rows.schema, (*pieces, Piece(path)), written.get["mark"] or (known.mark if known else None)))
    return True


def merge_changed_keys(
    lake: Lake, source: DataFrame, layer: str, name: str, key: str, stamp: Callable[[DataFrame], DataFrame], parts: int = PARTS
) -> list[int]:
    """Make the table hold the rows of ``source``; returns the parts that were written again.

    A key has changed if its rows differ in number or in any column, if it is new,
    or if the source no longer has it. Rows of other keys keep their stamps.
    """
    known = lake.newest(layer, name)
    if known is None:
        rows = stamp(source)
        lake.commit(layer, name, Version(rows.schema, _write_parts(lake, rows, layer, name, key, parts)))
        return list(range(parts))

    def digests(rows: DataFrame, side: str) -> DataFrame:
        digest = F.struct(F.count("*"), F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)")))
        return rows.groupBy(F.struct(key).alias("key")).agg(digest.alias(side))

    stored = lake.read_pieces(known.schema, known.pieces)
    compared = digests(stored, "old").join(digests(source, "new"), "key", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    changed = compared.select(F.col(f"key.{key}").alias("changed_key")).persist()  # else each use compares the tables anew
    try:
        touched = sorted(r[0] for r in changed.select(key_part("changed_key", parts)).distinct().collect())
        if not touched:
            return []
        same = F.col(key).eqNullSafe(F.col("changed_key"))
        kept = lake.read_pieces(known.schema, [p for p in known.pieces if p.part in touched]).join(changed, same, "left_anti")
        rows = kept.unionByName(stamp(source.where(key_part(key, parts).isin(touched)).join(changed, same, "left_semi")))
        others = tuple(p for p in known.pieces if p.part not in touched)
        lake.commit(layer, name, Version(known.schema, others + _write_parts(lake, rows, layer, name, key, parts)))
        return touched
    finally:
        changed.unpersist()


def merge_into_parts(
    lake: Lake, changes: DataFrame, layer: str, name: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = PARTS
) -> list[int]:
    """Merge keyed changes into the parts of a table that hold their keys; returns these parts.

    ``merge`` gets the stored rows of the parts (None before the first merge) and the changes.
    """
    touched = sorted(r[0] for r in changes.select(key_part(key, parts)).distinct().collect())
    if not touched:
        return []
    known = lake.newest(layer, name)
    pieces = known.pieces if known else ()
    stored = lake.read_pieces(known.schema, [p for p in pieces if p.part in touched]) if known else None
    rows = merge(stored, changes)
    others = tuple(p for p in pieces if p.part not in touched)
    lake.commit(layer, name, Version(rows.schema, others + _write_parts(lake, rows, layer, name, key, parts)))
    return touched


def _write_parts(lake: Lake, rows: DataFrame, layer: str, name: str, key: str, parts: int) -> tuple[Piece, ...]:
    """Write rows into one folder per part of their keys."""
    path = lake.new_folder(layer, name)
    rows.withColumn(_PART, key_part(key, parts)).repartition(_PART).write.partitionBy(_PART).parquet(path)
    files = lake.spark.read.schema(rows.schema).parquet(path).inputFiles()
    found = sorted({int(file.rsplit(f"/{_PART}=", 1)[1].split("/")[0]) for file in files})
    return tuple(Piece(f"{path}/{_PART}={part}", part) for part in found)


def derive(
    lake: Lake,
    source: tuple[str, str],
    target: tuple[str, str],
    transform: Callable[[DataFrame, str | None], DataFrame],
    key: str | None = None,
    parts: int = PARTS,
    mark: str | None = None,
) -> int:
    """Apply ``transform`` to the pieces of ``source`` that ``target`` was not made from yet; returns their number.

    Rows made from a piece that the source has replaced go. The result for some
    pieces must not depend on the others; with a ``key`` the source is cut by it,
    and so is the target. ``transform`` also gets the target's mark: the greatest
    value so far of its column ``mark``.
    """
    available = {piece.path: piece for piece in lake.version(*source).pieces if piece.path}
    known = lake.newest(*target)
    kept = tuple(piece for piece in known.pieces if available.keys() >= set(piece.sources)) if known else ()
    done = {path for piece in kept for path in piece.sources}
    new = [piece for path, piece in available.items() if path not in done]
    if known and not new and len(kept) == len(known.pieces):
        return 0
    rows = transform(lake.read_pieces(lake.version(*source).schema, new), known.mark if known else None)
    reached = known.mark if known else None
    if key:
        written = {piece.part: piece.path for piece in _write_parts(lake, rows, *target, key, parts)}
        made = tuple(Piece(written.get(piece.part), piece.part, (piece.path,)) for piece in new)
    else:
        path, seen = lake.new_folder(*target), Observation()
        rows.observe(seen, F.max(mark or F.lit(None)).cast("string").alias("mark")).write.parquet(path)
        reached = seen.get["mark"] or reached
        made = (Piece(path, sources=tuple(piece.path for piece in new)),)
    lake.commit(*target, Version(rows.schema, kept + made, reached))
    return len(new)
