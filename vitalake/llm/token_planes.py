"""Token ids on disk as compressed byte or bit planes.

The files are a Parquet folder, so any store that Spark writes to will do.
Each row (a *shard*) holds the ids of consecutive whole documents, in
ascending order of their keys. The ids are cut into blocks of a fixed number
of ids. A block is transposed: its first plane holds the lowest byte (or bit)
of every id, the next plane the next one, and so on. Alike values then stand
together, and each plane is compressed with zstandard by itself. The chunk
index of a shard lists each block's number of ids and the size of each of its
compressed planes, so a reader can unpack one block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalake.llm.byte_pairs import encoded_documents

BLOCK_IDS = 1 << 16
SHARD_IDS = 1 << 20
_SHARD = (
    "part long, part_start long, doc_ids array<long>, doc_lengths array<long>, n_ids long, "
    "planes string, blocks array<struct<n_ids: int, plane_bytes: array<int>>>, data binary"
)


def pack_block(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little"), axis=0).T
    else:
        rows = rows.T
    return [compressor.compress(np.ascontiguousarray(row).tobytes()) for row in rows]


def unpack_block(planes: list[bytes], n_ids: int, kind: str = "byte") -> np.ndarray:
    """The ids that ``pack_block`` packed."""
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes])
    if kind == "bit":
        bits = np.unpackbits(rows, axis=1)[:, :n_ids]
        return np.packbits(bits.T, axis=1, bitorder="little").reshape(-1).view("<u4")
    return np.ascontiguousarray(rows.T).reshape(-1).view("<u4")


def write_token_planes(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", planes: str = "byte"
) -> None:
    """Encode every text, append ``end_id`` to each document and write the ids in order of ``key``.

    A null or empty text is a document of the end id alone; a null key comes
    first; documents of one key follow each other in any order. An empty table
    writes an empty folder. Texts are dealt out by ranges of the key, so no
    task holds more than its range, and sorted there.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, written, keys, pending, held = None, 0, [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoded_documents(batch.column(1), tokenizer_file, end_id), strict=True):
                first = doc if written == 0 and not keys else first
                keys.append(doc)
                pending.append(ids)
                held += len(ids) // 4
                if held >= SHARD_IDS:
                    yield _shard(first, written, keys, pending, planes)
                    written, keys, pending, held = written + held, [], [], 0
        if keys:
            yield _shard(first, written, keys, pending, planes)

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(shards, _SHARD).write.parquet(path)


def _shard(part: int | None, part_start: int, keys: list, documents: list[bytes], planes: str) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(documents), "<u4")
    blocks, data = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS]
        packed = pack_block(block, planes)
        blocks.append({"n_ids": len(block), "plane_bytes": [len(plane) for plane in packed]})
        data += packed
    row = {
        "part": part, "part_start": part_start, "doc_ids": keys, "doc_lengths": [len(ids) // 4 for ids in documents],
        "n_ids": len(ids), "planes": planes, "blocks": blocks, "data": b"".join(data),
    }
    return pa.RecordBatch.from_pylist([row], schema=_SHARD_ARROW)


_SHARD_ARROW = pa.schema(
    [
        ("part", pa.int64()),
        ("part_start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("planes", pa.string()),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("plane_bytes", pa.list_(pa.int32()))]))),
        ("data", pa.binary()),
    ]
)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    # One row per writing task: small next to the ids, whatever their number.
    totals = shards.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_ids")).alias("n_part"))
    before = Window.orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("part").alias("of_part"), F.coalesce(F.sum("n_part").over(before), F.lit(0)).alias("offset"))
    placed = shards.join(offsets, F.col("part").eqNullSafe(F.col("of_part")))
    return placed.select(
        (F.col("offset") + F.col("part_start")).alias("start"), "doc_ids", "doc_lengths", "planes", "blocks", "data"
    ).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            data, parts, at = row["data"], [], 0
            for block in row["blocks"]:
                planes = []
                for size in block["plane_bytes"]:
                    planes.append(data[at : at + size])
                    at += size
                parts.append(unpack_block(planes, block["n_ids"], row["planes"]))
            ids = np.concatenate(parts)
            lengths = np.array(row["doc_lengths"], np.int64)
            ends = np.cumsum(lengths)
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
            binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), binary],
                ["doc_id", "start", "n_tokens", "ids"],
            )
