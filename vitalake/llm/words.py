"""Words and word statistics of text columns, computed on whole Arrow batches.

A word is a run of characters other than space and U+0009 to U+000D. A null
text counts as empty and has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES):
    """(start, stop, slice) of consecutive rows holding about ``slice_bytes`` each; a longer text stands alone.

    Afterwards memory that Arrow no longer uses goes back to the machine, as idle workers live on beside busy ones.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    for start, stop in zip(edges, edges[1:], strict=False):
        if stop > start:
            yield start, stop, texts.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and the words of all texts in order."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():  # splitting an empty text gives one empty word
        counts[empty] = 0
        words = words.filter(pc.greater(pc.binary_length(words), 0))
    return counts, words


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place in the list of distinct words, and that list."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, one run of ``counts[i]`` values per text."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def word_count(text: str) -> Column:
    """Number of words in a text column; a null text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [_count_words(part) for _, _, part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())

    return count(F.col(text).cast("string"))


def _count_words(texts: pa.Array) -> np.ndarray:
    """Word starts per text, found on the raw bytes (no byte of a longer character is white space)."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[0].as_py().encode() if len(texts) else b""
    data = np.frombuffer(joined, np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    ends = np.cumsum(sizes + 1) - 1
    totals = np.concatenate([[0], np.cumsum(starts)])
    return totals[ends] - totals[ends - sizes]
