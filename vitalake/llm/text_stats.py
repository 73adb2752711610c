"""Structure statistics of texts: lengths, symbols, capitals, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import split_words, sum_per_text, text_slices, word_codes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_distinct_words", "n_lines", "n_dup_lines", "n_repeat_words")


def text_statistics(text: str) -> Column:
    """A struct of counts for a text column; all are 0 for a null or empty text.

    ``word_chars``: code points in words. ``n_symbols``: characters among
    ``#*$%&|<>``. ``n_capitals``: upper-case letters. ``n_lines``: lines with a
    word. ``n_dup_lines``: those equal to an earlier line. ``n_repeat_words``:
    words inside three-word windows that the text holds twice or more, the
    first one included.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>")
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [count_statistics(part) for _, _, part in text_slices(texts)]
        columns = [np.concatenate([part[name] for part in parts]) if parts else np.zeros(0, np.int64) for name in STATISTICS]
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(STATISTICS))

    return statistics(F.col(text).cast("string"))


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text, by name."""
    counts, words = split_words(texts)
    codes, distinct = word_codes(words)
    texts = pc.fill_null(texts, "")

    def per_text(of_word: pa.Array) -> np.ndarray:
        return sum_per_text(of_word.to_numpy(zero_copy_only=False).astype(np.int64)[codes], counts)

    lines = pc.split_pattern(texts, "\n")
    line_text = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    flat = lines.flatten()
    solid = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
    line_codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.bincount(line_text[solid], minlength=len(texts))
    distinct_lines = np.unique(line_text[solid] * (len(flat) + 1) + line_codes[solid]) // (len(flat) + 1)

    word_text = np.repeat(np.arange(len(texts)), counts)
    pairs, repeated = _repeated_words(word_text, codes.astype(np.int64), len(distinct) + 1)
    return {
        "n_words": counts,
        "word_chars": per_text(pc.utf8_length(distinct)),
        "n_symbols": per_text(pc.count_substring_regex(distinct, "[#*$%&|<>]")),
        "n_capitals": per_text(pc.count_substring_regex(distinct, r"\p{Lu}")),
        "n_distinct_words": np.bincount(word_text[pairs], minlength=len(texts)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_lines, minlength=len(texts)),
        "n_repeat_words": sum_per_text(repeated.astype(np.int64), counts),
    }


def _repeated_words(word_text: np.ndarray, codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct word of a text first stands, and whether a word is in a repeated three-word window."""
    own = word_text * n_codes + codes
    firsts = ~pd.Series(own).duplicated().to_numpy()
    repeated = np.zeros(len(codes), bool)
    if len(codes) >= 3:
        pairs, _ = pd.factorize(own[:-2] * n_codes + codes[1:-1])
        windows, distinct = pd.factorize(pairs * n_codes + codes[2:])
        inside = word_text[:-2] == word_text[2:]
        often = np.bincount(windows[inside], minlength=len(distinct))[windows] > 1
        often &= inside
        for shift in range(3):
            repeated[shift : len(codes) - 2 + shift] |= often
    return np.flatnonzero(firsts), repeated


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents with a 0/1 ``label``, chosen by a hash of ``doc_id``; the sample repeats from run to run.

    ``labelled_id`` and ``label_value`` stand beside the columns of ``docs``. Of
    rows that share a ``doc_id`` one is taken, and of labels that share one the smallest.
    """
    known = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(label).cast("int").alias("label_value"))
    chosen = known.filter("labelled_id IS NOT NULL").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    found = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    one = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("document")
    return found.groupBy("labelled_id", "label_value").agg(one).select("labelled_id", "label_value", "document.*")
