"""Byte-pair token ids of texts, by a public tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalake.llm.words import sum_per_text, text_slices, word_codes

#: Runs of text whose ids a worker remembers, and the bytes that they may fill. Beyond either, the half met least often is forgotten.
_REMEMBERED = 400_000
_REMEMBERED_BYTES = 32 << 20
#: Places inside a word where a byte-level tokenizer always cuts; a space marks them, as words hold none.
_CUTS = [
    (r"([\pL\pN\pP])\n([\pL\pN\pP])", "\\1\n \\2"),
    (r"([\pL\pN])([\n!-/:-@\[-`{-~])", r"\1 \2"),
]


def default_tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file, looking up runs of text that it has met before.

    A byte-level tokenizer always cuts before a space that stands between two
    other characters, so a word has the same ids after any space. It also cuts
    after a letter or digit that a punctuation mark follows and around a single
    line break, so the ids of a word are those of its runs between these
    places. Texts where a space touches other white space, or that spell out a
    special token, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        (self._line_break,) = self._ids(["\n"])[0]
        # The remembered runs: their text, how often it was met, and where its ids stand in one array.
        self._runs = pa.array([], pa.string())
        self._met, self._starts, self._lengths = np.zeros((3, 0), np.int64)
        self._data = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (none of them null) as little-endian unsigned 32-bit integers."""
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        starts = np.cumsum(counts) - counts
        codes, distinct = word_codes(lists.flatten())
        codes, distinct = codes.copy(), distinct.cast(pa.string())
        trimmed = pc.utf8_trim_whitespace(distinct)
        odd = pc.or_(pc.not_equal(trimmed, distinct), pc.equal(distinct, "")).to_numpy(zero_copy_only=False)
        for token in self._special:
            odd = odd | pc.match_substring(distinct, token).to_numpy(zero_copy_only=False)
        whole = np.logical_or.reduceat(odd[codes], starts) if len(codes) else np.zeros(0, bool)
        # A text's first word follows no space and has ids of its own.
        heads, codes[starts] = np.unique(codes[starts], return_inverse=True)
        codes[starts] += len(distinct)
        spaced = ~odd & (np.bincount(codes, minlength=len(distinct))[: len(distinct)] > 0)
        first = pc.if_else(pa.array(odd), "", distinct).take(pa.array(heads))
        words = pa.concat_arrays([pc.if_else(pa.array(spaced), distinct, ""), first])
        word_starts, lengths, ids = self._word_ids(words, np.concatenate([spaced, np.zeros(len(heads), bool)]))

        runs = lengths[codes]
        ends = np.cumsum(runs)
        data = _joined(ids, word_starts[codes], runs).tobytes()
        edges = [0, *(4 * ends[starts + counts - 1]).tolist()]
        encoded = [data[begin:end] for begin, end in zip(edges, edges[1:], strict=False)]
        for i in np.flatnonzero(whole).tolist():
            encoded[i] = self._ids([texts[i].as_py()])[0].tobytes()
        return encoded

    def _word_ids(self, words: pa.Array, spaced: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids start, their number, and the ids; ``spaced`` words follow a space."""
        for pattern, cut in _CUTS:
            words = pc.replace_substring_regex(words, pattern, cut)
        lists = pc.split_pattern(words, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        after_space = np.zeros(counts.sum(), np.int8)
        after_space[np.cumsum(counts) - counts] = spaced
        codes = self._run_codes(pc.binary_join_element_wise(pa.array(["", " "]).take(pa.array(after_space)), lists.flatten(), ""))
        ids = _joined(self._data, self._starts[codes], self._lengths[codes])
        lengths = sum_per_text(self._lengths[codes], counts)
        return np.cumsum(lengths) - lengths, lengths, ids

    def _run_codes(self, runs: pa.Array) -> np.ndarray:
        """Each run's place among the remembered ones, to which new runs are added."""
        if len(self._runs) > _REMEMBERED or self._runs.nbytes > _REMEMBERED_BYTES:
            self._forget()
        known = len(self._runs)
        codes, self._runs = word_codes(pa.concat_arrays([self._runs, runs]))
        codes = codes[known:]
        self._learn(self._runs.slice(known))
        self._met += np.bincount(codes, minlength=len(self._runs)) > 0
        return codes

    def _learn(self, runs: pa.Array) -> None:
        """Encode new runs and remember their ids."""
        lengths = np.zeros(len(runs), np.int64)
        # Most are encoded many at a time, each on a line of its own; not so empty ones and those with line breaks.
        broken = pc.or_(pc.match_substring(runs, "\n"), pc.equal(runs, "")).to_numpy(zero_copy_only=False)
        alone = self._ids(runs.filter(pa.array(broken)).to_pylist())
        lengths[broken] = [len(ids) for ids in alone]
        lines = runs.filter(pa.array(~broken)).to_pylist()
        found, sizes = [], []
        for start in range(0, len(lines), 500):
            (ids,) = self._ids(["\n".join(lines[start : start + 500])])
            breaks = ids == self._line_break
            sizes.append(np.diff(np.flatnonzero(breaks), prepend=-1, append=len(ids)) - 1)
            found.append(ids[~breaks])
        lengths[~broken] = np.concatenate(sizes) if sizes else 0
        starts = np.zeros(len(runs), np.int64)
        order = np.concatenate([np.flatnonzero(~broken), np.flatnonzero(broken)])
        starts[order] = len(self._data) + np.cumsum(lengths[order]) - lengths[order]
        self._data = np.concatenate([self._data, *found, *alone])
        self._starts, self._lengths = np.concatenate([self._starts, starts]), np.concatenate([self._lengths, lengths])
        self._met = np.concatenate([self._met, np.zeros(len(runs), np.int64)])

    def _forget(self) -> None:
        """Keep the half of the runs that was met most often, of equals the newest."""
        kept = np.sort(np.argsort(self._met, kind="stable")[len(self._met) // 2 :])
        self._runs, self._met = self._runs.take(pa.array(kept)), self._met[kept] // 2
        self._data = _joined(self._data, self._starts[kept], self._lengths[kept])
        self._lengths = self._lengths[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _joined(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    return ByteLevelEncoder(path)


def encoded_documents(texts: pa.Array, path: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text with ``end_id`` appended; a null text has the end id alone."""
    end = np.array([end_id], "<u4").tobytes()
    for _, _, part in text_slices(texts):
        for ids in encoder(path).encode(pc.fill_null(part, "")):
            yield ids + end
