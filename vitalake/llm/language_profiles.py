"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, rotated by their place in the run and
multiplied. A text bundles the vectors of its runs into their sum, and a
language those of all its texts. Vectors of different runs are nearly
orthogonal, so the cosine of two bundles says how much their runs agree. The
language with the largest cosine is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import text_slices

#: Components of a vector. More tell short texts apart better and cost more time.
DIMENSIONS = 1024
SEED = 11
#: Texts bundled at once; together they bound a task's memory.
BLOCK_TEXTS = 64
#: Languages a task sums up before it passes them on.
HELD_LANGUAGES = 200
SLICE_BYTES = 1 << 20
UNKNOWN = "und"
_LETTER = np.array([chr(point).isalpha() for point in range(0x110000)])


def letter_vectors(points: np.ndarray, dimensions: int = DIMENSIONS, seed: int = SEED) -> np.ndarray:
    """One vector of +1 and -1 per code point, the same wherever it is made."""
    # A 64-bit mixing function of letter and place gives 64 components at a time.
    mixed = (points.astype(np.uint64)[:, None] << np.uint64(20)) + np.arange(dimensions // 64, dtype=np.uint64) + (np.uint64(seed) << np.uint64(44))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15), (29, 0xBF58476D1CE4E5B9)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(32)
    return np.unpackbits(mixed.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


class LetterRuns:
    """The three-letter runs of some texts, word edges included: their vectors, and how often each text has each run."""

    def __init__(self, texts: pa.Array, dimensions: int):
        lowered = [(text or "").lower() for text in texts.to_pylist()]
        points = np.frombuffer(("  ".join(lowered) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
        owners = np.repeat(np.arange(len(lowered)), [len(text) + 2 for text in lowered])
        letter = _LETTER[points]
        points = np.where(letter, points, 32)
        symbols, present = pd.factorize(points)
        middle = np.flatnonzero(letter)
        before = symbols[np.maximum(middle - 1, 0)]
        if len(middle) and middle[0] == 0:  # the very first text has no gap before it
            before[0] = np.flatnonzero(present == 32)[0]
        size = len(present)
        runs = (before.astype(np.int64) * size + symbols[middle]) * size + symbols[middle + 1]
        codes, distinct = pd.factorize(runs)
        pairs, keys = pd.factorize(owners[middle] * max(len(distinct), 1) + codes)
        self.texts = keys // max(len(distinct), 1)
        self.runs = keys % max(len(distinct), 1)
        self.times = np.bincount(pairs, minlength=len(keys)).astype(np.float32)
        self.length = len(lowered)
        self._letters = letter_vectors(present, dimensions)
        self._parts = (distinct // size // size, distinct // size % size, distinct % size)

    def bundles(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """The sum of the run vectors of each group of texts; ``groups`` names every text's group."""
        owners = groups[self.texts]
        result = np.zeros((n_groups, self._letters.shape[1]), np.float32)
        order = np.argsort(owners, kind="stable")
        edges = np.searchsorted(owners[order], np.arange(0, n_groups + BLOCK_TEXTS, BLOCK_TEXTS))
        for block, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
            chosen = order[start:stop]
            used, places = np.unique(self.runs[chosen], return_inverse=True)
            first = block * BLOCK_TEXTS
            counts = np.zeros((min(BLOCK_TEXTS, n_groups - first), len(used)), np.float32)
            np.add.at(counts, (owners[chosen] - first, places), self.times[chosen])
            result[first : first + len(counts)] = counts @ self._bound(used)
        return result

    def _bound(self, runs: np.ndarray) -> np.ndarray:
        first, second, third = (part[runs] for part in self._parts)
        return (np.roll(self._letters, 2, 1)[first] * np.roll(self._letters, 1, 1)[second] * self._letters[third]).astype(np.float32)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang", dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs``, sorted, and the unit vector of each; all rows with a text and a language count."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch.column(1).dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
            for start, stop, part in text_slices(batch.column(0), SLICE_BYTES):
                for name, vector in zip(names, LetterRuns(part, dimensions).bundles(codes[start:stop], len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
            if len(sums) > HELD_LANGUAGES:
                yield _sums_batch(sums)
                sums = {}
        yield _sums_batch(sums)

    known = docs.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language")).dropna()
    parts = known.mapInArrow(bundle, "language string, vector array<double>").select("language", F.posexplode("vector").alias("place", "value"))
    summed = parts.groupBy("language", "place").agg(F.sum("value").alias("value"))
    profiles = summed.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")).orderBy("language").collect()
    vectors = np.array([[value for _, value in r.vector] for r in profiles]).reshape(len(profiles), dimensions)
    lengths = np.linalg.norm(vectors, axis=1)
    spoken = lengths > 0
    return [r.language for r, has in zip(profiles, spoken, strict=True) if has], vectors[spoken] / lengths[spoken, None]


def _sums_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    vectors = pa.array([vector.tolist() for vector in sums.values()], pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], ["language", "vector"])


def language_of(text: str, languages: list[str], profiles: np.ndarray) -> Column:
    """A struct (lang_pred, score) for a text column: the language with the nearest profile, and the cosine to it.

    Upper and lower case count alike; whatever is no letter only ends a word. A
    null text, one without letters, and any text where no language was learned
    are ``und`` with score 0. Equally near languages go to the first in order.
    A cosine below 0 counts as 0.
    """
    weights = profiles.T.astype(np.float32)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores = [pa.array([], pa.string())], [np.zeros(0)]
        for _, _, part in text_slices(texts, SLICE_BYTES):
            runs = LetterRuns(part, len(weights))
            bundles = runs.bundles(np.arange(len(part)), len(part))
            lengths = np.linalg.norm(bundles, axis=1)
            cosines = bundles @ weights / np.maximum(lengths, 1e-9)[:, None] if languages else np.zeros((len(part), 1))
            spoken = (lengths > 0) & bool(languages)
            chosen = pa.array(np.argmax(cosines, axis=1), mask=~spoken)
            names.append(pc.fill_null(pa.array([*languages, UNKNOWN], pa.string()).take(chosen), UNKNOWN))
            scores.append(np.where(spoken, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64))
        return pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return nearest(F.col(text).cast("string"))
