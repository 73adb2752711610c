"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short factor vector; the score adds all
weights and the inner products of all pairs of factor vectors. The sum over
pairs equals half of (squared sum minus sum of squares), so scoring takes time
in proportion to a text's distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_stats import count_statistics, labelled_sample
from vitalake.llm.words import split_words, text_slices, word_codes

WORD_BUCKETS = 1 << 15
#: Each structure statistic falls into one of this many bins, one feature each.
BINS = 16
#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 5_000
_STRUCTURE = 7
N_FEATURES = WORD_BUCKETS + BINS * (_STRUCTURE + 1)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for sparse rows; ``rows`` ascend and each has a feature."""
        starts = np.searchsorted(rows, np.arange(n_rows))
        scaled = self.factors[columns] * values[:, None]
        sums = np.add.reduceat(scaled, starts, axis=0)
        pairs = (sums**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), starts)
        return _sigmoid(self.bias + np.add.reduceat(self.weights[columns] * values, starts) + pairs / 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sparse_features(texts: pa.Array, declared_chars: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of every text, rows ascending.

    Words are lower-cased (A-Z), hashed into buckets and weighted by
    ``log(1 + count)``, scaled to length 1 per text. Structure ratios and the
    declared number of characters fall into bins. An empty text has its bins
    alone.
    """
    counts, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, distinct = word_codes(words)
    buckets = np.fromiter((crc32(word.encode()) % WORD_BUCKETS for word in distinct.to_pylist()), np.int64, len(distinct))
    keys, often = np.unique(np.repeat(np.arange(len(texts)), counts) * WORD_BUCKETS + buckets[codes], return_counts=True)
    rows, weights = keys // WORD_BUCKETS, np.log1p(often)
    lengths = np.sqrt(np.bincount(rows, weights**2, len(texts)))
    found = count_statistics(texts)
    n = np.maximum(found["n_words"], 1)
    ratios = [
        np.log2(n) / BINS,
        found["word_chars"] / n / 20,
        4 * found["n_symbols"] / n,
        found["n_capitals"] / np.maximum(found["word_chars"], 1),
        found["n_distinct_words"] / n,
        found["n_repeat_words"] / n,
        found["n_dup_lines"] / np.maximum(found["n_lines"], 1),
        np.log2(np.maximum(pc.fill_null(declared_chars, 0).to_numpy(zero_copy_only=False), 0) + 1.0) / 24,
    ]
    bins = np.stack([np.clip((BINS * r).astype(np.int64), 0, BINS - 1) + i * BINS for i, r in enumerate(ratios)], axis=1) + WORD_BUCKETS
    all_rows = np.concatenate([rows, np.repeat(np.arange(len(texts)), len(ratios))])
    order = np.argsort(all_rows, kind="stable")
    columns = np.concatenate([keys % WORD_BUCKETS, bins.ravel()])[order]
    values = np.concatenate([weights / lengths[rows], np.full(bins.size, 0.5)])[order]
    return all_rows[order], columns, values


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 8, epochs: int = 8, rate: float = 0.05) -> FactorisationMachine:
    """Logistic loss, adaptive gradient steps on small batches; the same examples give the same model.

    Both labels weigh the same in total. Without examples of both labels the
    model answers the share of label 1 (one half without any).
    """
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    rng = np.random.default_rng(0)
    weights, vectors = np.zeros(N_FEATURES), rng.normal(0, 0.05, (N_FEATURES, factors))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(float(np.log(share / (1 - share))), weights, np.zeros_like(vectors))
    bias, seen_weights, seen_vectors, seen_bias = 0.0, np.full(N_FEATURES, 1e-6), np.full(vectors.shape, 1e-6), 1e-6
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            rows = np.repeat(np.arange(len(batch)), [len(examples[i][0]) for i in batch])
            columns = np.concatenate([examples[i][0] for i in batch])
            values = np.concatenate([examples[i][1] for i in batch])
            model = FactorisationMachine(bias, weights, vectors)
            error = (model.probability(rows, columns, values, len(batch)) - labels[batch]) * importance[batch] / len(batch)
            starts = np.searchsorted(rows, np.arange(len(batch)))
            scaled = vectors[columns] * values[:, None]
            sums = np.add.reduceat(scaled, starts, axis=0)
            step = (error[rows] * values)[:, None]
            used, place = np.unique(columns, return_inverse=True)
            order = np.argsort(place, kind="stable")
            runs = np.searchsorted(place[order], np.arange(len(used)))
            to_vectors = np.add.reduceat((step * (sums[rows] - scaled))[order], runs, axis=0) + 1e-5 * vectors[used]
            to_weights = np.add.reduceat(step[order, 0], runs) + 1e-5 * weights[used]
            seen_vectors[used] += to_vectors**2
            seen_weights[used] += to_weights**2
            seen_bias += error.sum() ** 2
            vectors[used] -= rate * to_vectors / np.sqrt(seen_vectors[used])
            weights[used] -= 2 * rate * to_weights / np.sqrt(seen_weights[used])
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return FactorisationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents; only their sparse features reach the driver."""
    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, "quality", sample_rows)

    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def encoded(texts: pa.Array, declared: pa.Array) -> pa.Array:
        columns, values = [], []
        for start, stop, part in text_slices(texts):
            rows, found, weights = sparse_features(part, declared.slice(start, stop - start))
            cuts = np.searchsorted(rows, np.arange(1, len(part)))
            columns += np.split(found.astype(np.int32), cuts)
            values += np.split(weights.astype(np.float32), cuts)
        arrays = [pa.array(columns, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    found = encoded(F.col("text").cast("string"), F.col("n_chars").cast("long")).alias("x")
    rows: pd.DataFrame = sample.select("labelled_id", "label_value", found).select("labelled_id", "label_value", "x.*").toPandas()
    rows = rows.sort_values("labelled_id", ignore_index=True)
    examples = [(np.asarray(c, np.int64), np.asarray(v, np.float64)) for c, v in zip(rows["columns"], rows["values"], strict=True)]
    return fit(examples, rows["label_value"].to_numpy(np.float64))


def quality_score(model: FactorisationMachine, text: str = "text", n_chars: str = "n_chars") -> Column:
    """The model's probability of label 1 for every row; null and empty texts have one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, declared: pa.Array) -> pa.Array:
        parts = [model.probability(*sparse_features(part, declared.slice(start, stop - start)), len(part)) for start, stop, part in text_slices(texts)]
        return pa.array(np.concatenate(parts).astype(np.float64) if parts else np.zeros(0))

    return score(F.col(text).cast("string"), F.col(n_chars).cast("long"))


def keep_likely_good(docs: DataFrame, model: FactorisationMachine, least: float) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return docs.filter(quality_score(model) >= least).select(*docs.columns)
