"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Sequential covering: a rule is grown on two thirds of the labelled rows by
adding the threshold condition that gains most, then pruned on the last third;
the rows that it covers are set aside and the next rule is learned from the
rest. The list is applied as one Spark conditional expression, first match
wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.text_stats import labelled_sample, text_statistics

#: Labelled documents that a list is learned from, at most.
SAMPLE_ROWS = 8_000
#: A learned rule may reject at most one clean document in this many that it covers.
CLEAN_ONE_IN = 50


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def features(statistics: str) -> dict[str, Column]:
    """Ratios that the conditions speak of, from a struct column of text statistics; 0 where a text has no words."""

    def of(name: str) -> Column:
        return F.col(f"{statistics}.{name}").cast("double")

    words = F.greatest(of("n_words"), F.lit(1.0))
    return {
        "chars_per_word": of("word_chars") / words,
        "symbols_per_word": of("n_symbols") / words,
        "capital_share": of("n_capitals") / F.greatest(of("word_chars"), F.lit(1.0)),
        "distinct_word_share": of("n_distinct_words") / words,
        "repeat_word_share": of("n_repeat_words") / words,
        "dup_line_share": of("n_dup_lines") / F.greatest(of("n_lines"), F.lit(1.0)),
    }


def base_failed(statistics: str) -> Column:
    """Fewer than 50 words, or more than half of them in repeated passages."""
    words, repeated = F.col(f"{statistics}.n_words"), F.col(f"{statistics}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def learn_rules(rows: pd.DataFrame, rejected: np.ndarray, least_rows: int = 5, most_rules: int = 20) -> list[Rule]:
    """Rules that cover rejected rows; none if no reliable one is found.

    ``rows`` holds one number per feature. Every third row prunes, the others
    grow. Learning ends with the first rule that, pruned, covers fewer than
    ``least_rows`` rejected rows or too many clean ones.
    """
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    prune = np.arange(len(rows)) % 3 == 2
    while len(rules) < most_rules and (rejected & left).sum() >= least_rows:
        rule = _grow(rows[left & ~prune], rejected[left & ~prune])
        rule = _prune(rule, rows[left & prune], rejected[left & prune])
        covered = left & _covers(rule, rows)
        bad, clean = (rejected & covered).sum(), (~rejected & covered).sum()
        if not rule or bad < least_rows or clean * CLEAN_ONE_IN > bad + clean:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (condition.holds(rows) for condition in rule), np.ones(len(rows), bool))


def _grow(rows: pd.DataFrame, rejected: np.ndarray, most_conditions: int = 4) -> Rule:
    """Adds the condition with the largest information gain until only rejected rows are covered."""
    rule: list[Condition] = []
    while rejected.any() and not rejected.all() and len(rule) < most_conditions:
        base = np.log2(rejected.mean())
        best, gain = None, 0.0
        for feature in rows.columns:
            values = rows[feature].to_numpy()
            order = np.argsort(values, kind="stable")
            ranked, bad = values[order], np.cumsum(rejected[order])
            ends = np.flatnonzero(ranked[1:] > ranked[:-1])  # a threshold stands midway between two different values
            below, total = bad[ends], bad[-1]
            for above, hits, size in ((False, below, ends + 1), (True, total - below, len(values) - ends - 1)):
                gains = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / size) - base), 0)
                if len(gains) and gains.max() > gain:
                    end = ends[gains.argmax()]
                    best, gain = Condition(feature, above, float((ranked[end] + ranked[end + 1]) / 2)), gains.max()
        if best is None:
            break
        rule.append(best)
        held = best.holds(rows)
        rows, rejected = rows[held], rejected[held]
    return tuple(rule)


def _prune(rule: Rule, rows: pd.DataFrame, rejected: np.ndarray) -> Rule:
    """Drops final conditions while that does not lower the share of rejected over clean rows covered."""

    def worth(candidate: Rule) -> float:
        covered = _covers(candidate, rows)
        bad, clean = (rejected & covered).sum(), (~rejected & covered).sum()
        return (bad - clean) / (bad + clean) if bad + clean else -1.0

    return max((rule[:size] for size in range(len(rule), 0, -1)), key=worth, default=())


def keep_column(rules: list[Rule], statistics: str) -> Column:
    """The list as ``CASE WHEN rule THEN false ... ELSE true END``."""
    named = features(statistics)
    verdict = F.when(base_failed(statistics), F.lit(False))
    for rule in rules:
        tests = [named[c.feature] > c.threshold if c.above else named[c.feature] <= c.threshold for c in rule]
        verdict = verdict.when(reduce(Column.__and__, tests), F.lit(False))
    return verdict.otherwise(F.lit(True))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn the list from at most ``sample_rows`` labelled documents that pass the base rules.

    Without labels, or with labels of one kind only, the list is empty and the
    base rules decide alone.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", sample_rows)
    counted = sample.select("labelled_id", "label_value", text_statistics("text").alias("statistics"))
    named = features("statistics")
    rows = counted.select("labelled_id", "label_value", base_failed("statistics").alias("failed"), *[c.alias(n) for n, c in named.items()]).toPandas()
    rows = rows[~rows["failed"]].sort_values("labelled_id", ignore_index=True)
    return learn_rules(rows[list(named)], (rows["label_value"] == 0).to_numpy())


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``statistics``, ``base_failed`` and ``kept``.

    Empty and null texts fail the base rules. Repeated rows are judged alike.
    """
    rules = fit_quality_rules(docs, labels, sample_rows)
    counted = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return counted.select("doc_id", "statistics", base_failed("statistics").alias("base_failed"), keep_column(rules, "statistics").alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that base rules and learned list keep, with all their columns."""
    rules = fit_quality_rules(docs, labels, sample_rows)
    counted = docs.withColumn("_text_statistics", text_statistics("text"))
    return counted.filter(keep_column(rules, "_text_statistics")).select(*docs.columns)
