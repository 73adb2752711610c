"""A URL filter from rules and character models, in DataFrame operations only.

Rules decide the URLs that they fit. From these, variable-order Markov models
of accepted and of rejected URLs are counted: the probability of a character
after its last characters, smoothed with the probability after one character
less, down to all characters alike. A URL that no rule fits is judged by the
difference of the two models' log-likelihoods per character, against a
threshold calibrated on rule-decided URLs that the models did not see.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import stage

#: Characters that a prediction looks back at, at most.
ORDER = 3
#: Weight of the shorter context's prediction, in observations.
SMOOTHING = 2.0
#: Characters that a model reckons with where it has seen none.
ALPHABET = 256
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.coalesce(F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")), F.lit(""))


def fitting_rule(rules: list[UrlRule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``; null if none does."""
    ordered = sorted(rules, key=lambda rule: (len(rule.host) + len(rule.path), len(rule.host)), reverse=True)
    fits = [(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path), F.lit(value(r))) for r in ordered]
    return reduce(lambda chosen, fit: chosen.when(*fit), fits[1:], F.when(*fits[0])) if fits else F.lit(None)


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    ``rule`` is the fitting rule's host and path, else null; ``verdict`` is
    ``allow`` or ``block``; ``score`` is the mean log-likelihood difference per
    character where the models decided, positive for accepted ones. Equal hosts
    and paths are judged once. A null URL has an empty host and path and is
    judged like any text. Without rule-decided URLs of both kinds the models
    cannot tell, and what no rule fits is allowed.
    """
    parsed = pages.select(F.col(key).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parsed.withColumn("rule", fitting_rule(rules, lambda r: r.host + r.path)).withColumn("allowed", fitting_rule(rules, lambda r: r.allow).cast("boolean"))
    address = F.concat("host", "path")
    distinct = ruled.groupBy(address.alias("address")).agg(F.first("allowed").alias("allowed"))
    # One in five of the rule-decided addresses calibrates the threshold and trains nothing.
    distinct = stage(distinct.withColumn("trains", F.col("allowed").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(5)) != 0)), "addresses")
    scored = stage(score_addresses(distinct), "scores")
    threshold = calibrated_threshold(scored.filter("allowed IS NOT NULL AND NOT trains"))
    scores = scored.filter("allowed IS NULL").select(F.col("address").alias("scored_address"), "score")
    judged = ruled.join(scores, address == F.col("scored_address"), "left")
    by_model = F.lit(True) if threshold is None else F.col("score") >= threshold
    accepted = F.coalesce("allowed", by_model, F.lit(True))
    return judged.select("page_id", "host", "path", F.col("rule").cast("string").alias("rule"), F.when(accepted, "allow").otherwise("block").alias("verdict"), "score")


def score_addresses(addresses: DataFrame) -> DataFrame:
    """Add ``score`` to rows with ``address``, ``allowed`` and ``trains``; models learn from rows that train."""
    padded = F.concat(F.lit(_START * ORDER), "address", F.lit(_END))
    grams = F.transform(F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substring(padded, i, ORDER + 1))
    seen = addresses.select("address", (F.col("trains") & F.col("allowed")).cast("long").alias("good"), (F.col("trains") & ~F.col("allowed")).cast("long").alias("bad"), F.explode(grams).alias("gram"))
    counts = stage(seen.groupBy("gram").agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "grams")
    model = gram_model(counts).select(F.col("gram").alias("known_gram"), (F.log("p_good") - F.log("p_bad")).alias("gain"))
    gains = seen.select("address", "gram").join(model, F.col("gram") == F.col("known_gram")).groupBy("address").agg(F.avg("gain").alias("score"))
    return addresses.join(gains, "address")


def gram_model(counts: DataFrame) -> DataFrame:
    """(gram, p_good, p_bad): probability of each gram's last character after the others, in both models."""
    model = None
    for length in range(1, ORDER + 2):
        grams = counts.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        context = F.expr(f"left(gram, {length - 1})")
        totals = grams.groupBy(context.alias("context")).agg(F.sum("good").alias("good_total"), F.sum("bad").alias("bad_total"))
        grams = grams.withColumn("context", context).join(totals, "context")
        if model is None:
            grams = grams.withColumns({"p_good": F.lit(1 / ALPHABET), "p_bad": F.lit(1 / ALPHABET)})
        else:
            shorter = model.withColumnRenamed("gram", "shorter")
            grams = grams.withColumn("shorter", F.expr(f"right(gram, {length - 1})")).join(shorter, "shorter")
        smoothed = {f"p_{k}": (F.col(k) + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"{k}_total") + SMOOTHING) for k in ("good", "bad")}
        model = grams.withColumns(smoothed).select("gram", "p_good", "p_bad")
    return model


def calibrated_threshold(scored: DataFrame) -> float | None:
    """The score that best parts accepted from rejected rows, both kinds weighing the same; None without both kinds."""
    # Scores lie between the logarithms' bounds, so there are a few thousand steps at most.
    steps = scored.groupBy(F.round("score", 2).alias("at")).agg(F.sum(F.col("allowed").cast("long")).alias("good"), F.sum((~F.col("allowed")).cast("long")).alias("bad"))
    below, everything = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    kept = 1 - F.coalesce(F.sum("good").over(below), F.lit(0)) / F.sum("good").over(everything)
    stopped = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(everything)
    both = (F.sum("good").over(everything) > 0) & (F.sum("bad").over(everything) > 0)
    # Halfway between the scores on both sides of the best cut.
    cut = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), "at")) / 2
    best = steps.select(cut.alias("at"), F.when(both, F.try_add(kept, stopped)).alias("worth")).filter("worth IS NOT NULL").orderBy(F.desc("worth"), "at").first()
    return None if best is None else float(best["at"])
