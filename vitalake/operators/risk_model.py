"""A regularised logistic model of a yes-or-no outcome, fitted with one Spark aggregate a step.

Each Newton step needs the sums of the gradient and of the curvature over the
training rows: a few dozen numbers, however many rows there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weight of the squared coefficients beside the mean log loss.
PENALTY = 0.005
MOST_STEPS = 100


@dataclass(frozen=True)
class RiskModel:
    """Per feature the value that stands in for a missing one, the scale and the coefficient; ``intercept`` is None without training rows."""

    features: tuple[str, ...]
    fills: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float | None

    def risk(self) -> Column:
        """The chance of the outcome, between 0 and 1; null if nothing was learned."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        if np.isinf(self.intercept):
            return F.lit(float(self.intercept > 0))
        return _logistic(self._standardised(), np.array([self.intercept, *self.coefficients]))

    def _standardised(self) -> list[Column]:
        known = zip(self.features, self.fills, self.scales, strict=True)
        return [F.lit(1.0), *[(F.coalesce(F.col(name).cast("double"), F.lit(fill)) - fill) / scale if scale else F.lit(0.0) for name, fill, scale in known]]

    def save(self, spark: SparkSession) -> DataFrame:
        """The model as a table, one row per feature and one for the intercept."""
        rows = [*zip(self.features, self.fills, self.scales, self.coefficients, strict=True), ("intercept", None, None, self.intercept)]
        return spark.createDataFrame(rows, "feature string, fill double, scale double, coefficient double")


def load_model(table: DataFrame, features: tuple[str, ...]) -> RiskModel:
    """The model that :meth:`RiskModel.save` gave."""
    rows = {r.feature: r for r in table.collect()}
    parts = [tuple(rows[name][part] for name in features) for part in ("fill", "scale", "coefficient")]
    return RiskModel(features, *parts, rows["intercept"].coefficient)


def _logistic(x: list[Column], weights: np.ndarray) -> Column:
    return 1 / (1 + F.exp(-_score(x, weights)))


def _score(x: list[Column], weights: np.ndarray) -> Column:
    total = x[0] * float(weights[0])
    for value, weight in zip(x[1:], weights[1:], strict=True):
        total = total + value * float(weight)
    return total


def fit_risk_model(training: DataFrame, features: tuple[str, ...], outcome: str, penalty: float = PENALTY) -> RiskModel:
    """The model that minimises the mean log loss of ``outcome`` (0 or 1) plus ``penalty`` times the squared coefficients.

    A missing value counts as the feature's mean (0 if none is known). Features are
    standardised; one that is constant in ``training`` has no say. If all outcomes
    are equal the intercept is infinite, so that every risk is that outcome.
    """
    known = [F.avg(F.col(name).cast("double")).alias(name) for name in features]
    first = training.agg(F.count("*").alias("rows"), F.avg(outcome).alias("share"), F.min(outcome).alias("least"), F.max(outcome).alias("most"), *known).first()
    fills = tuple(first[name] or 0.0 for name in features)
    if not first["rows"]:
        return RiskModel(features, fills, (0.0,) * len(features), (0.0,) * len(features), None)
    filled = [F.coalesce(F.col(name).cast("double"), F.lit(fill)) for name, fill in zip(features, fills, strict=True)]
    spread = training.agg(*[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(filled)], *[(F.max(c) > F.min(c)).alias(f"v{i}") for i, c in enumerate(filled)]).first()
    scales = tuple(spread[f"s{i}"] if spread[f"v{i}"] else 0.0 for i in range(len(features)))
    if first["least"] == first["most"]:
        return RiskModel(features, fills, scales, (0.0,) * len(features), np.inf if first["most"] else -np.inf)

    start = RiskModel(features, fills, scales, (0.0,) * len(features), float(np.log(first["share"] / (1 - first["share"]))))
    x = start._standardised()
    sizes = len(x)
    shrink = np.diag([0.0] + [2 * penalty] * len(features))
    upper = [(i, j) for i in range(sizes) for j in range(i, sizes)]
    rows = training.select(*[c.alias(f"x{i}") for i, c in enumerate(x)], F.col(outcome).cast("double").alias("y"))
    x = [F.col(f"x{i}") for i in range(sizes)]

    def derivatives(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored = rows.withColumn("z", _score(x, weights)).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        # log(1 + exp(z)) - y z, in a form that does not overflow
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
        gradient = [F.avg((F.col("p") - F.col("y")) * c) for c in x]
        curvature = [F.avg(F.col("p") * (1 - F.col("p")) * x[i] * x[j]) for i, j in upper]
        loss, *sums = scored.agg(F.avg(loss), *gradient, *curvature).first()
        hessian = np.zeros((sizes, sizes))
        for (i, j), value in zip(upper, sums[sizes:], strict=True):
            hessian[i, j] = hessian[j, i] = value
        return loss + weights @ shrink @ weights / 2, np.array(sums[:sizes]) + shrink @ weights, hessian + shrink

    weights = np.array([start.intercept, *start.coefficients])
    loss, gradient, hessian = derivatives(weights)
    for _ in range(MOST_STEPS):
        # A feature without any spread leaves an empty row, which the least-squares solution skips.
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if gradient @ step < 1e-18:
            break
        found = derivatives(weights - step)
        while found[0] > loss and gradient @ step >= 1e-15:
            step = step / 2
            found = derivatives(weights - step)
        weights, (loss, gradient, hessian) = weights - step, found
    return RiskModel(features, fills, scales, tuple(weights[1:].tolist()), float(weights[0]))


def prediction_quality(scored: DataFrame, outcome: str, risk: str = "risk") -> DataFrame:
    """One row: number of rows with a known outcome, mean log loss, and ranking quality.

    The ranking quality is the share of (yes, no) pairs of rows in which the yes has the
    higher risk, equal risks counting half. Risks are ranked in a thousand ranges.
    """
    known = scored.where(F.col(outcome).isNotNull() & F.col(risk).isNotNull())
    certain = F.least(F.greatest(F.col(risk), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = F.sum(-F.when(F.col(outcome) == 1, F.log(certain)).otherwise(F.log(1 - certain)))
    risks = known.groupBy(F.floor(F.col(risk) * 1000).alias("part"), F.col(risk).alias("risk")).agg(
        F.count_if(F.col(outcome) == 1).alias("yes"), F.count_if(F.col(outcome) == 0).alias("no"), loss.alias("loss")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = risks.groupBy("part").agg(F.sum("no").alias("no"))
    lower = parts.select("part", F.coalesce(F.sum("no").over(before.orderBy("part")), F.lit(0)).alias("no_lower"))
    within = F.coalesce(F.sum("no").over(before.partitionBy("part").orderBy("risk")), F.lit(0))
    ordered = risks.withColumn("no_within", within).join(lower, "part")
    return ordered.agg(
        F.coalesce(F.sum(F.col("yes") + F.col("no")), F.lit(0)).alias("rows"),
        (F.sum("loss") / F.sum(F.col("yes") + F.col("no"))).alias("log_loss"),
        F.expr("try_divide(sum(yes * (no_lower + no_within + no / 2)), sum(yes) * sum(no))").alias("ranking_quality"),
    )
