"""Approximate search for the largest inner products by cross-polytope hashing.

Fast pseudo-rotations (sign changes and Hadamard transforms) turn a vector, and
the axis it points along most, with its sign, is its bucket. Lengths play no
part in this, so a few long vectors do not crowd the others into one bucket. A
query looks into the buckets of the axes nearest to it in each table, at least
until it has seen a certain number of vectors, and the candidates found are
ranked by their exact inner products. As a large inner product may also come
from a great length, every query meets the longest vectors too. Queries that
find too few candidates are compared with all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.llm.staging import stage

TABLES = 4
PROBES = 24
#: Vectors that a query sees in each table at least, however many buckets that takes.
LEAST_SEEN = 1_000
#: Longest vectors that every query is compared with.
LONGEST = 1_000
#: Vectors of one bucket that a task compares; larger buckets are dealt to several tasks.
BUCKET_PART = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the length is a power of two."""
    n, size, step = len(rows), rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return rows / np.sqrt(size)


def nearest_axes(units: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each unit vector its ``probes`` nearest signed axes after the table's rotation, nearest first."""
    size = 1 << int(np.ceil(np.log2(units.shape[1])))
    turned = np.zeros((len(units), size))
    turned[:, : units.shape[1]] = units
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        turned = hadamard(turned * signs)
    axes = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-axes, axis=1, kind="stable")[:, :probes]


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components and not all zero."""
    items = F.col(vector)
    finite = F.forall(items, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(items.isNotNull() & finite & F.exists(items, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, probes: int = PROBES, bucket_part: int = BUCKET_PART) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Ranks start at 1, ties go to
    the smaller ``vec_id``, a query never finds itself. Null, zero and
    non-finite vectors take no part; a shorter vector counts as padded with
    zeros. Equal vectors are searched once, as a class with its smallest ids,
    so a very common vector costs as much as a rare one. A query gets fewer than
    ``k`` rows only if the table has no more.
    """
    clean = vectors.filter(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = clean.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
    classes = first_ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = clean.filter("asks").select("embedding").distinct().withColumn("asked", F.lit(True))
    classes = stage(classes.join(asked, "embedding", "left"), "vectors")
    n_classes, size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_classes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_axes = 2 << int(np.ceil(np.log2(size)))

    def placed(rows: DataFrame, filled: np.ndarray | None = None) -> DataFrame:
        """The rows in the bucket of their nearest axis; given how full the buckets are, in all those a query looks into."""

        @F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
        def find(embeddings: pd.Series) -> pd.Series:
            rows = _matrix(embeddings, size)
            units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            axes = np.stack([nearest_axes(units, table, 1 if filled is None else n_axes) for table in range(tables)], axis=1)
            if filled is None:
                return pd.Series(axes.astype(np.int32).tolist())
            seen = np.cumsum(np.take_along_axis(filled[None], axes, axis=2), axis=2)
            counts = np.maximum((seen < LEAST_SEEN).sum(axis=2) + 1, probes)
            return pd.Series([[near[:count].tolist() for near, count in zip(*row, strict=True)] for row in zip(axes, counts, strict=True)])

        tabled = rows.withColumn("found", find("embedding")).select("*", F.posexplode("found").alias("table", "axes")).drop("found")
        return tabled.withColumn("bucket", F.explode("axes")).drop("axes")

    points = stage(placed(classes.select("ids", "embedding")), "points")
    # At most one row for each table and signed axis, so its size does not grow with the data.
    sizes = points.groupBy("table", "bucket").count().collect()
    filled = np.zeros((tables, n_axes), np.int64)
    for row in sizes:
        filled[row["table"], row["bucket"]] = row["count"]
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = classes.select("ids", "embedding").orderBy(length.desc(), "ids").limit(LONGEST)
    points = points.unionByName(longest.withColumns({"table": F.lit(tables), "bucket": F.lit(0)}))
    parts = vectors.sparkSession.createDataFrame([(r["table"], r["bucket"], -(-r["count"] // bucket_part)) for r in sizes] + [(tables, 0, 1)], "table int, bucket int, parts int")
    parts = F.broadcast(parts)
    points = points.join(parts, ["table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("ids"), "parts").cast("int")).drop("parts")
    asking = classes.filter("asked").select(F.col("ids")[0].alias("class_id"), "embedding")
    queries = placed(asking, filled).unionByName(asking.withColumns({"table": F.lit(tables), "bucket": F.lit(0)})).join(parts, ["table", "bucket"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def rank(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asking):
            return pd.DataFrame({"class_id": [], "near": []})
        found = found.assign(first=found["ids"].str[0]).sort_values("first", ignore_index=True)
        corpus, near = _matrix(found["embedding"], size), []
        for start in range(0, len(asking), 256):
            asked = _matrix(asking["q_embedding"].iloc[start : start + 256], size)
            scores = asked @ corpus.T
            kept = min(k + 1, scores.shape[1])
            # The last digits of these products depend on what else is in the block: near ties are kept and added up anew.
            bounds = np.partition(scores, -kept, axis=1)[:, -kept] - 1e-12 * np.abs(scores).max(axis=1)
            for vector, row, bound in zip(asked, scores, bounds, strict=True):
                best = np.flatnonzero(row >= bound)
                exact = np.einsum("nd,d->n", corpus[best], vector)
                order = np.argsort(-exact, kind="stable")[:kept]
                near.append([{"score": float(exact[i]), "ids": found["ids"].iat[best[i]]} for i in order])
        return pd.DataFrame({"class_id": asking["q_class_id"], "near": near})

    def search(points: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
        """(class_id, near): the k + 1 nearest ids among the points that share a query's keys."""
        # New column identities, as both sides come from one table.
        queries = queries.select(*[F.col(name).alias(f"q_{name}") for name in (*keys, "class_id", "embedding")])
        near_type = "array<struct<score: double, ids: array<long>>>"
        near = points.groupBy(*keys).cogroup(queries.groupBy(*[f"q_{name}" for name in keys])).applyInPandas(rank, f"class_id long, near {near_type}")
        # A query has one list of at most k + 1 classes for each group that it looks into.
        best = near.groupBy("class_id").agg(F.flatten(F.collect_list("near")).alias("near"))
        pairs = F.flatten(F.transform("near", lambda c: F.transform(c["ids"], lambda i: F.struct((-c["score"]).alias("order"), i.alias("vec_id")))))
        # Several tables find the same vector; once sorted, its copies stand next to each other.
        best = best.select("class_id", F.sort_array(pairs).alias("near"))
        new = F.filter("near", lambda found, i: (i == 0) | (found != F.get("near", i - 1)))
        return best.select("class_id", F.slice(new, 1, k + 1).alias("near"))

    best = stage(search(points, queries, ["table", "bucket", "part"]), "found")
    enough = best.filter(F.size("near") > k)
    short = stage(asking.join(enough.select("class_id"), "class_id", "left_anti"), "short")
    if n_short := short.count():
        # Every block of vectors meets every block of these queries.
        blocks, query_blocks = (-(-n // bucket_part) for n in (n_classes, n_short))
        points = classes.select("ids", "embedding", F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int").alias("part"))
        points = points.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
        queries = short.withColumn("query_part", F.pmod(F.xxhash64("class_id"), F.lit(query_blocks)).cast("int"))
        queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        best = enough.unionByName(search(points, queries, ["part", "query_part"]))
    named = classes.filter("asked").select(F.col("embedding"), F.col("ids")[0].alias("class_id")).join(best, "class_id")
    answers = clean.filter("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(named, "embedding")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.order")).alias("score"))


def _matrix(embeddings: pd.Series, size: int) -> np.ndarray:
    rows = np.zeros((len(embeddings), size))
    for i, row in enumerate(embeddings):
        rows[i, : len(row)] = row
    return rows
