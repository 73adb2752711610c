"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import stage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root): the smallest node that each linked node can reach, itself included.

    Alternates two steps until nothing changes: every node passes the smallest
    neighbour it knows to its larger neighbours, then to its smaller ones. The
    links turn into stars around the smallest nodes after few rounds, their
    number never grows, and no task holds a component. Nodes without a link do
    not appear; no links give an empty table.
    """
    edges = stage(_larger_first(links.select(F.col(left).alias("u"), F.col(right).alias("v"))), "links")
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _larger_first(larger)
        nearest = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(_larger_first(smaller.unionByName(nearest.select("u", F.col("m").alias("v")))), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
