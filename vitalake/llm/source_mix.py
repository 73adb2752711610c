"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected number of
copies grows with its length class up to a fixed limit, so that the expected
words of a source meet its target. The whole part of that number is taken for
certain; the rest is an inclusion probability p. Documents are ranked by
(u / (1 - u)) / (p / (1 - p)) with u uniform from a hash of the document, and
the first ones are taken until the words that remain for the source are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import HELD_ROWS, free_name, held_if_small, stage
from vitalake.llm.words import word_count

MOST_COPIES = 2
#: Parts that a source's rows are dealt to where the table of sources is too large for every executor.
SALTS = 64
#: Ranks are first counted in this many steps, so only documents at a source's cut are sorted.
STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: Column, total_share: float) -> DataFrame:
    """(source, source_size, target): ``total_share`` of all words, shared by weight.

    ``sizes`` has one row per source: ``source``, ``source_size`` and what
    ``weights`` refers to. No target exceeds ``MOST_COPIES`` times its source's
    size; what is above goes to the others by weight, until none is above.
    Sources are few next to documents, so their table is sorted in one task.
    """
    limit = MOST_COPIES * F.col("source_size")
    weighed = sizes.withColumn("weight", weights.cast("double")).withColumn("limit", limit.cast("double"))
    # The sources that reach their limit are those with the smallest limit per weight.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    offered = weighed.withColumn("per_weight", shared / F.sum("weight").over(onwards)).withColumn("full", F.col("limit") <= F.col("per_weight") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("per_weight"))).over(everything)
    target = F.when(F.col("full") | level.isNull(), F.col("limit")).otherwise(level * F.col("weight"))
    return offered.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, targets_of=None, total_share: float = 1.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``targets_of`` turns (source, source_size) rows into ``source_targets``;
    by default sources in order of their names, null last, weigh 5, 2, 1 in
    turn. Null and empty texts have size 0 and no copies. Reruns agree: chance
    comes from a hash of ``doc_id``. Repeated rows are drawn alike, and one cut
    may fall between them. Columns named in ``carried`` come along unchanged. An
    empty table gives an empty result.
    """
    sized = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"), *carried), "sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (targets_of or five_two_one)(by_source, total_share)
    expected = _copies_by_length(sized, targets)
    length_class = _length_class()
    drawn = _look_up(sized.withColumn("class", length_class), expected, ["class"])
    whole, rest = F.floor("expected"), F.col("expected") - F.floor("expected")
    u = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) * (1 - rest) / rest
    drawn = drawn.withColumn("whole", whole).withColumn("rank", F.when((rest > 0) & (F.col("size") > 0), odds / (1 + odds)))
    drawn = drawn.withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))
    steps = drawn.groupBy("source", "target", "step").agg(F.sum("size").alias("step_size"), F.sum(F.col("whole") * F.col("size")).alias("certain"))
    in_source = Window.partitionBy("source")
    steps = steps.withColumn("room", F.col("target") - F.sum("certain").over(in_source)).filter("step IS NOT NULL")
    steps = steps.withColumn("before", F.sum("step_size").over(in_source.orderBy("step")) - F.col("step_size"))
    # Steps wholly within the room are taken, the one that crosses its end is sorted.
    cut = steps.filter("before < room AND before + step_size >= room").select("source", F.col("step").alias("cut_step"), (F.col("room") - F.col("before")).alias("cut_room"))
    full = steps.groupBy("source").agg(F.max("room").alias("room"), F.sum("step_size").alias("drawable"))
    marks = _join_source(full, cut, [], "left").select("source", F.coalesce("cut_step", F.when(F.col("drawable") < F.col("room"), F.lit(STEPS + 1)).otherwise(-1)).alias("cut_step"), F.coalesce("cut_room", F.lit(0.0)).alias("cut_room"))
    drawn = _look_up(drawn, marks, [], "left")
    at_cut = drawn.filter("step = cut_step")
    ranked = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    used = F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    at_cut = at_cut.withColumn("extra", (used - F.col("size") / 2 <= F.col("cut_room")).cast("long"))
    others = drawn.filter("NOT (step <=> cut_step) OR step IS NULL").withColumn("extra", F.coalesce(F.col("step") < F.col("cut_step"), F.lit(False)).cast("long"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0).cast("long")
    return others.unionByName(at_cut).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *carried)


def five_two_one(sizes: DataFrame, total_share: float) -> DataFrame:
    """Targets for sources that weigh 5, 2, 1 in turn, in order of their names' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    numbered = sizes.withColumn("place", place)
    return source_targets(numbered, F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") - 1) % 3 + 1), total_share)


def take_mix(docs: DataFrame, total_share: float = 1.5) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, columns unchanged."""
    # Rows are told apart by a number of their own, as ids may be null or repeated.
    row, times = free_name(docs, "mix_row"), free_name(docs, "mix_copies")
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "mix-rows")
    mixed = mix_sources(rows.select("doc_id", "source", "text", F.col(row).alias("row")), total_share=total_share, carried=("row",))
    copies = held_if_small(mixed.filter("copies > 0").select(F.col("row").alias(row), F.col("copies").cast("int").alias(times)), "copies")
    taken = rows.join(copies, row)
    return taken.select(*[F.col(f"`{name}`") for name in docs.columns], F.explode(F.sequence(F.lit(1), F.col(times))).alias(row)).drop(row)


def _length_class() -> Column:
    """Number of binary digits of the size: 0 for an empty text, 1, 2, ..."""
    return F.when(F.col("size") > 0, F.floor(F.log2("size")) + 1).otherwise(0).cast("int")


def _copies_by_length(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Expected copies per source and length class: least(limit, c * class), with c such that the words meet the target."""
    classes = sized.withColumn("class", _length_class()).groupBy("source", "class").agg(F.sum("size").alias("class_size"))
    classes = _join_source(classes, targets, [])
    # Longer classes reach the limit first: try each class as the last one below it.
    longer = Window.partitionBy("source").orderBy(F.desc("class"))
    capped = F.coalesce(F.sum(MOST_COPIES * F.col("class_size")).over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    below = F.sum(F.col("class") * F.col("class_size")).over(longer.rowsBetween(0, Window.unboundedFollowing))
    tried = classes.withColumn("factor", F.when(below > 0, (F.col("target") - capped) / below))
    fits = F.col("factor") * F.col("class") <= MOST_COPIES
    factor = F.max(F.when(fits, F.struct("class", "factor"))).over(Window.partitionBy("source"))["factor"]
    expected = F.least(F.lit(float(MOST_COPIES)), F.coalesce(factor, F.lit(float(MOST_COPIES))) * F.col("class"))
    return tried.select("source", "class", "source_size", "target", F.greatest(F.lit(0.0), expected).alias("expected"))


def _look_up(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join documents with a table of few rows per source, so that a source with very many documents is spread over the tasks."""
    found = stage(found, "by-source")
    if found.count() <= HELD_ROWS:
        return _join_source(rows, F.broadcast(found), keys, how)
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return _join_source(rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int")), salted, [*keys, "salt"], how).drop("salt")


def _join_source(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``source`` (null equals null) and ``keys``."""
    names = ["source", *keys]
    right = right.withColumnsRenamed({name: f"right_{name}" for name in names})
    match = [F.col(name).eqNullSafe(F.col(f"right_{name}")) for name in names]
    return left.join(right, match, how).drop(*[f"right_{name}" for name in names])
