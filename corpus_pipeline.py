"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go,
first by learned rules, then by a classifier; of near-duplicates one stays; the
sources are mixed to target weights, which may repeat documents; what remains
is packed into sequences. Between stages the documents lie in Parquet files, so
a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm import factorisation, queries, quality_rules, simhash, source_mix
from vitalake.llm.staging import removing_staged
from vitalake.session import new_run_folder, remove_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base rules or the learned decision list reject."""
    return quality_rules.keep_good_documents(docs, queries.table(spark, folder, "labels"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the factorisation machine scores below 0.7."""
    model = factorisation.fit_quality_model(docs, queries.table(spark, folder, "labels"))
    return factorisation.keep_likely_good(docs, model, queries.LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's target asks for."""
    return source_mix.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents.

    What a stage wrote is removed once the next one has been written; only the
    result stays. Without documents the result has no rows.
    """
    docs, earlier = queries.table(spark, folder, "documents"), None
    for name, apply in STAGES:
        written = new_run_folder(spark, name.replace(" ", "-"))
        with removing_staged(spark):
            kept = apply(spark, docs, folder)
            kept.write.parquet(written)
        docs = spark.read.schema(kept.schema).parquet(written)
        if earlier:
            remove_folder(spark, earlier)
        earlier = written
    return docs
