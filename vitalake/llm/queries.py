"""Each corpus operator over one folder of tables, ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import (
    class_ngrams,
    factorisation,
    filter_audit,
    language_profiles,
    nearest_vectors,
    packing,
    quality_rules,
    simhash,
    source_mix,
    target_draw,
    token_planes,
    url_filter,
)
from vitalake.llm.byte_pairs import default_tokenizer_file
from vitalake.llm.main_text import main_text
from vitalake.session import new_run_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
LEAST_QUALITY = 0.7
URL_RULES = [
    url_filter.UrlRule("org", "/", allow=True),
    url_filter.UrlRule("example.org", "/es/", allow=False),
    url_filter.UrlRule("example.org", "/en/1", allow=False),
    url_filter.UrlRule("com", "/fr/", allow=True),
    url_filter.UrlRule("com", "/de/", allow=False),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A fixed fold of the documents: crc32 of ``doc_id`` as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = table(spark, folder, "pages").select("page_id", "url", main_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def class_ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a class bigram model; a tenth is held out of its training."""
    return class_ngrams.score_corpus(table(spark, folder, "documents"), id_remainder(10) == 0)


def bit_plane_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids as compressed planes and read each document's place and checksum back."""
    path = f"{new_run_folder(spark, 'token-planes')}/ids"
    token_planes.write_token_planes(table(spark, folder, "documents"), path, default_tokenizer_file(), END_ID)
    return token_planes.read_token_planes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules and else by character models."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    mixed = source_mix.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, default_tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether base and learned rules keep it."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = [F.col(f"statistics.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter is held out of the fit."""
    docs, held_out = table(spark, folder, "documents"), id_remainder(4) == 2
    model = factorisation.fit_quality_model(docs, table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), factorisation.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of all documents whose words resemble the benchmark's most."""
    return target_draw.draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per source, in every order of applying them."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third is held out of the profiles."""
    docs, held_out = table(spark, folder, "documents"), id_remainder(3) == 1
    languages, profiles = language_profiles.learn_languages(docs.filter(~held_out))
    found = language_profiles.language_of("text", languages, profiles)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
